"""Entry point for ``python -m marketflow``."""

from marketflow.cli import main

if __name__ == "__main__":
    main()
