"""CLI entry point script, needed because ``spark-submit`` cannot run a module."""

from marketflow.cli import main

if __name__ == "__main__":
    main()
