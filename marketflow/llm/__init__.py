"""Text corpus preprocessing for language-model training. Not used by the rest of the library.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` and returns
every row with its results added as columns. All operators follow these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Duplicate rows are preserved, and empty input produces an empty result.
- Other columns pass through unchanged regardless of name, except that a result column overwrites
  an input column with the same name.
"""

from marketflow.plans.shipping import register_module_by_value

register_module_by_value(__name__)
