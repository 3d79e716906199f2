"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Unless an operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD.
- Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An input
  column with the same name as an output column is overwritten.
"""
