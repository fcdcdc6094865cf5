"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless an operator documents otherwise:

- Null text is treated as an empty string, and a null `doc_id` is a valid id.
- Texts are processed in full, without truncation.
- Each input row produces an output row, so duplicates are preserved and empty input produces empty output.
- Other columns are never read, regardless of name. Filters and rewrites pass them through; reports drop them.
"""
