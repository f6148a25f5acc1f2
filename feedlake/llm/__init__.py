"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with `doc_id` and `text` columns and follow these rules:

- Texts are never truncated, regardless of length. Null text is treated as an empty string.
- Each input row produces one output row, so duplicates are preserved and empty input stays empty.
  Ids may be null or duplicated, so texts are identified by content hash where needed.
- Other columns are never read. Added columns overwrite existing columns of the same name.

Nothing else in the library imports this package.
"""
