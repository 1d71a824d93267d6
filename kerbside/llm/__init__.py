"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Its operators share two conventions:

- Row-level operators return all input rows, including duplicates, with their results as additional
  columns. These overwrite input columns with the same names.
- Cross-document operators treat the id as a unique document key; see
  :func:`kerbside.llm.frames.deduplicate_by_id`. They read only the specified columns.
"""
