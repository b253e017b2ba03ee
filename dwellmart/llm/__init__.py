"""Prepare text corpora for language model training: extract, filter, deduplicate, mix and pack.

The operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

* Null text is treated as an empty string, and text is always processed in full. Character-level operations
  treat invalid UTF-8 bytes as U+FFFD.
* A document is identified by the combination of its ID and text. Rows that match on both are duplicates. Rows
  with different text are distinct documents, even if their IDs are equal or null. Null IDs sort last.
* An output column overwrites an input column of the same name. Other columns do not affect the result.
* Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""
