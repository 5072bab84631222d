"""Preparation of text corpora for language-model training: extraction, filtering, deduplication and packing.

The operators read ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as empty, and long text is never truncated.
* A null ``doc_id`` stays null in the output and sorts after every other id.
* Rows with the same id and text are one document, and each of them gets that document's result.
  Rows that share only the id are different documents.
* Other columns are ignored, regardless of name. Empty input produces empty output.
"""
