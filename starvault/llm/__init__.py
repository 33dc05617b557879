"""Prepare text corpora for language model training.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* Documents are rows with ``doc_id`` and ``text``. Other columns are read only when a parameter
  names them, so they cannot collide with output columns.
* Null text is treated as empty, and texts are never truncated.
* Rows with the same ``doc_id`` and text are duplicates of one document. Rows that share only the
  ID, or have no ID, are distinct documents.
* An empty input produces an empty result with the usual schema.
"""
