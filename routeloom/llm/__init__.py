"""Operators that prepare text corpora and embeddings for training language models.

Text operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and ``embedding``. Other
columns are ignored regardless of name, or passed through unchanged by operators that return their input columns.
Nothing else in the library depends on this package.
"""
