"""Operators that prepare text and embeddings for language-model training.

Nothing outside this package imports it.  Documents come as a DataFrame with an
integer ``doc_id`` (unique) and a ``text`` column; other columns are ignored.
"""
