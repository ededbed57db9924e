"""Operators that prepare a text corpus for training language models.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``. Other
columns are ignored or passed through unchanged, regardless of their names. Nothing else in the
library depends on this package.
"""
