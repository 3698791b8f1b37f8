"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, a *word* is
a sequence of characters other than ASCII whitespace. ``queries`` applies each operator to a directory of Parquet
tables. Nothing else in the library depends on this package.
"""
