"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames of documents with an integer ``doc_id`` and a ``text`` column, and ignore other
columns unless documented otherwise. Nothing else in the library depends on this package.
"""
