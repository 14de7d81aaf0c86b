"""Operators that turn a text corpus into training data for language models.

They take DataFrames of documents with an integer `doc_id` column and a `text` column. Nothing else
in the library depends on this package.
"""
