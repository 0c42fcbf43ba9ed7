"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) or of vectors. ``jobs`` applies each to a folder of
tables. Nothing else in the library imports this package.
"""
