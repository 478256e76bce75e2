"""Operators that turn a large text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and ignore other columns unless documented otherwise.
Nothing else in the library imports this package. See ``README.md`` in this directory for an overview.
"""
