"""Operators that turn a raw text corpus into training data for language models.

*Documents* are any DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library
imports this package.
"""
