"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Operators that score or flag
documents append a single struct column, named by the ``output`` argument, so other columns pass
through without name collisions. No other part of termfit imports this package.
"""
