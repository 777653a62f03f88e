"""DataFrame transformations for term statistics, similarity and model evaluation.

*Documents* have one row per document, with a ``text`` column. *Scores* are sparse vectors in long
format: a key column identifying the vector, ``term`` and ``score``.
"""
