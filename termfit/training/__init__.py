"""Ridge regression training.

The objective is quadratic, so Spark can reduce a dataset of any size to a small quadratic problem
on which gradient descent takes exactly the same steps as on the full data. Narrow data is reduced
in one pass (``summary``), wide or sparse data in a few (``blocks``, ``krylov``, ``text_model``).
"""
