"""Ridge regression on text whose vocabulary is too large for a single machine.

The examples are packed into blocks once and are not reshuffled. Each pass shuffles one value per
example and two per (block, term) pair. Vocabulary-sized vectors are stored as tables, each of
which is written once.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from termfit.functions.numbers import square
from termfit.operators.packed import Block, PackedVectors, scatter_add
from termfit.plans.checkpoints import Measured, measure
from termfit.training.descent import Fit, Settings
from termfit.training.krylov import conjugate_step, descend_in_subspace


def labelled_rows(vectors: PackedVectors, labels: DataFrame) -> DataFrame:
    """Join non-zero vectors to ``(example, label)`` and return ``(block, row, scale, label)``."""
    examples = vectors.places.where("length > 0").withColumnRenamed("key", "example")
    return examples.join(labels, "example").select(
        "block", "row", expr("1 / length AS scale"), col("label").cast("double")
    )


class Postings:
    """A distributed training set of labelled, L2-normalised vectors.

    Args:
        scores: Packed vectors, or rows of ``(example, label, term, score)``.
        labels: Rows of ``(example, label)``. Required if the vectors are packed.

    Attributes:
        start_objective: The objective value at zero.
        start: ``(term, df, vector)``, where ``vector`` is half the negative gradient at zero.
    """

    def __init__(
        self, scores: PackedVectors | DataFrame, labels: DataFrame | None = None
    ):
        if isinstance(scores, DataFrame):
            labels = scores.select("example", "label").distinct()
            scores = PackedVectors.of_scores(scores, "example")
        examples = labelled_rows(scores, labels).dropna()
        examples = measure(examples, mean_square=avg(square("label")))
        self._vectors = scores
        self._examples = scores.by_row(examples.rows, "examples")
        self._n_examples = max(examples.n_rows, 1)
        self.start_objective = examples.totals["mean_square"] or 0.0
        partials = scores.apply(
            _partial_label_product,
            self._examples,
            "term string, df bigint, pull double",
        )
        label_product = (F.sum("pull") / self._n_examples).alias("vector")
        self.start = measure(
            partials.groupBy("term").agg(F.sum("df").alias("df"), label_product)
        )

    def with_curvature(self, terms: Measured, lam: float) -> DataFrame:
        """Add ``bent = (X'X / n + lam) @ vector`` to a table of ``term``, ``df`` and ``vector``."""
        vector = self._vectors.by_term(terms.rows.select("term", "vector"), "vector")
        inputs = self._examples.join(vector.hint("merge"), "block")
        gram_product = (
            self._vectors.apply(
                _partial_gram_product, inputs, "term string, pull double"
            )
            .groupBy("term")
            .agg(F.sum("pull").alias("bent"))
        )
        matvec = col("bent") / self._n_examples + lam * col("vector")
        return terms.rows.join(gram_product, "term").withColumn("bent", matvec)

    def bend(self, terms: Measured, lam: float) -> tuple[Measured, float]:
        """Materialise :meth:`with_curvature` in one pass and return it with ``vector . bent``."""
        matvec = measure(
            self.with_curvature(terms, lam), along=expr("sum(vector * bent)")
        )
        return matvec, matvec.totals["along"] or 0.0

    def descend(self, settings: Settings) -> tuple[DataFrame, Fit]:
        """Run gradient descent from zeros and return the ``(term, weight)`` rows and the fit."""
        space = _TableKrylovSpace(self, settings.lam)
        fit = descend_in_subspace(space, settings)
        return space.point(fit.coefficients), fit

    def minimize(self, lam: float, tolerance: float) -> DataFrame:
        """Solve for ``(term, weight)`` by conjugate gradient, to a relative ``tolerance``."""
        zero_weight = lit(0.0).alias("weight")
        residual = col("vector").alias("residual")
        state = self.start.select("term", "df", zero_weight, residual, "vector")
        norm_sq = _squared_norm(state, "residual")
        threshold = tolerance**2 * norm_sq
        while norm_sq > threshold:
            matvec, curvature = self.bend(state, lam)
            step = conjugate_step(norm_sq, curvature)
            weight = (col("weight") + step * col("vector")).alias("weight")
            residual = (col("residual") - step * col("bent")).alias("residual")
            norm_sq, prev_norm_sq = (
                _squared_norm(matvec.select(residual), "residual"),
                norm_sq,
            )
            direction = (residual + norm_sq / prev_norm_sq * col("vector")).alias(
                "vector"
            )
            state = matvec.select("term", "df", weight, residual, direction)
        return state.rows.select("term", "weight")


class _TableKrylovSpace:
    """A Krylov space with one table per basis vector."""

    def __init__(self, postings: Postings, lam: float):
        self._postings, self._lam = postings, lam
        self._basis: list[DataFrame] = []
        gradient = (-2 * col("vector")).alias("next")
        self._terms = postings.start.select(
            "term", "df", lit(0.0).alias("earlier"), gradient
        )
        self._length = math.sqrt(_squared_norm(self._terms, "next"))
        self.start_objective, self.start_grad_norm = (
            postings.start_objective,
            self._length,
        )

    def grow(self) -> tuple[float, float]:
        basis_vector = (col("next") / (self._length or 1.0)).alias("vector")
        terms = self._terms.select("term", "df", "earlier", basis_vector)
        matvec, alpha = self._postings.bend(terms, self._lam)
        self._basis.append(matvec.rows)
        residual = col("bent") - self._length * col("earlier") - alpha * col("vector")
        self._terms = matvec.select(
            "term", "df", expr("vector AS earlier"), residual.alias("next")
        )
        self._length = math.sqrt(_squared_norm(self._terms, "next"))
        return alpha, self._length

    def point(self, coordinates: np.ndarray) -> DataFrame:
        scaled_vectors = (
            table.select("term", (col("vector") * coordinate).alias("weight"))
            for coordinate, table in zip(coordinates.tolist(), self._basis, strict=True)
        )
        return (
            reduce(DataFrame.union, scaled_vectors)
            .groupBy("term")
            .agg(F.sum("weight").alias("weight"))
        )


def _squared_norm(terms: Measured, column: str) -> float:
    return terms.rows.agg(F.sum(square(column))).first()[0] or 0.0


def _partial_label_product(block: Block, examples: list[pa.Array]) -> dict:
    """Compute one block's contribution to ``X' y`` for the terms in its labelled examples."""
    rows, scales, labels = map(np.asarray, examples)
    block = block.only(np.isin(block.rows, rows))
    doc_freq = np.bincount(block.columns)
    used_cols = np.flatnonzero(doc_freq)
    product = block.weighted_sum(scatter_add(len(block.keys), rows, scales * labels))
    return {
        "term": block.terms.take(used_cols),
        "df": doc_freq[used_cols],
        "pull": product[used_cols],
    }


def _partial_gram_product(
    block: Block, examples: list[pa.Array], vector: list[pa.Array]
) -> dict:
    """Compute one block's contribution to ``X'X @ vector``."""
    (rows, scales, _), (columns, values) = examples, map(np.asarray, vector)
    margins = block.dots(scatter_add(len(block.terms), columns, values))
    product = block.weighted_sum(
        margins * scatter_add(len(block.keys), rows, scales) ** 2
    )
    return {"term": block.terms.take(columns), "pull": product[columns]}
