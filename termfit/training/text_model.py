"""Ridge regression on text, with one weight per term.

Each document is represented by its L2-normalised TF-IDF vector. If the vocabulary is small enough,
the weights are broadcast as a single array. Otherwise they are stored in a table and joined to the
data, so the vocabulary need not fit on one machine. Both strategies produce the same weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
)

from termfit.functions.numbers import is_finite
from termfit.operators.packed import Block, PackedVectors, scatter_add
from termfit.operators.tfidf import document_tfidf
from termfit.plans.checkpoints import measure, measure_stored
from termfit.sources.filesystem import save_table
from termfit.training.blocks import BlockSet
from termfit.training.descent import DEFAULTS, Fit, Settings
from termfit.training.postings import Postings, labelled_rows

_MODEL_SCHEMA = "term string, df bigint, idf double, weight double"
_STRIPES = 64


@dataclass(frozen=True)
class TextModel:
    """A fitted text model with one ``(term, df, idf, weight)`` row per corpus term.

    Terms that appear in no training example have a null weight. They are kept because they still
    contribute to the norm of a document's vector.
    """

    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load a saved model."""
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def save(self, path: str) -> "TextModel":
        """Save the weights with the IDF values they depend on, and return the reloaded model."""
        save_table(self.terms, path)
        return TextModel.load(self.terms.sparkSession, path)

    def predict(self, documents: DataFrame, key: str) -> DataFrame:
        """Return ``(key, prediction)`` per document, predicting 0 if it has no weighted terms."""
        scores = document_tfidf(documents, key, measure_stored(self.terms))
        score = col("score")
        prediction = try_divide(
            F.sum(score * col("weight")), sqrt(F.sum(score * score))
        )
        return (
            scores.unionByName(documents.select(key), allowMissingColumns=True)
            .groupBy(key)
            .agg(coalesce(prediction, lit(0.0)).alias("prediction"))
        )


class TextRegression:
    """A partially labelled corpus, preprocessed once and reusable across fits.

    Args:
        documents: The full corpus. Unlabelled documents contribute to the IDF.
        key: The document ID column.
        labels: ``(key, label)``, at most one row per document.
    """

    def __init__(self, documents: DataFrame, key: str, labels: DataFrame):
        vectors = PackedVectors.of_texts(documents, key)
        solver_cls = _BroadcastSolver if vectors.terms.fits_broadcast else _JoinSolver
        self._solver = solver_cls(
            vectors, labels.select(col(key).alias("example"), "label")
        )

    def descend(self, settings: Settings = DEFAULTS) -> tuple[TextModel, int]:
        """Run gradient descent from zeros and return the final model and the number of updates."""
        terms, fit = self._solver.descend(settings)
        return TextModel(terms), fit.updates

    def minimize(self, lam: float, tolerance: float = 1e-4) -> TextModel:
        """Fit until the gradient norm is at most ``tolerance`` times its value at zero."""
        return TextModel(self._solver.minimize(lam, tolerance))


def mean_labels(observations: DataFrame, key: str, value_col: str) -> DataFrame:
    """Average each key's finite values into ``(key, label)``, omitting keys that have none."""
    return (
        observations.where(is_finite(value_col))
        .groupBy(key)
        .agg(avg(value_col).alias("label"))
    )


class _BroadcastSolver:
    """Solver that maps each term to an array index (slot) and packs examples into sparse blocks."""

    def __init__(self, vectors: PackedVectors, labels: DataFrame):
        # Number terms within each hash bucket. The few unused slots are all-zero features.
        bucket = pmod(F.hash("term"), _STRIPES)
        index_in_bucket = (
            row_number().over(Window.partitionBy(bucket).orderBy("term")) - 1
        )
        terms = vectors.terms.rows.withColumn(
            "slot", index_in_bucket * _STRIPES + bucket
        )
        terms = measure(terms, last=F.max("slot"))
        slots = vectors.by_term(terms.rows.select("term", "slot"), "slots").hint(
            "merge"
        )
        examples = vectors.apply(
            _sparse_examples,
            vectors.by_row(labelled_rows(vectors, labels), "examples").join(
                slots, "block"
            ),
            "features array<struct<slot: int, score: double>>, scale double, label double",
        )
        self._terms = terms.rows
        self._data = BlockSet.of_sparse(examples, (terms.totals["last"] or 0) + 1)

    def descend(self, settings: Settings) -> tuple[DataFrame, Fit]:
        fit = self._data.fit(settings)
        return self._model_terms(fit.coefficients), fit

    def minimize(self, lam: float, tolerance: float) -> DataFrame:
        return self._model_terms(self._data.minimize(lam, tolerance))

    def _model_terms(self, weights: np.ndarray) -> DataFrame:
        slots = self._data.used_columns()
        table = pa.table({"slot": slots, "weight": weights[slots]})
        slot_weights = self._terms.sparkSession.createDataFrame(table)
        return self._terms.join(slot_weights, "slot", "left").drop("slot")


class _JoinSolver:
    """Solver that stores every vocabulary-sized vector in a distributed table."""

    def __init__(self, vectors: PackedVectors, labels: DataFrame):
        self._postings = Postings(vectors, labels)
        self._terms = vectors.terms.rows

    def descend(self, settings: Settings) -> tuple[DataFrame, Fit]:
        weights, fit = self._postings.descend(settings)
        return self._terms.join(weights, "term", "left"), fit

    def minimize(self, lam: float, tolerance: float) -> DataFrame:
        return self._terms.join(self._postings.minimize(lam, tolerance), "term", "left")


def _sparse_examples(
    block: Block, examples: list[pa.Array], slots: list[pa.Array]
) -> dict:
    """Return one sparse row per labelled example in a block, with terms mapped to their slots."""
    sort_order = np.argsort(examples[0].to_numpy())
    rows, scales, labels = (np.asarray(field)[sort_order] for field in examples)
    block = block.only(np.isin(block.rows, rows))
    term_to_slot = scatter_add(len(block.terms), *slots).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [term_to_slot[block.columns], block.scores], ["slot", "score"]
    )
    offsets = np.append(np.searchsorted(block.rows, rows), len(entries)).astype(
        np.int32
    )
    features = pa.ListArray.from_arrays(offsets, entries)
    return {"features": features, "scale": scales, "label": labels}
