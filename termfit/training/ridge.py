"""Fit a single ridge model to a DataFrame of valid examples with any number of features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    lit,
    stddev_pop,
    when,
    zip_with,
)

from termfit.errors import EmptyInputError
from termfit.functions.vectors import vector_literal
from termfit.operators.condense import MAX_CONDENSED_WIDTH, ROW_COUNT
from termfit.operators.predictions import explode_features, predict
from termfit.training.blocks import BlockSet
from termfit.training.descent import DEFAULTS, Fit, Progress, Settings
from termfit.training.summary import Summary

TrainingSet = Summary | BlockSet

_NO_EXAMPLES_MESSAGE = "there is no usable example to train on"


@dataclass(frozen=True, eq=False)
class ScaledFit:
    """A fit on standardised features ``(x - centers) / spreads``."""

    fit: Fit
    centers: np.ndarray
    spreads: np.ndarray

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to examples with unscaled features."""
        slopes = self.fit.coefficients / self.spreads
        adjusted_prediction = col("prediction") - float(slopes @ self.centers)
        return predict(examples, slopes).withColumn("prediction", adjusted_prediction)


def reduce_examples(examples: DataFrame, width: int) -> TrainingSet:
    """Build the most efficient training representation in one pass. The result may be empty."""
    if width <= MAX_CONDENSED_WIDTH or ROW_COUNT in examples.columns:
        return Summary.of_examples(examples, width)
    return BlockSet.of_dense(examples, width)


def build_training_set(examples: DataFrame, width: int) -> TrainingSet:
    """Build a reusable training set with :func:`reduce_examples`, raising if it is empty."""
    training_set = reduce_examples(examples, width)
    if not training_set.n_rows:
        raise EmptyInputError(_NO_EXAMPLES_MESSAGE)
    return training_set


def ridge_train(
    examples: DataFrame,
    width: int,
    settings: Settings = DEFAULTS,
    start: Sequence[float] | None = None,
    progress: Progress | None = None,
) -> Fit:
    """Fit by gradient descent with backtracking line search, from ``start`` or from zeros."""
    return build_training_set(examples, width).fit(settings, start, progress)


def ridge_train_scaled(
    examples: DataFrame, width: int, settings: Settings
) -> ScaledFit:
    """Fit on features scaled to zero mean and unit variance. Constant features are unchanged."""
    means, stddevs = _compute_scaling_stats(examples)
    if width < MAX_CONDENSED_WIDTH:
        # Prepending a column of ones makes standardisation a linear map of the summary's columns.
        with_ones = examples.withColumn("features", array_prepend("features", 1.0))
        summary = Summary.of_examples(with_ones, width + 1)
        ones, features, labels = np.split(summary.factor, [1, -1], axis=1)
        data = Summary(
            np.hstack([(features - ones * means) / stddevs, labels]), summary.n_rows
        )
    else:
        centered = zip_with("features", vector_literal(means), lambda x, mean: x - mean)
        scaled = zip_with(
            centered, vector_literal(stddevs), lambda x, stddev: x / stddev
        )
        data = BlockSet.of_dense(examples.withColumn("features", scaled), width)
    return ScaledFit(data.fit(settings), means, stddevs)


def coefficient_table(spark: SparkSession, **vectors: np.ndarray) -> DataFrame:
    """Build a DataFrame with one row per ``feature_idx`` and one column per named vector."""
    table = pa.table(vectors)
    indices = pa.array(range(len(table)), pa.int32())
    return spark.createDataFrame(table.add_column(0, "feature_idx", indices))


def with_fit_metrics(coefficients: DataFrame, fit: Fit) -> DataFrame:
    """Add a run's ``updates``, ``grad_norm`` and ``converged`` to every row."""
    metrics = {
        "updates": fit.updates,
        "grad_norm": fit.grad_norm,
        "converged": fit.converged,
    }
    return coefficients.withColumns(
        {name: lit(value) for name, value in metrics.items()}
    )


def training_trace(spark: SparkSession, fit: Fit, start_time: float) -> DataFrame:
    """Return one ``(k, step, objective, grad_norm, elapsed_s)`` row per update.

    ``start_time`` is the value of ``time.monotonic()`` when training began.
    """
    steps, objectives, grad_norms, timestamps = np.array(fit.trace).T
    columns = {
        "k": np.arange(fit.updates, dtype=np.int32),
        "step": steps,
        "objective": objectives,
        "grad_norm": grad_norms,
        "elapsed_s": timestamps - start_time,
    }
    return spark.createDataFrame(pa.table(columns))


def _compute_scaling_stats(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    # Comparing min and max detects constant features exactly; their computed stddev may not be 0.
    has_variance = F.min("feature") < F.max("feature")
    stats = (
        examples.select(explode_features())
        .groupBy("feature_idx")
        .agg(
            when(has_variance, avg("feature")).otherwise(0.0).alias("center"),
            when(has_variance, stddev_pop("feature")).otherwise(1.0).alias("spread"),
        )
        .toArrow()
        .sort_by("feature_idx")
    )
    if not len(stats):
        raise EmptyInputError(_NO_EXAMPLES_MESSAGE)
    return stats["center"].to_numpy(), stats["spread"].to_numpy()
