"""Streaming jobs over incoming examples. Redelivered rows are deduplicated by ``example_id``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from termfit.errors import EmptyInputError
from termfit.operators.condense import ROW_COUNT, condense
from termfit.operators.predictions import predict, squared_error
from termfit.plans.checkpoints import checkpoint, measure
from termfit.sources.examples import filter_valid_examples
from termfit.streaming.base import StreamJob, merge_by_sum
from termfit.training.descent import DEFAULTS, Settings, initial_coefficients
from termfit.training.ridge import reduce_examples
from termfit.training.summary import Summary


class Scorer(StreamJob):
    """Emit ``(example_id, model_id, prediction)`` once per example, rejecting invalid features."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_id: int,
        coefficients: Sequence[float],
    ):
        super().__init__(spark, folder)
        self._model_id = model_id
        self._coefficients = coefficients
        self._predictions = self._table(
            "predictions", "example_id bigint, model_id bigint, prediction double"
        )
        self._rejected = self._table(
            "rejected", "example_id bigint, features array<double>"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Score before deduplicating to avoid shuffling the features of valid rows.
        invalid_features = when(col("prediction").isNull(), col("features"))
        return (
            predict(stream, self._coefficients)
            .select("example_id", "prediction", invalid_features.alias("features"))
            .dropDuplicates(["example_id"])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch)
        is_scored = col("prediction").isNotNull()
        scored = batch.where(is_scored).withColumn("model_id", lit(self._model_id))
        self._predictions.commit(batch_id, scored)
        self._rejected.commit(batch_id, batch.where(~is_scored))

    def result(self) -> DataFrame:
        return self._predictions.read()

    def rejected(self) -> DataFrame:
        """Return ``(example_id, features)`` for the examples that could not be scored."""
        return self._rejected.read()


class DailyError(StreamJob):
    """Maintain a model's ``(observed_date, n_rows, mse)``. Late data updates its event date."""

    def __init__(self, spark: SparkSession, folder: str, coefficients: Sequence[float]):
        super().__init__(spark, folder)
        self._coefficients = coefficients
        self._days = self._table(
            "days",
            "observed_date date, n_rows bigint, total double",
            merge_by_sum("n_rows", "total"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            squared_error(
                stream.where(col("observed_at").isNotNull()), self._coefficients
            )
            .select(
                "example_id",
                to_date("observed_at").alias("observed_date"),
                "squared_error",
            )
            .dropDuplicates(["example_id"])
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        aggregates = count("*").alias("n_rows"), F.sum("squared_error").alias("total")
        self._days.commit(
            batch_id, checkpoint(batch.groupBy("observed_date").agg(*aggregates))
        )

    def result(self) -> DataFrame:
        mse = (col("total") / col("n_rows")).alias("mse")
        return self._days.read().select("observed_date", "n_rows", mse)


class RidgeRefit(StreamJob):
    """Refit on all examples seen so far without rereading them, giving ``(coefficients, n_rows)``.

    History is stored as a condensed summary, so the cost per batch does not grow over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        self._width, self._settings = width, settings
        self._history = self._table(
            "history", f"{ROW_COUNT} bigint, features array<double>, label double"
        )
        self._models = self._table(
            "models", "coefficients array<double>, n_rows bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_valid_examples(stream, self._width)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = measure(batch)
        if not incoming.n_rows:
            return
        previous_history = self._history.read_last_batch(before=batch_id)
        combined = previous_history.unionByName(
            incoming.rows.withColumn(ROW_COUNT, lit(1))
        )
        history = self._history.commit(batch_id, condense(combined, self._width))
        summary = Summary.of_condensed(history.toArrow(), self._width)
        fit = summary.fit(self._settings)
        model = _create_single_row_df(
            self.spark, coefficients=fit.coefficients, n_rows=summary.n_rows
        )
        self._models.commit(batch_id, model)

    def result(self) -> DataFrame:
        if self._models.last_batch_id() is None:
            raise EmptyInputError("the stream has not brought a usable example yet")
        return self._models.read_last_batch()


class OnlineDescent(StreamJob):
    """Adapt a model to drift by taking one gradient step with line search per batch.

    The result contains one saved model per batch. ``mse_before`` is measured before training on
    the batch, so it is a running estimate of out-of-sample error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, width: int, lam: float = DEFAULTS.lam
    ):
        super().__init__(spark, folder)
        self._width = width
        self._one_step = Settings(lam=lam, max_iter=1)
        self._models = self._table(
            "models",
            "batch_id bigint, n_rows bigint, step double, mse_before double, mse_after double, "
            "coefficients array<double>",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_valid_examples(stream, self._width)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        data = reduce_examples(batch, self._width)
        if not data.n_rows:
            return
        previous_model = self._models.read_last_batch(before=batch_id).first()
        start = initial_coefficients(
            previous_model and previous_model["coefficients"], self._width
        )
        fit = data.fit(self._one_step, start)
        model = _create_single_row_df(
            self.spark,
            batch_id=batch_id,
            n_rows=data.n_rows,
            step=fit.trace[0].step,
            mse_before=data.mse(start),
            mse_after=data.mse(fit.coefficients),
            coefficients=fit.coefficients,
        )
        self._models.commit(batch_id, model)

    def result(self) -> DataFrame:
        return self._models.read()


def _deduplicate_valid_examples(stream: DataFrame, width: int) -> DataFrame:
    valid_examples = filter_valid_examples(stream, width).select(
        "example_id", "features", "label"
    )
    return valid_examples.dropDuplicates(["example_id"]).drop("example_id")


def _create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist([values]))
