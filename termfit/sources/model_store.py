"""A persistent table of named models with upsert semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from termfit.sources.batch_table import BatchTable
from termfit.sources.coefficients import write_coefficient_files

_SCHEMA = "beta_path string, model_id bigint, coefficients array<double>"


class ModelStore:
    """Models keyed by ``beta_path``. For each path, the highest ``model_id`` is the latest version.

    Each model is a single row, so replacing it leaves no stale coefficients. Upserts are
    idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark,
            path,
            _SCHEMA,
            merge=lambda snapshot, updates: _get_latest_models(
                snapshot.unionByName(updates)
            ),
        )

    def upsert(self, models: DataFrame) -> None:
        """Upsert models given as ``(beta_path, model_id, coefficients)``."""
        last_id = self._table.last_batch_id()
        self._table.commit(
            0 if last_id is None else last_id + 1, _get_latest_models(models)
        )

    def read(self) -> DataFrame:
        """Return the latest model for each path."""
        return self._table.read()

    def export(self, path: str) -> None:
        """Write each current model as a single-line file, partitioned by ``model_id``."""
        write_coefficient_files(self.read(), "model_id", path)


def _get_latest_models(models: DataFrame) -> DataFrame:
    return models.groupBy("beta_path").agg(
        F.max("model_id").alias("model_id"),
        max_by("coefficients", "model_id").alias("coefficients"),
    )
