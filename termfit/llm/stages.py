"""Helpers that truncate lineage between job steps and free each step's shuffle files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from termfit.plans.checkpoints import Measured, measure
from termfit.session import session_defaults

# A step's shuffle files are no longer needed once its result is on shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_measure(df: DataFrame, **totals: Column) -> Measured:
    """Checkpoint a DataFrame and collect its metrics, with shuffle file cleanup enabled."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return measure(df, **totals)


def spill_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Truncate lineage by writing a DataFrame to compressed Parquet and reading it back.

    Frees shuffle files like :func:`checkpoint_and_measure`. The caller must clean up ``path``.
    """
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def total_text_bytes(df: DataFrame) -> int:
    """Return the size of the ``text`` column in bytes, which jobs use to choose a shard count."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0
