"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from termfit.errors import InvalidSettingsError
from termfit.plans.limits import broadcast_bytes

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_ADAPTIVE = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, in-memory size and other observed metrics."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= broadcast_bytes(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if small enough, otherwise a sort-merge join hint."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns. The measured size remains valid as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave the setting unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise InvalidSettingsError(
                f"set {_CHECKPOINT_DIR} to a folder all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="termfit-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/termfit/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_in_place(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and sort order for later joins.

    Spark loses both under adaptive query execution, so AQE is disabled for this job.
    """
    conf = rows.sparkSession.conf
    previous_aqe = conf.get(_ADAPTIVE)
    conf.set(_ADAPTIVE, "false")
    try:
        return checkpoint(rows)
    finally:
        conf.set(_ADAPTIVE, previous_aqe)


def measure(rows: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint a DataFrame, collecting its size and any extra metrics in the same pass."""
    return _materialize_and_measure(rows, checkpoint, metrics)


def measure_preserving_partitioning(rows: DataFrame) -> Measured:
    """Like :func:`measure`, but preserve partitioning and order via :func:`checkpoint_in_place`."""
    return _materialize_and_measure(rows, checkpoint_in_place, {})


def measure_stored(rows: DataFrame) -> Measured:
    """Measure the size of an already materialized DataFrame without checkpointing it."""
    return Measured(rows, *rows.agg(*size_aggregates(rows)).first())


def size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    """Build ``n_rows`` and ``n_bytes`` aggregates: 8 bytes per value plus variable-length data."""
    row_bytes = " + ".join(
        _byte_size_sql(f"`{column.name}`", column.dataType) for column in rows.schema
    )
    return F.expr("count(*) AS n_rows"), F.expr(
        f"coalesce(sum({row_bytes}), 0) AS n_bytes"
    )


def _materialize_and_measure(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> Measured:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    materialized = materialize(
        rows.observe(observation, *size_aggregates(rows), *metric_cols)
    )
    observed = dict(observation.get)
    return Measured(
        materialized, observed.pop("n_rows"), observed.pop("n_bytes"), observed
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case NumericType() | BooleanType() | DatetimeType() | NullType():
            return "8L"
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case StructType():
            size_sql = " + ".join(
                _byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
            )
        case ArrayType(elementType=NumericType()):
            size_sql = f"8L * array_size({expr})"
        case ArrayType(elementType=element_type):
            size_sql = f"aggregate({expr}, 0L, (n, item) -> n + {_byte_size_sql('item', element_type)})"
        case MapType(keyType=key_type, valueType=value_type):
            parts = {f"map_keys({expr})": key_type, f"map_values({expr})": value_type}
            size_sql = " + ".join(
                _byte_size_sql(part, ArrayType(t)) for part, t in parts.items()
            )
        case _:
            size_sql = f"octet_length(CAST({expr} AS STRING))"
    return f"8L + coalesce({size_sql}, 0)"
