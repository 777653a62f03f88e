"""Per-group top-k and lag operations that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
)

from termfit.errors import InvalidSettingsError
from termfit.plans.checkpoints import checkpoint

DEFAULT_TOP_K = 20


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank`` column.

    Each task keeps at most ``k`` rows per group before the shuffle, so a skewed group does not
    overload its reducer.
    """
    if k < 1:
        raise InvalidSettingsError(f"k must be at least 1, not {k}")
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only applies the pre-shuffle limit automatically up to this threshold.
        partitioned = df.withColumn("_slice", spark_partition_id())
        df = _rank_and_limit(partitioned, order_by, k, [*by, "_slice"]).drop(
            "_slice", "rank"
        )
    return _rank_and_limit(df, order_by, k, by)


def with_previous(
    df: DataFrame, by: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: the preceding row's ``value_col`` within the group, null for the first row.

    Equivalent to ``lag``, but scales to groups of any size. Rows are range-partitioned in sort
    order and ``lag`` runs within each partition. A group's first row in a partition takes its last
    value from the preceding partition. ``order_by`` must be unique within a group, and
    ``value_col`` must not be null.
    """
    partitioned = checkpoint(
        df.repartitionByRange(by, *order_by).withColumn("_slice", spark_partition_id())
    )
    boundary_values = (
        partitioned.groupBy(by, "_slice")
        .agg(max_by(value_col, struct(*order_by)).alias("_last"))
        .withColumn(
            "_handover", lag("_last").over(Window.partitionBy(by).orderBy("_slice"))
        )
    )
    partition_lag = lag(value_col).over(
        Window.partitionBy(by, "_slice").orderBy(*order_by)
    )
    return partitioned.join(boundary_values, [by, "_slice"], "left").select(
        *df.columns, coalesce(partition_lag, "_handover").alias("previous")
    )


def split_into_ranges(df: DataFrame, order_by: str, n_slices: int) -> list[DataFrame]:
    """Split a DataFrame into similarly sized timestamp or ID ranges. Nulls go in the first."""
    value = col(order_by)
    data_type = df.schema[order_by].dataType
    quantiles = percentile_approx(value, [i / n_slices for i in range(1, n_slices + 1)])
    # Collect as strings so timestamps are not shifted by the session or Python time zone.
    boundaries = (df.agg(quantiles.cast("array<string>")).first()[0] or [])[:-1]
    lower_filters = [
        lit(True),
        *(value > lit(boundary).cast(data_type) for boundary in boundaries),
    ]
    upper_filters = [
        *(value.isNull() | ~is_after for is_after in lower_filters[1:]),
        lit(True),
    ]
    return [
        df.where(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def _rank_and_limit(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)
