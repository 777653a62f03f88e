"""Equi-joins that handle data skew, where one join key holds a large share of the rows.

Nothing is broadcast before its size has been measured.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from termfit.plans.checkpoints import Measured, checkpoint, measure, size_aggregates
from termfit.plans.limits import broadcast_bytes, join_cell_rows

# Caps the broadcast list of salted keys (16 bytes each). Any key beyond the cap produces less than
# 1 / _MAX_SPLIT_KEYS of the join output and is joined without salting.
_MAX_SPLIT_KEYS = 100_000

# Salt grid cells are hash-partitioned, so an even distribution needs several cells per partition.
_MAX_CELLS_PER_PARTITION = 8

_TIERS_PER_DOUBLING = 256

# Below this frequency, broadcasting a key costs more than shuffling its rows.
_MIN_BROADCAST_USES = 8

# If at most this fraction of a table's keys is needed, pre-filter it to avoid a full shuffle.
_SELECTED_FRACTION = 1 / 16

# Streaming repeats the broadcast in every batch, so used keys get only this fraction of the limit.
_USED_KEYS_FRACTION = 1 / 16


def look_up(
    rows: DataFrame,
    table: Measured,
    key: str,
    popularity: str,
    *,
    keep_unmatched: bool = False,
    counted: bool = False,
    share: float = 1,
) -> DataFrame:
    """Join rows to a lookup table that has a key frequency column, such as a vocabulary.

    The whole table is broadcast if it fits. Otherwise the most frequent keys that fit are
    broadcast, excluding any below a minimum frequency. Only rows with the remaining keys are
    shuffled; for word frequencies, these are few and evenly distributed. In that case ``rows`` is
    scanned twice, which is cheaper than a full shuffle.

    Args:
        rows: The left side of the join, which may be of any size.
        table: The lookup table.
        key: The join key column.
        popularity: The frequency column of ``table``. Must be positive and constant per key.
        keep_unmatched: Whether to use a left outer join.
        counted: Whether ``popularity`` was computed from ``rows``. If not, a key that is missing or
            rare in the table may still be hot, so the shuffled rows are checked for skew.
        share: The fraction of the broadcast limit available to the table or its frequent keys.
    """
    how = "left" if keep_unmatched else "inner"
    budget_bytes = share * broadcast_bytes(table.rows.sparkSession)
    if table.n_bytes <= budget_bytes:
        return rows.join(table.for_join, key, how)
    is_candidate = col(popularity) >= _MIN_BROADCAST_USES
    candidates = table.rows.where(is_candidate)
    is_frequent = is_candidate & _top_rows_within_budget(
        candidates, key, popularity, budget_bytes
    )
    frequent = table.rows.where(is_frequent)
    infrequent = table.rows.where(~is_frequent)
    remaining = rows.join(broadcast(frequent.select(key)), key, "left_anti")
    broadcast_joined = rows.join(broadcast(frequent), key)
    if counted:
        return broadcast_joined.unionByName(
            remaining.join(infrequent.hint("merge"), key, how)
        )
    remaining = checkpoint(remaining)
    infrequent = replace(table, rows=infrequent)
    remaining_joined = balanced_join(
        remaining, infrequent, key, keep_unmatched=keep_unmatched
    )
    return broadcast_joined.unionByName(remaining_joined)


def look_up_with_hot_key_broadcast(
    rows: DataFrame, table: Measured, key: str
) -> DataFrame:
    """Run an inner :func:`look_up`, broadcasting only the keys most frequent in ``rows``.

    The broadcast stays within a small fraction of the limit, regardless of the size of the table or
    of ``rows`` (for example, a streaming micro-batch). All other keys use a shuffle join. ``rows``
    is scanned more than once, so it should be materialized.
    """
    key_counts = measure(rows.groupBy(key).agg(count("*").alias("_uses")))
    lookup = table.rows.withColumn("_known", lit(True))
    if key_counts.n_rows <= _SELECTED_FRACTION * table.n_rows:
        lookup = lookup.join(key_counts.select(key).for_join, key, "left_semi")
    # Keep keys missing from the table so rows with an unmatched hot key are dropped before shuffling.
    used_lookup = measure(key_counts.rows.join(lookup.hint("merge"), key, "left"))
    joined = look_up(
        rows, used_lookup, key, "_uses", counted=True, share=_USED_KEYS_FRACTION
    )
    return joined.where("_known").drop("_uses", "_known")


def balanced_join(
    left: DataFrame,
    right: DataFrame | Measured,
    on: str | Sequence[str],
    *,
    keep_unmatched: bool = False,
    fans_out: bool = False,
) -> DataFrame:
    """Run a skew-aware equi-join. Both sides may contain duplicate keys.

    ``right`` is measured first. If it is small, it is broadcast and ``left`` is not shuffled.
    Otherwise an extra pass over ``left`` finds the hot keys, and their right rows are broadcast if
    they fit. If not, each hot key is salted over a 2D grid: left rows are distributed across the
    grid's rows, right rows across its columns, and each cell is joined as a separate key.

    Args:
        left: The side that may be of any size.
        right: The side that is more likely to be small.
        on: The join key columns, which must have the same names and types on both sides.
        keep_unmatched: Whether to use a left outer join.
        fans_out: Set this if co-located left rows may each match very many right rows. These
            high-fanout rows are then repartitioned even for a broadcast join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    how = "left" if keep_unmatched else "inner"
    if isinstance(right, DataFrame):
        right = measure(right)
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if right.fits_broadcast:
        balanced_left = (
            _repartition_high_fanout_rows(left, right, keys, n_partitions)
            if fans_out
            else left
        )
        return balanced_left.join(right.for_join, keys, how)

    grids = measure(
        _hot_key_grids(left, right.rows, keys, n_partitions, keep_unmatched)
    )
    if not grids.n_rows:
        return left.join(right.for_join, keys, how)

    if not (keep_unmatched or fans_out):
        is_hot = xxhash64(*keys) == col("_key_hash")
        hot_right = measure(right.rows.join(broadcast(grids.rows), is_hot, "left_semi"))
        if hot_right.fits_broadcast:
            remaining = left.join(broadcast(grids.rows), is_hot, "left_anti")
            return left.join(hot_right.for_join, keys).unionByName(
                remaining.join(right.for_join, keys)
            )

    # A fixed partition count stops Spark from coalescing cells with small input but large output.
    salted_keys = [*keys, "_row", "_column"]
    salted_left = _salt_and_replicate(
        left, keys, grids.rows, "_row", "_column"
    ).repartition(n_partitions, *salted_keys)
    salted_right = _salt_and_replicate(right.rows, keys, grids.rows, "_column", "_row")
    salted_right = salted_right.repartition(n_partitions, *salted_keys)
    return salted_left.join(salted_right.hint("merge"), salted_keys, how).drop(
        "_row", "_column"
    )


def _top_rows_within_budget(
    table: DataFrame, key: str, popularity: str, budget_bytes: float
) -> Column:
    """Return a predicate selecting the highest-frequency rows that fit in ``budget_bytes``.

    Each log2 frequency bucket is split into tiers by key hash, so an oversized bucket can be
    partially included.
    """
    log2_bucket = floor(log2(popularity))
    tier = log2_bucket * _TIERS_PER_DOUBLING + pmod(xxhash64(key), _TIERS_PER_DOUBLING)
    tier_sizes = table.groupBy(tier.alias("tier")).agg(*size_aggregates(table))
    # Safe to collect: a 64-bit count has at most 64 log2 buckets.
    for tier_id, _, n_bytes in sorted(tier_sizes.collect(), reverse=True):
        budget_bytes -= n_bytes
        if budget_bytes < 0:
            return tier > tier_id
    return lit(True)


def _repartition_high_fanout_rows(
    left: DataFrame, right: Measured, keys: list[str], n_partitions: int
) -> DataFrame:
    """Return ``left`` with the rows that match many right rows evenly repartitioned."""
    fanout_threshold = math.isqrt(join_cell_rows(left.sparkSession))
    if right.n_rows <= fanout_threshold:
        return left
    high_fanout_keys = measure(
        right.rows.groupBy(*keys).count().where(col("count") > fanout_threshold)
    )
    if not high_fanout_keys.n_rows:
        return left
    high_fanout_rows = left.join(high_fanout_keys.for_join, keys, "left_semi")
    repartitioned = high_fanout_rows.repartition(
        n_partitions, _deterministic_salt(left)
    )
    return left.join(high_fanout_keys.for_join, keys, "left_anti").unionByName(
        repartitioned
    )


def _hot_key_grids(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    n_partitions: int,
    keep_unmatched: bool,
) -> DataFrame:
    """Return the salt grid dimensions of each hot key as ``(_key_hash, _rows, _columns)``."""
    left_counts = left.groupBy(*keys).agg(count("*").cast("double").alias("_n_left"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("_n_right"))
    n_left = col("_n_left")
    n_right = coalesce("_n_right", lit(1))

    load_factor = n_left * n_right / join_cell_rows(left.sparkSession)
    n_cells = ceil(least(load_factor, lit(n_partitions * _MAX_CELLS_PER_PARTITION)))
    # Grid dimensions proportional to the row counts minimize replication. An outer join must not
    # replicate left rows, as each replica could be emitted as unmatched.
    proportional_rows = least(n_cells, ceil(sqrt(n_cells * n_left / n_right)))
    n_grid_rows = n_cells if keep_unmatched else proportional_rows

    return (
        left_counts.join(right_counts, keys, "left")
        .where(load_factor > 1)
        .orderBy(load_factor.desc())
        .limit(_MAX_SPLIT_KEYS)
        .groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(
            F.max(n_grid_rows).cast("int").alias("_rows"),
            F.max(ceil(n_cells / n_grid_rows)).cast("int").alias("_columns"),
        )
    )


def _salt_and_replicate(
    df: DataFrame, keys: list[str], grids: DataFrame, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Assign each row a salt bucket on ``salt_axis`` and replicate it along ``replica_axis``."""

    def axis_size(axis: str) -> Column:
        return coalesce(f"{axis}s", lit(1))

    return (
        df.withColumns({"_key_hash": xxhash64(*keys), "_salt": _deterministic_salt(df)})
        .join(broadcast(grids), "_key_hash", "left")
        .select(
            *df.columns,
            pmod("_salt", axis_size(salt_axis)).cast("int").alias(salt_axis),
            explode(sequence(lit(0), axis_size(replica_axis) - 1)).alias(replica_axis),
        )
    )


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries, so no row is lost or duplicated.

    This rules out random numbers, and also doubles, whose low-order bits depend on summation
    order. Including the partition ID spreads out otherwise identical rows.
    """
    stable_cols = (
        c.name for c in rows.schema if isinstance(c.dataType, IntegralType | StringType)
    )
    return xxhash64(spark_partition_id(), *stable_cols)
