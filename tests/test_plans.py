"""Tests for correctness and skew handling in joins, rankings and checkpoints."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from termfit.errors import InvalidSettingsError
from termfit.plans import checkpoints, ordering
from termfit.plans.checkpoints import measure
from termfit.plans.joins import balanced_join, look_up
from termfit.plans.limits import BROADCAST_BYTES, JOIN_CELL_ROWS
from tests.comparison import (
    assert_rows,
    count_broadcast_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tests.conftest import session_settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some keys are null."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 70 END")
    return spark.range(600).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "broadcast_bytes", ["0", "600", "1000000"], ids=["grid", "hot", "all"]
)
def test_balanced_join_matches_native_join(spark, skewed, how, broadcast_bytes):
    right_df = skewed.where("id < 50").withColumnRenamed("id", "other")
    with session_settings(
        spark, {BROADCAST_BYTES: broadcast_bytes, JOIN_CELL_ROWS: "10"}
    ):
        joined_df = balanced_join(skewed, right_df, "key", keep_unmatched=how == "left")
    assert_rows(joined_df, collect_rows(skewed.join(right_df, "key", how)))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_balanced_join_distributes_key_skewed_on_both_sides(
    spark, skewed, broadcast_bytes
):
    left_df = skewed.coalesce(1)
    right_df = skewed.withColumnRenamed("id", "other")
    with session_settings(
        spark, {BROADCAST_BYTES: broadcast_bytes, JOIN_CELL_ROWS: "400"}
    ):
        joined_df = balanced_join(left_df, right_df, "key", fans_out=True)
    assert joined_df.count() == left_df.join(right_df, "key").count()
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", ["0", "100", "1000000"])
def test_look_up_matches_native_join(spark, skewed, how, broadcast_bytes):
    lookup = measure(skewed.where("key < 50").groupBy("key").count())
    with session_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        joined_df = look_up(
            skewed, lookup, "key", "count", keep_unmatched=how == "left"
        )
    assert_rows(joined_df, collect_rows(skewed.join(lookup.rows, "key", how)))


@pytest.mark.parametrize("join", [partial(look_up, popularity="count"), balanced_join])
def test_hot_key_rows_are_not_shuffled(spark, skewed, join):
    lookup = measure(skewed.groupBy("key").count())
    df = checkpoints.checkpoint(
        skewed.repartition(8).withColumn("home", spark_partition_id())
    )
    with session_settings(spark, {BROADCAST_BYTES: "100", JOIN_CELL_ROWS: "100"}):
        assert not lookup.fits_broadcast
        joined_df = join(df, lookup, "key").withColumn("task", spark_partition_id())
    partition_pairs = collect_rows(
        joined_df.where("key = 0").select("home", "task").distinct()
    )
    assert len(partition_pairs) == len({task for _, task in partition_pairs}) == 8


def test_frequency_tier_over_size_limit_is_partially_broadcast(spark):
    lookup = measure(
        spark.range(4000).select(col("id").alias("key"), lit(40).alias("uses"))
    )
    df = spark.range(4000, numPartitions=1).toDF("key")
    with session_settings(spark, {BROADCAST_BYTES: str(lookup.n_bytes // 2)}):
        joined_df = look_up(df, lookup, "key", "uses", counted=True)
    unshuffled_df = joined_df.withColumn("task", spark_partition_id()).where("task = 0")
    assert joined_df.count() == 4000 and 1900 < unshuffled_df.count() <= 2000


def test_infrequent_keys_of_large_table_are_not_broadcast(spark):
    df = spark.range(4000).select(expr("if(id % 2 = 0, id % 10, id) AS key"))
    lookup = measure(df.groupBy("key").count())
    with session_settings(spark, {BROADCAST_BYTES: str(lookup.n_bytes // 2)}):
        joined_df = look_up(df, lookup, "key", "count", counted=True)
    assert 5 <= count_broadcast_rows(joined_df) <= 10
    assert_rows(joined_df, collect_rows(df.join(lookup.rows, "key")))


def test_unmatched_hot_key_is_distributed_across_partitions(spark):
    lookup = measure(
        spark.range(1, 500).select(col("id").alias("key"), lit(1).alias("uses"))
    )
    df = spark.range(6000).withColumn("key", expr("if(id % 2 = 0, 0, id % 500)"))
    with session_settings(spark, {BROADCAST_BYTES: "100", JOIN_CELL_ROWS: "50"}):
        joined_df = look_up(df, lookup, "key", "uses", keep_unmatched=True)
    assert joined_df.count() == 6000 and max_partition_fraction(joined_df) < 0.3


def test_table_over_size_limit_is_not_broadcast(spark, skewed):
    with session_settings(spark, {BROADCAST_BYTES: "100"}):
        assert "Broadcast" not in get_physical_plan(
            balanced_join(skewed, skewed.select("id"), "id")
        )


def test_measured_sizes_include_nested_content(frame):
    ddl = "a string, b array<double>, c array<struct<term: string>>, d map<string, int>"
    row = ("é" * 500, [1.0] * 100, [{"term": "x" * 300}], {"y" * 400: 1})
    measured = measure(frame(ddl, [row, (None,) * 4]))
    assert measured.n_rows == 2
    assert 1000 + 800 + 300 + 400 <= measured.n_bytes <= 2700
    assert checkpoints.measure_stored(measured.rows).n_bytes == measured.n_bytes


def test_task_retry_does_not_duplicate_metrics_or_rows(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a made-up executor failure")

    flaky_df = spark.range(1000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    measured = measure(flaky_df, total=F.sum("id"))
    assert (measured.n_rows, measured.totals["total"]) == (1000, sum(range(1000)))
    assert_rows(measured.rows, zip(range(1000)))


def test_work_dirs_are_unique_and_under_session_checkpoint_dir(spark):
    base_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or checkpoints.get_checkpoint_dir(spark)
    assert checkpoints.new_work_dir(spark, "x").startswith(base_dir)
    assert checkpoints.new_work_dir(spark, "x") != checkpoints.new_work_dir(spark, "x")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_returns_first_k_rows_per_group(spark, k):
    df = spark.range(3000).withColumn("key", col("id") % 2)
    expected = [(i, i % 2, i // 2 + 1) for i in range(2 * k)]
    assert_rows(ordering.top_k(df, ["id"], k, by=["key"]), expected)


def test_top_k_requires_positive_k(skewed):
    with pytest.raises(InvalidSettingsError):
        ordering.top_k(skewed, ["id"], 0)


def test_with_previous_matches_lag_when_group_spans_partitions(spark, skewed):
    df = skewed.dropna()
    lag = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = ordering.with_previous(df, "key", ["id"], "id")
    assert_rows(result, collect_rows(df.withColumn("previous", lag)))


def test_range_splits_are_ordered_and_contain_each_row_once(skewed):
    first, second, third = ordering.split_into_ranges(skewed, "key", 3)
    assert_rows(first.union(second).union(third), collect_rows(skewed))
    assert max(collect_rows(second))[0] < min(collect_rows(third))[0]
