"""Tests for stored tables and streaming jobs under late data, redeliveries, replays and crashes."""

from datetime import date, datetime
from math import log
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termfit.sources.batch_table import BatchTable
from termfit.sources.model_store import ModelStore
from termfit.streaming import corpus, examples
from termfit.streaming.base import merge_by_sum, read_parquet_stream
from termfit.streaming.term_store import TermCountStore
from tests.brute_force import Problem
from tests.comparison import assert_rows
from tests.odd_tables import make_arrow_table

CHANGES_SCHEMA = "change_id bigint, file_id bigint, is_deleted boolean, changed_at timestamp_ntz, text string"
EXAMPLES = (
    "example_id bigint, features array<double>, label double, observed_at timestamp_ntz"
)

MONDAY = datetime(2025, 7, 7, 23, 59)
TUESDAY = datetime(2025, 7, 8)

FIRST_CHANGES = [(1, 1, False, TUESDAY, "new new"), (2, 2, True, TUESDAY, "ignored")]
LATE_CHANGES = [
    FIRST_CHANGES[0],
    (3, 1, False, MONDAY, "old"),
    (4, 2, False, MONDAY, "old"),
    (5, 4, False, TUESDAY, "new kept"),
    (6, 99, True, TUESDAY, None),
]

FIRST_EXAMPLES = [
    (1, [1, 0], 1, TUESDAY),
    (2, [0, 1], 2, TUESDAY),
    (9, [1], 1, TUESDAY),
]
LATE_EXAMPLES = [*FIRST_EXAMPLES[1:], (3, [1, 1], 3, MONDAY)]


@pytest.fixture
def standing(frame):
    return frame(
        "file_id bigint, text string", [(1, "old"), (2, "old gone"), (3, "kept")]
    )


@pytest.fixture
def through_a_crash(spark, tmp_path):
    """Run a job on two micro-batches, crash it after it writes the second, then restart it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_crash(
        job_class, job_args: tuple, ddl: str, first_batch: list, second_batch: list
    ):
        class CrashingJob(job_class):
            def process(self, batch, batch_id):
                super().process(batch, batch_id)
                raise OSError("a made-up crash before Spark records the batch as done")

        def run_job(cls):
            job = cls(spark, str(tmp_path / "job"), *job_args)
            job.catch_up(read_parquet_stream(spark, str(input_dir), ddl))
            return job

        pq.write_table(make_arrow_table(ddl, first_batch), input_dir / "first.parquet")
        run_job(job_class)
        pq.write_table(
            make_arrow_table(ddl, second_batch), input_dir / "second.parquet"
        )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_job(CrashingJob)
        return run_job(job_class)

    return run_with_crash


def test_idf_reflects_updates_and_deletes(through_a_crash, standing):
    job = through_a_crash(
        corpus.RunningIdf, (standing,), CHANGES_SCHEMA, FIRST_CHANGES, LATE_CHANGES
    )
    assert_rows(job.result(), [("new", 2, log(3 / 2)), ("kept", 2, log(3 / 2))])


def test_late_writes_are_aggregated_by_event_date(through_a_crash):
    job = through_a_crash(
        corpus.DailyTopTerms, (1,), CHANGES_SCHEMA, FIRST_CHANGES, LATE_CHANGES
    )
    assert_rows(
        job.result(), [(date(2025, 7, 7), 1, "old", 2), (date(2025, 7, 8), 1, "new", 3)]
    )


def test_each_write_is_tagged_exactly_once(through_a_crash, standing):
    batches = LATE_CHANGES[:2], LATE_CHANGES
    job = through_a_crash(corpus.KeywordTagger, (standing,), CHANGES_SCHEMA, *batches)
    expected = [
        (3, 1, "old", log(1.5)),
        (4, 1, "old", log(1.5)),
        (5, 1, "kept", log(3)),
    ]
    assert_rows(job.result(), expected)


def test_each_match_is_reported_exactly_once(through_a_crash, frame, standing):
    searches = frame(
        "search_id bigint, text string", [(1, "kept unknown"), (2, "old gone")]
    )
    job_args = (standing, searches, 0.5)
    batches = (LATE_CHANGES[3:], LATE_CHANGES)
    job = through_a_crash(corpus.SearchAlerts, job_args, CHANGES_SCHEMA, *batches)
    assert_rows(job.result(), [(5, 1, 1.0)])


def test_late_examples_are_aggregated_by_event_date(through_a_crash):
    job = through_a_crash(
        examples.DailyError, ([1, 1],), EXAMPLES, FIRST_EXAMPLES, LATE_EXAMPLES
    )
    assert_rows(job.result(), [(date(2025, 7, 7), 1, 1.0), (date(2025, 7, 8), 2, 0.5)])


def test_duplicate_only_batch_does_not_update_model(through_a_crash):
    job = through_a_crash(
        examples.OnlineDescent, (2,), EXAMPLES, FIRST_EXAMPLES, FIRST_EXAMPLES
    )
    assert_rows(job.result().select("batch_id", "n_rows"), [(0, 2)])


def test_each_example_is_scored_or_rejected_exactly_once(through_a_crash):
    job = through_a_crash(
        examples.Scorer, (7, [1, 10]), EXAMPLES, FIRST_EXAMPLES, LATE_EXAMPLES
    )
    assert_rows(job.result(), [(1, 7, 1.0), (2, 7, 10.0), (3, 7, 11.0)])
    assert_rows(job.rejected(), [(9, [1.0])])


def test_ridge_refit_matches_batch_fit(through_a_crash):
    job = through_a_crash(
        examples.RidgeRefit, (2,), EXAMPLES, FIRST_EXAMPLES, LATE_EXAMPLES
    )
    assert_rows(job.result(), [([1.0048, 1.9904], 3)])


def test_online_descent_takes_one_step_per_batch(through_a_crash):
    job = through_a_crash(
        examples.OnlineDescent, (2,), EXAMPLES, FIRST_EXAMPLES, LATE_EXAMPLES
    )
    first_coefs, _ = Problem(np.eye(2), np.array([1.0, 2.0])).descend(max_iter=1)
    second_coefs, _ = Problem(np.ones((1, 2)), np.array([3.0])).descend(
        first_coefs, max_iter=1
    )
    models = job.result().select("batch_id", "n_rows", "coefficients")
    assert_rows(models, [(0, 2, first_coefs.tolist()), (1, 1, second_coefs.tolist())])


@pytest.mark.parametrize(
    "batches",
    [[FIRST_CHANGES + LATE_CHANGES], [LATE_CHANGES, FIRST_CHANGES, LATE_CHANGES]],
)
def test_stored_counts_do_not_depend_on_batching(
    spark, frame, tmp_path, standing, batches
):
    store = TermCountStore(spark, str(tmp_path))
    store.load(standing)
    for batch_id, batch in enumerate(batches):
        store.apply(frame(CHANGES_SCHEMA, batch), batch_id)
    assert_rows(
        store.counts(), [(1, "new", 2), (3, "kept", 1), (4, "new", 1), (4, "kept", 1)]
    )


def test_commit_is_idempotent_across_replays_crashes_and_snapshots(
    spark, frame, tmp_path
):
    ddl = "name string, n bigint"
    table = BatchTable(spark, str(tmp_path), ddl, merge_by_sum("n"), snapshot_every=2)
    failed_attempt_dir = Path(tmp_path, "batch_1", "attempt-crashed")
    failed_attempt_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(ddl, [("a", 1000)]), failed_attempt_dir / "part-0.parquet"
    )
    assert_rows(table.read(), [])

    for batch_id in (0, 0, 1, 1, 2):
        table.commit(batch_id, frame(ddl, [("a", 10**batch_id)]))
    assert (tmp_path / "snapshot_1").is_dir()
    assert_rows(table.read(), [("a", 111)])
    assert_rows(table.read(before=1), [("a", 1)])


def test_append_only_table_compacts_batches_into_segments(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", segment_every=3)
    failed_attempt_dir = Path(tmp_path, "segment_1", "attempt-crashed")
    failed_attempt_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("id bigint", [(-1,)]), failed_attempt_dir / "part-0.parquet"
    )

    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.commit(
            batch_id, spark.range(4 * batch_id, 4 * batch_id + 4, numPartitions=4)
        )
    assert_rows(table.read(), [(n,) for n in range(28)])
    assert len(table.read().inputFiles()) == 2 + 4
    assert_rows(table.read(before=5), [(n,) for n in range(20)])
    assert_rows(table.read_last_batch(before=3), [(n,) for n in range(8, 12)])


def test_lookup_prunes_files_without_matching_keys(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path / "a table %41"), "id bigint")
    table.commit(0, spark.range(80, numPartitions=8))
    actual = table.read_matching(frame("id bigint", [(3,), (77,), (99,)]))
    assert_rows(actual, [(3,), (77,)])
    assert len(actual.inputFiles()) == 2


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "id bigint, n bigint", merge_by_sum("n"), snapshot_every=1
    )
    table.commit_snapshot(0, spark.range(100_000).selectExpr("id", "1 AS n"))
    table.commit(1, spark.range(1).selectExpr("id", "1 AS n"))
    assert not (tmp_path / "snapshot_1").exists()
    assert_rows(table.read().where("id < 2"), [(0, 2), (1, 1)])


def test_upsert_replaces_entire_model_with_latest_version(spark, frame, tmp_path):
    ddl = "beta_path string, model_id bigint, coefficients array<double>"
    store = ModelStore(spark, str(tmp_path / "store"))
    initial_models = frame(ddl, [("m", 1, [1, 2, 3]), ("M", 2, [9])])
    for models in (initial_models, frame(ddl, [("m", 3, [0.5, 4])]), initial_models):
        store.upsert(models)
    store.export(str(tmp_path / "files"))
    assert_rows(store.read(), [("m", 3, [0.5, 4.0]), ("M", 2, [9.0])])
    assert [path.read_text() for path in tmp_path.glob("files/model_id=3/part-*")] == [
        "0.5,4.0\n"
    ]
