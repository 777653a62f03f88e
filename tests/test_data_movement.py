"""Tests for broadcast size per micro-batch in the text streaming jobs. All texts are synthetic."""

import itertools
from math import log, sqrt

import pytest
from pyspark.sql import DataFrame

from termfit.plans.limits import BROADCAST_BYTES
from termfit.sources.batch_table import BatchTable
from termfit.streaming import corpus
from tests.comparison import assert_rows, count_broadcast_rows
from tests.conftest import session_settings

WORDS = [
    "".join(letters) for letters in itertools.product("klmnprst", "aeiou", repeat=2)
]
CHANGES_SCHEMA = "change_id bigint, text string"


@pytest.fixture(params=["30000", "100000"], ids=["over the limit", "within the limit"])
def wordy_corpus(request, spark, frame):
    """Yield a corpus of 100 files, each with 16 words unique to that file."""
    rows = [(n, " ".join(WORDS[n::100])) for n in range(100)]
    with session_settings(spark, {BROADCAST_BYTES: request.param}):
        yield frame("file_id bigint, text string", rows)


@pytest.fixture
def commits(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that streaming jobs pass to ``BatchTable.commit``."""
    captured_dfs = []
    monkeypatch.setattr(
        BatchTable, "commit", lambda table, batch_id, rows: captured_dfs.append(rows)
    )
    return captured_dfs


def test_alerts_broadcast_only_batch_terms(
    spark, frame, tmp_path, wordy_corpus, commits
):
    searches = frame("search_id bigint, text string", [(1, "kaka"), (2, "tutu")])
    job = corpus.SearchAlerts(spark, str(tmp_path), wordy_corpus, searches, 0.1)
    job.process(frame(CHANGES_SCHEMA, [(7, "kaka kake unknown"), (8, None)]), 0)
    assert count_broadcast_rows(commits[0]) < 20
    assert_rows(commits[0], [(7, 1, sqrt(0.5))])


def test_tagging_broadcasts_only_batch_terms(
    spark, frame, tmp_path, wordy_corpus, commits
):
    job = corpus.KeywordTagger(spark, str(tmp_path), wordy_corpus)
    job.process(frame(CHANGES_SCHEMA, [(7, "kaka kake kake unknown"), (8, None)]), 0)
    assert count_broadcast_rows(commits[0]) < 20
    assert_rows(commits[0], [(7, 1, "kake", 2 * log(100)), (7, 2, "kaka", log(100))])


@pytest.mark.parametrize("n_writes", [1, 10], ids=["rare terms", "frequent terms"])
def test_tagging_limits_broadcast_size_for_large_batch_vocabulary(
    spark, frame, tmp_path, wordy_corpus, commits, n_writes
):
    changes = [(n, " ".join([*WORDS, "tutu", "unknown"])) for n in range(n_writes)]
    job = corpus.KeywordTagger(spark, str(tmp_path), wordy_corpus, k=len(WORDS) + 1)
    job.process(frame(CHANGES_SCHEMA, changes), 0)
    assert count_broadcast_rows(commits[0]) < len(WORDS) / 5
    top_terms = [
        ("tutu", 2 * log(100)),
        *((word, log(100)) for word in sorted({*WORDS} - {"tutu"})),
    ]
    expected = [
        (n, rank, *term_score)
        for n in range(n_writes)
        for rank, term_score in enumerate(top_terms, 1)
    ]
    assert_rows(commits[0], expected)
