"""Tests for sketch error bounds on adversarial input."""

import itertools
import math

import pytest
from pyspark.sql.functions import col, concat_ws, expr, size, translate

from termfit.errors import InvalidSettingsError
from termfit.operators import sketches
from tests.comparison import assert_rows, collect_rows

N_DOCUMENTS = 50_000


@pytest.fixture
def mostly_unique_words(spark):
    """Return documents with one unique term each, plus ``often`` (10%) or ``always`` (90%)."""
    unique_term = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    text = concat_ws(" ", unique_term, expr("if(id % 10 = 0, 'often', 'always')"))
    return spark.range(N_DOCUMENTS).select(
        expr("id % 2").alias("half"), text.alias("text")
    )


def test_frequent_terms_with_more_terms_than_counters(mostly_unique_words):
    total, min_share = 2 * N_DOCUMENTS, 0.05
    actual = sketches.frequent_terms(mostly_unique_words, min_share)
    assert_rows(actual.select("n_occurrences").distinct(), [(total,)])
    expected = {"always": 0.9 * N_DOCUMENTS, "often": 0.1 * N_DOCUMENTS}
    estimates = dict(collect_rows(actual.drop("n_occurrences")))
    assert estimates == pytest.approx(expected, abs=total * min_share / 4)


def test_rejects_frequency_threshold_too_small_for_sketch(mostly_unique_words):
    with pytest.raises(InvalidSettingsError):
        sketches.frequent_terms(mostly_unique_words, 1e-9)


def test_vocabulary_size_with_more_terms_than_registers(mostly_unique_words):
    sizes = collect_rows(
        sketches.vocabulary_size(mostly_unique_words, "half").drop("half")
    )
    expected = (N_DOCUMENTS / 2, N_DOCUMENTS / 2, N_DOCUMENTS)
    assert sizes == [pytest.approx(expected, rel=0.03)] * 2


def test_signatures_estimate_cosine_of_2d_vectors_at_any_angle(frame):
    angles = dict(enumerate(step * math.pi / 8 for step in range(9)))
    axes = {"east": math.cos, "north": math.sin}
    entries = [
        (i, term, axis(angle))
        for i, angle in angles.items()
        for term, axis in axes.items()
    ]
    scores = frame("id int, term string, score double", entries)
    signatures = sketches.cosine_signatures(scores, "id")
    assert_rows(signatures.select(8 * size("signature")).distinct(), [(512,)])

    pairs = list(itertools.product(angles, repeat=2))
    estimates = sketches.estimate_cosines(
        signatures, "id", frame("a int, b int", pairs)
    )
    expected = [(a, b, math.cos(angles[a] - angles[b])) for a, b in pairs]
    assert_rows(estimates, expected, tolerance=0.1)
