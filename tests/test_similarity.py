"""Tests for cosine similarity: two vectors, given pairs, target vectors and corpus-wide search."""

import itertools
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from termfit.errors import InvalidSettingsError
from termfit.operators import neighbors, similarity
from termfit.plans.limits import BROADCAST_BYTES, JOIN_CELL_ROWS
from tests import brute_force
from tests.brute_force import dot, l2_normalize
from tests.comparison import (
    assert_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tests.conftest import session_settings

VECTOR_SCHEMA = "term string, score double"
WORDS = ["".join(letters) for letters in itertools.product("klmnprst", "aeiou")]
LONG_WORDS = ["".join(syllables) for syllables in itertools.product(WORDS, repeat=2)]

VECTOR_STRATEGY = st.dictionaries(
    st.sampled_from("abcde"),
    st.floats(-9, 9).filter(lambda x: abs(x) > 0.1),
    min_size=1,
)


@pytest.mark.parametrize(
    ("left", "right", "product", "cosine"),
    [
        ([("a", 3), ("b", 4)], [("a", 1)], 3.0, 0.6),
        ([("a", 1)], [("b", 1)], 0.0, 0.0),
        ([("a", 0)], [("a", 1)], 0.0, None),
        ([], [("a", 1)], 0.0, None),
        ([("a", 3), ("a", 4)], [("a", 2)], 14.0, 1.4),
    ],
    ids=["unshared terms lengthen", "nothing shared", "zero", "empty", "repeated term"],
)
def test_dot_product_and_cosine_similarity(frame, left, right, product, cosine):
    left = frame(VECTOR_SCHEMA, left)
    right = frame(VECTOR_SCHEMA, right)
    assert_rows(similarity.sparse_dot(left, right), [(product,)])
    assert_rows(similarity.cosine_similarity(left, right), [(cosine,)])


def test_large_counts_do_not_overflow(frame):
    counts = frame("term string, score bigint", [("a", 5_000_000_000)])
    assert_rows(similarity.squared_norm(counts), [(2.5e19,)])


@given(VECTOR_STRATEGY, VECTOR_STRATEGY, st.floats(0.01, 100))
def test_cosine_is_symmetric_and_scale_invariant(frame, a, b, scale):
    scaled = frame(VECTOR_SCHEMA, [(term, scale * score) for term, score in a.items()])
    other = frame(VECTOR_SCHEMA, b.items())
    expected = [(dot(l2_normalize(a), l2_normalize(b)),)]
    assert_rows(similarity.cosine_similarity(scaled, other), expected)
    assert_rows(similarity.cosine_similarity(other, scaled), expected)


@pytest.mark.parametrize("threshold", [0.15, 0.6, 1.0])
def test_similar_pairs_match_brute_force(frame, threshold):
    texts = _make_corpus_with_duplicates()
    actual = neighbors.similar_pairs(
        frame("id int, text string", texts.items()), "id", threshold
    )
    assert_rows(
        actual,
        [
            pair
            for pair in _brute_force_similar_pairs(texts, threshold)
            if pair[0] < pair[1]
        ],
    )


def test_nearest_neighbors_with_more_than_k_duplicates(frame):
    texts = _make_corpus_with_duplicates()
    expected = []
    for pairs in brute_force.group_by(
        _brute_force_similar_pairs(texts, 0.3), lambda pair: pair[0]
    ).values():
        expected += sorted(pairs, key=lambda pair: -round(pair[2], 6))[:4]
    documents = frame("id int, text string", texts.items())
    assert_rows(neighbors.nearest_neighbors(documents, "id", 0.3, k=4), expected)


def test_skewed_join_key_is_spread_across_partitions(spark, frame):
    scores = frame(
        f"id bigint, {VECTOR_SCHEMA}", [(n, "the", 1.0) for n in range(3000)]
    )
    pairs = spark.range(3000).select(
        col("id").alias("a"), lit(0).cast("long").alias("b")
    )
    with session_settings(spark, {BROADCAST_BYTES: "0", JOIN_CELL_ROWS: "50"}):
        _, products = similarity._join_shared_terms(
            similarity._aggregate_vector_entries(scores, "id", False), pairs
        )
    assert products.count() == 3000 and max_partition_fraction(products) < 0.3


@pytest.mark.parametrize(
    "replacements", [LONG_WORDS, [""]], ids=["replaced", "deleted"]
)
def test_near_duplicate_search_scales_linearly_with_high_recall(
    frame, monkeypatch, replacements
):
    join_row_counts = []
    balanced_join = neighbors.balanced_join

    def counting_join(left, right, on, **options):
        joined = balanced_join(left, right, on, **options)
        join_row_counts[-1] += joined.count() if on == "term" else 0
        return joined

    monkeypatch.setattr(neighbors, "balanced_join", counting_join)
    for n_copies in (150, 300):
        join_row_counts.append(0)
        texts = _make_corpus_with_near_duplicates(n_copies, replacements)
        documents = frame("id int, text string", texts.items())
        actual = neighbors.nearest_neighbors(documents, "id", 0.5, k=10)
    assert join_row_counts[1] < 2.5 * join_row_counts[0]

    cosines = {
        (a, b): cosine for a, b, cosine in _brute_force_similar_pairs(texts, 0.5)
    }
    expected = set()
    for pairs in brute_force.group_by(cosines, lambda pair: pair[0]).values():
        expected.update(sorted(pairs, key=lambda pair: -round(cosines[pair], 6))[:10])
    actual = {(a, b): cosine for a, b, cosine in collect_rows(actual)}
    assert actual == pytest.approx({pair: cosines[pair] for pair in actual})
    assert len(actual) == len(expected) and len(expected & actual.keys()) > 0.95 * len(
        expected
    )


def test_prunes_candidate_pairs_that_share_a_rare_term_by_chance(frame, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    cosines = neighbors._cosines
    texts = {n: " ".join(rng.sample(LONG_WORDS[:600], 10)) for n in range(200)}
    texts[200] = f"{texts[0]} {texts[1]}"

    def counting_cosines(pairs, vectors):
        candidate_counts.append(pairs.count())
        return cosines(pairs, vectors)

    monkeypatch.setattr(neighbors, "_cosines", counting_cosines)
    actual = neighbors.nearest_neighbors(
        frame("id int, text string", texts.items()), "id", 0.5
    )
    assert_rows(actual, _brute_force_similar_pairs(texts, 0.5))
    assert sum(candidate_counts) < len(texts)


def test_pair_verification_does_not_shuffle_stored_vectors(spark, frame):
    documents = frame("id int, text string", _make_corpus_with_duplicates().items())
    index = neighbors._SimilarityIndex(documents, "id", 0.5)
    with session_settings(spark, {BROADCAST_BYTES: "0"}):
        plan = get_physical_plan(index.verified(frame("a int, b int", [(1, 2)])))
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )
    assert sum("of_" in columns for columns in shuffle_inputs) == 1


def test_similar_pairs_does_not_truncate_long_texts(frame):
    words = ["".join(syllables) for syllables in itertools.product(WORDS, repeat=3)]
    texts = {1: " ".join(words), 2: " ".join(words[:-1000]), 3: "other"}
    actual = neighbors.similar_pairs(
        frame("id int, text string", texts.items()), "id", 0.5
    )
    assert_rows(actual, _brute_force_similar_pairs(texts, 0.5)[:1])


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(frame, threshold):
    with pytest.raises(InvalidSettingsError):
        neighbors.similar_pairs(frame("id int, text string", []), "id", threshold)


def _make_random_vectors(rng: random.Random, count: int, words: list[str]) -> dict:
    return {
        i: {w: rng.uniform(0.1, 3) for w in rng.sample(words, 3)} for i in range(count)
    }


def _to_long_format(vectors: dict) -> list[tuple]:
    return [
        (key, *entry) for key, vector in vectors.items() for entry in vector.items()
    ]


def _make_corpus_with_duplicates() -> dict[int, str]:
    """Build a corpus that is one-third exact duplicates, plus variants with appended words."""
    rng = random.Random(5)
    frequencies = [1 / rank for rank in range(1, len(WORDS) + 1)]
    texts = [
        " ".join(rng.choices(WORDS, frequencies, k=rng.randint(0, 25)))
        for _ in range(60)
    ]
    original = " ".join(WORDS[10:30])
    variants = [
        f"{original} {suffix}" for suffix in (original, "ka", "ke ki", "own", "mine")
    ]
    texts += [None, *variants, *[original] * 33]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def _make_corpus_with_near_duplicates(
    n_copies: int, replacements: list[str]
) -> dict[int, str]:
    """Build a corpus that is one-third near-duplicates, each with one to four words replaced."""
    rng = random.Random(n_copies)
    texts = [rng.sample(LONG_WORDS, 5) for _ in range(2 * n_copies)]
    original = rng.choices(
        LONG_WORDS[:300], [1 / rank for rank in range(10, 310)], k=50
    )
    for _ in range(n_copies):
        texts.append(original[:])
        for position in rng.sample(range(50), rng.randint(1, 4)):
            texts[-1][position] = rng.choice(replacements)
    return dict(enumerate(map(" ".join, texts)))


def _brute_force_similar_pairs(texts: dict, threshold: float) -> list[tuple]:
    vectors = brute_force.unit_tfidf_vectors(texts)
    pairs = (
        (a, b, dot(vectors[a], vectors[b]))
        for a, b in itertools.permutations(vectors, 2)
    )
    return [pair for pair in pairs if round(pair[2], 6) >= threshold]
