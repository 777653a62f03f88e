"""Tests for training on documents packed into blocks. All documents are synthetic."""

import random
from math import hypot, log

import numpy as np

from termfit.operators.packed import PackedVectors
from termfit.training.postings import Postings
from termfit.training.text_model import TextRegression
from tests import brute_force
from tests.comparison import assert_rows, count_broadcast_rows
from tests.conftest import session_settings

DOCUMENTS_SCHEMA = "id int, text string"


def test_training_pass_does_not_broadcast_vocabulary(spark, frame):
    rows = [(n, 1.0, term, 1.0 + n) for n in range(20) for term in ("the", f"rare{n}")]
    postings = Postings(
        frame("example int, label double, term string, score double", rows)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_broadcast_rows(postings.with_curvature(postings.start, 0.0)) == 0


def test_multi_block_training_matches_reference_descent(frame, small_blocks, any_join):
    rng = random.Random(1)
    vocabulary = [letter * 40 for letter in "abcde"]
    texts = {
        n: " ".join(rng.choices(vocabulary, k=rng.randint(0, 4))) for n in range(40)
    }
    vectors = brute_force.unit_tfidf_vectors(texts)
    labels = {n: rng.uniform(-2, 2) for n in texts if n % 4}
    example_ids = [n for n in labels if vectors.get(n)]
    matrix = np.array(
        [[vectors[n].get(term, 0.0) for term in vocabulary] for n in example_ids]
    )
    weights, _ = brute_force.Problem(
        matrix, np.array([labels[n] for n in example_ids])
    ).descend()

    documents_df = frame(DOCUMENTS_SCHEMA, texts.items()).coalesce(2)
    regression = TextRegression(
        documents_df, "id", frame("id int, label double", labels.items())
    )
    actual_df = regression.descend()[0].terms.select("term", "weight")
    assert_rows(actual_df, zip(vocabulary, weights.tolist(), strict=True))


def test_documents_with_same_key_are_packed_into_one_block(frame, small_blocks):
    documents_df = frame(
        DOCUMENTS_SCHEMA, [(1, "a b b " * 9)] * 7 + [(2, "c"), (3, None)]
    )
    locations_df = PackedVectors.of_texts(documents_df, "id").places.where("length > 0")
    expected = [(1, hypot(*[1, 2] * 7) * 9 * log(9 / 7)), (2, log(9))]
    assert_rows(locations_df.select("key", "length"), expected)
