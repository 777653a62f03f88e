"""Tests for IDF, TF-IDF and term ranking on a corpus small enough to verify by hand."""

from math import log

import pytest

from termfit.operators import tfidf
from termfit.operators.terms import term_frequency
from tests.comparison import assert_rows

FRUIT_DOCUMENTS = [
    ("d1", "Ma,Ngo.123 mango apple the"),
    ("d2", "the apple cherry\ncherry"),
    ("d3", "THE durian 42 !!"),
]


@pytest.fixture
def fruit(frame):
    return frame("id string, text string", FRUIT_DOCUMENTS)


def test_idf_is_unsmoothed_and_keeps_terms_present_in_all_documents(fruit):
    rare_terms = [(term, 1, log(3)) for term in ("mango", "cherry", "durian")]
    expected = [("the", 3, 0.0), ("apple", 2, log(1.5)), *rare_terms]
    assert_rows(tfidf.inverse_document_frequency(fruit), expected)


def test_empty_and_null_documents_increase_idf(frame):
    documents = frame(
        "id string, text string", [*FRUIT_DOCUMENTS, ("d4", ""), ("d5", None)]
    )
    idf = tfidf.inverse_document_frequency(documents)
    assert_rows(idf.where("term = 'the'"), [("the", 3, log(5 / 3))])


def test_tfidf_is_the_raw_count_times_idf(fruit, any_join):
    scores = (
        tfidf.document_tfidf(fruit, "id").where("id = 'd1'").select("term", "score")
    )
    assert_rows(scores, [("mango", 2 * log(3)), ("apple", log(1.5)), ("the", 0.0)])


def test_external_idf_join_drops_unmatched_terms_and_fans_out_duplicates(
    frame, any_join
):
    counts = frame("term string, tf bigint", [("a", 2), ("b", 1), ("r", 3), ("r", 4)])
    idf = frame(
        "term string, idf double", [("a", 0.5), ("B", 1.0), ("r", 1.0), ("r", -1.0)]
    )
    expected = [("a", 1.0), ("r", 3.0), ("r", -3.0), ("r", 4.0), ("r", -4.0)]
    assert_rows(tfidf.tfidf(counts, idf).select("term", "score"), expected)


def test_top_terms_breaks_ties_lexicographically(fruit):
    ranked = tfidf.top_terms(term_frequency(fruit), k=3, score="tf")
    assert_rows(ranked, [(1, "the", 3), (2, "apple", 2), (3, "cherry", 2)])


@pytest.mark.parametrize(("exact_ties", "winner"), [(False, "a"), (True, "b")])
def test_scores_are_compared_to_six_decimals_unless_exact_ties(
    frame, exact_ties, winner
):
    scores = frame("term string, score double", [("a", 1.0), ("b", 1.0 + 1e-9)])
    assert tfidf.top_terms(scores, k=1, exact_ties=exact_ties).first()["term"] == winner


def test_merge_scores_sums_duplicates_and_keeps_zero_sums(frame):
    rows = [
        ("f", "a", 1.0),
        ("f", "a", 2.0),
        ("g", "a", 4.0),
        ("f", "z", 1.0),
        ("g", "z", -1.0),
    ]
    scores = frame("file string, term string, score double", rows)
    assert_rows(tfidf.merge_scores(scores, "file"), [("a", 7.0, 2), ("z", 0.0, 2)])
