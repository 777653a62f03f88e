"""Tests for quality rule metrics against a Python reference and filter results against labels."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termfit.llm import queries, tables
from termfit.llm.quality_rules import apply_quality_rules, jensen_shannon_distance
from termfit.llm.text_statistics import compute_text_statistics
from tests.llm import plain
from tests.llm.made_up import SyntheticLanguage

TEXT_FRAGMENTS = [*"aA \n\n\r\t\xa0é😀#|<1.", "a b c d ", "a b c d e f g h ", "the\n"]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
    "".join
)


def reference_counts(text: str | None) -> tuple:
    words = plain.words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    ngrams = plain.ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_base_metrics(text: str | None) -> tuple:
    n_words, *_, n_repeated = counts = reference_counts(text)
    return *counts, n_words < 20 or 100 * n_repeated > 30 * n_words


@settings(max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_text_statistics_match_reference(texts):
    common_words = pa.array([["a", "the"]] * len(texts))
    statistics = compute_text_statistics(pa.array(texts, pa.string()), common_words, 4)
    for text, row in zip(texts, statistics.to_pylist()):
        *counts, char_class_counts, word_bins = row.values()
        word_counts = Counter(plain.words(text))
        assert tuple(counts) == reference_counts(text)
        assert word_bins == [
            word_counts.pop("a", 0),
            word_counts.pop("the", 0),
            0,
            word_counts.total(),
        ]
        assert sum(char_class_counts) == len(text or "") and char_class_counts[1] == (
            text or ""
        ).count("A")


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert actual.first() == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))


def test_rejects_junk_and_wrong_language_despite_many_near_duplicates(documents):
    aa = SyntheticLanguage(1, "aeistn", n_words=300)
    bb = SyntheticLanguage(2, "оудгкм", n_words=300)
    clean_rows = [
        row for n in range(20, 120) for row in ((aa.text(n), "aa"), (bb.text(n), "bb"))
    ]
    junk_template = aa.junk(100)[1]
    bad_texts = [
        *aa.junk(100),
        bb.text(400),
        aa.text(19),
        *(aa.edited(junk_template, 1) for _ in range(55)),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(clean_rows + [(text, "aa") for text in bad_texts])
    ]
    results = apply_quality_rules(documents(rows)).collect()
    assert {row.doc_id for row in results if row.rules.kept} == set(
        range(len(clean_rows))
    )


def test_edge_case_rows(odd_documents, odd_rows, any_join):
    rows = apply_quality_rules(odd_documents).collect()
    assert Counter(row[:3] for row in rows) == Counter(odd_rows)
    for row in rows:
        assert row.rules[:6] == reference_base_metrics(row.text)
        assert row.rules.kept == (not row.rules.base_failed)
        assert (row.rules.word_distance is None) == (row.rules.n_words == 0)


def test_empty_input(documents):
    assert apply_quality_rules(documents([])).collect() == []


def test_rule_verdicts_query_matches_reference_and_labels(spark, small_dir):
    texts = {
        row.doc_id: row.text for row in tables.documents(spark, small_dir).collect()
    }
    labels = {
        row.doc_id: row.quality
        for row in tables.load(spark, small_dir, "labels").collect()
    }
    rows = queries.rule_verdicts(spark, small_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        n: reference_base_metrics(t) for n, t in texts.items()
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.98 * len(
        eval_rows
    )
