"""Tests for Kneser-Ney against the textbook recursion and for the classifier on held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, expr

from termfit.llm import tables
from termfit.llm.kneser_ney import OPEN_VOCABULARY_SIZE, train_kneser_ney
from termfit.llm.quality_classifier import classify_quality
from tests.llm import plain
from tests.llm.made_up import SyntheticLanguage


def tokens(text: str) -> list:
    words = plain.words(text, lower=False)
    words_with_repeat_flags = (
        (word, i > 1 and words[i - 2 : i] == [word] * 2) for i, word in enumerate(words)
    )
    return ["<s>", *words_with_repeat_flags, "</s>"]


class ReferenceKneserNey:
    def __init__(self, texts: list[str], order: int):
        sizes = range(1, order + 1)
        counts = Counter(
            g for text in texts for n in sizes for g in plain.ngrams(tokens(text), n)
        )
        del counts[("<s>",)]
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        adjusted_counts = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            for ngram, count in counts.items()
        }
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for size in sizes:
            n = Counter(
                count for ngram, count in adjusted_counts.items() if len(ngram) == size
            )
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[size] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]

    def probability(self, history: tuple, word) -> float:
        lower_order_prob = (
            self.probability(history[1:], word) if history else 1 / OPEN_VOCABULARY_SIZE
        )
        if history not in self.followers:
            return lower_order_prob
        counts = self.followers[history]
        discounts = self.discounts[len(history) + 1]
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        count = counts.get(word, 0)
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text: str) -> float:
        sequence = tokens(text)
        histories = (
            tuple(sequence[max(0, i - self.order + 1) : i])
            for i in range(1, len(sequence))
        )
        return sum(map(math.log10, map(self.probability, histories, sequence[1:])))


@pytest.mark.parametrize(("order", "n_common"), [(1, 10), (3, 10), (3, 2**18)])
def test_log_probabilities_match_reference(documents, order, n_common, monkeypatch):
    monkeypatch.setattr("termfit.llm.kneser_ney._MAX_COMMON", n_common)
    language = SyntheticLanguage()
    train_texts = [language.text(n) for n in range(150)]
    texts = [
        *train_texts[:12],
        *(language.text(n) for n in range(12)),
        *language.junk(20),
    ]
    model = train_kneser_ney(documents(train_texts), order)
    keyed_df = documents(texts).withColumnRenamed("doc_id", "key")
    rows = sorted(model.log_probabilities(keyed_df).collect())
    assert [row.n_tokens for row in rows] == [len(tokens(text)) - 1 for text in texts]
    expected = list(map(ReferenceKneserNey(train_texts, order).log_probability, texts))
    assert [row.log_probability for row in rows] == pytest.approx(expected, abs=1e-5)


def test_per_language_thresholds_are_robust_to_junk(documents):
    languages = {
        "aa": SyntheticLanguage(1, "aeistn", n_words=300),
        "bb": SyntheticLanguage(2, "oudgkm", n_words=900),
    }
    clean_rows = [
        (generator.text(80), lang)
        for lang, generator in languages.items()
        for _ in range(150)
    ]
    junk_rows = [
        (text, lang) for lang in [*languages] * 50 for text in languages[lang].junk(80)
    ]
    docs = documents([(n, *row) for n, row in enumerate(clean_rows + junk_rows)])
    trusted_df = docs.where(f"doc_id < {len(clean_rows)} AND doc_id % 5 > 0")
    rows = classify_quality(docs, trusted_df, max_training_bytes=40_000).collect()
    assert {row.doc_id for row in rows if row.quality.kept} == set(
        range(len(clean_rows))
    )
    thresholds = {
        row.lang: row.quality.threshold for row in rows if row.doc_id < len(clean_rows)
    }
    assert 1.5 * thresholds["aa"] < thresholds["bb"]


def test_edge_case_rows(odd_documents, odd_rows, frame):
    trusted_df = frame(
        "doc_id bigint", [(n,) for n in (None, 1, 2, 3, 4, 4, 5, 6, 7, 404)]
    )
    rows = classify_quality(odd_documents, trusted_df).collect()
    assert Counter(row[:3] for row in rows) == Counter(odd_rows)
    for row in rows:
        assert row.quality.n_tokens == len(plain.words(row.text)) + 1
        assert row.quality.kept == (
            1 <= row.quality.perplexity <= row.quality.threshold
        )


@pytest.mark.parametrize("texts", [[], ["!!! ###", None]])
def test_keeps_all_documents_without_trusted_text(documents, texts):
    rows = classify_quality(documents(texts), documents([])).collect()
    assert [row.quality[2:] for row in rows] == [(None, True)] * len(texts)


def test_accuracy_on_held_out_labels(spark, small_dir):
    is_train = col("doc_id") % 2 == 0
    trusted_df = tables.read_trusted_ids(spark, small_dir).where(is_train)
    classified_df = classify_quality(
        tables.documents(spark, small_dir), trusted_df, "verdict"
    )
    held_out_df = classified_df.where(~is_train).join(
        tables.load(spark, small_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(expr("int(verdict.kept)"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15
