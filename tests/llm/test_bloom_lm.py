"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from termfit.llm import queries, tables
from termfit.llm.bloom_counts import LEVEL_COUNTS, CountShards, build_filter
from termfit.llm.bloom_lm import train_bloom_model
from termfit.llm.hashing import mix64
from tests.llm import plain
from tests.llm.made_up import SyntheticLanguage


def tokens(text: str | None) -> list:
    return [0, *plain.words(text), 1]


def count_ngrams(texts: list, order: int) -> Counter:
    sizes = range(1, order + 1)
    return Counter(
        ngram
        for text in texts
        for n in sizes
        for ngram in plain.ngrams(tokens(text), n)
    )


def reference_scores(texts: list, counts: Counter, order: int) -> list[tuple]:
    """Return ``(n_tokens, n_known, base_score, score)`` per text, assuming no false positives."""
    unigrams = {
        ngram: count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (0,)
    }
    total = sum(unigrams.values()) + 0.1 * (len(unigrams) + 1)

    def quantized_count(ngram: tuple) -> float:
        if ngram == (0,):
            return counts[ngram]
        upper_bounds = (
            (quantized_count(ngram[1:]), quantized_count(ngram[:-1]))
            if len(ngram) > 1
            else ()
        )
        return min([LEVEL_COUNTS[counts[ngram].bit_length()], *upper_bounds])

    def log_probability(history: list) -> float:
        probability = (quantized_count((history[-1],)) + 0.1) / total
        for ngram in (
            tuple(history[-n:]) for n in range(2, min(order, len(history)) + 1)
        ):
            if quantized_count(ngram[:-1]):
                probability = 0.7 * probability + 0.3 * quantized_count(
                    ngram
                ) / quantized_count(ngram[:-1])
        return math.log10(probability)

    return [
        (
            len(doc_tokens) - 1,
            sum((token,) in unigrams for token in doc_tokens),
            sum(
                math.log10((counts[(token,)] + 0.1) / total) for token in doc_tokens[1:]
            ),
            sum(
                log_probability(doc_tokens[max(0, end - order) : end])
                for end in range(2, len(doc_tokens) + 1)
            ),
        )
        for doc_tokens in map(tokens, texts)
    ]


def test_filter_never_underestimates_and_rarely_overestimates():
    hashes = mix64(np.arange(40_000))
    counts = np.where(
        np.arange(40_000) < 20_000, 1 + 10**6 // np.arange(1, 40_001) ** 2, 0
    )
    bits = build_filter(hashes[:20_000], counts[:20_000])
    shards = CountShards(0, 1, bits, np.array([0, len(bits)]), hashes[:0], counts[:0])
    errors = shards.look_up(hashes)[0] - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert errors.min() == 0 and np.mean(errors > 0) < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_sharded_scores_match_quantized_reference(
    documents, order, monkeypatch
):
    monkeypatch.setattr("termfit.llm.bloom_lm._SHARD_TEXT_BYTES", 4000)
    monkeypatch.setattr("termfit.llm.bloom_lm._REQUESTS_PER_COPY", 6 * order)
    language = SyntheticLanguage()
    texts = [language.text(n) for n in range(120)]
    docs = documents(texts)
    model = train_bloom_model(docs.where("doc_id % 2 = 0"), order)
    broadcast, sharded = (
        np.array(
            [
                row.lm
                for row in sorted(model.score(docs, max_broadcast_bytes=n).collect())
            ]
        )
        for n in (2**30, 0)
    )
    expected = np.array(reference_scores(texts, count_ngrams(texts[::2], order), order))
    assert model.n_shards > 3
    np.testing.assert_allclose(sharded, broadcast, rtol=1e-12)
    np.testing.assert_allclose(broadcast[:, :3], expected[:, :3])
    assert np.mean(np.isclose(broadcast[:, 3], expected[:, 3])) > 0.1
    assert broadcast[:, 3].sum() == pytest.approx(expected[:, 3].sum(), rel=0.01)


@pytest.mark.parametrize("limit", [2**30, 0])
def test_edge_case_rows(odd_documents, limit):
    model = train_bloom_model(odd_documents)
    rows = model.score(odd_documents, max_broadcast_bytes=limit).collect()
    texts = [row.text for row in rows]
    assert len(rows) == odd_documents.count() and all(row.key == "key" for row in rows)
    expected = [
        scores[:3] for scores in reference_scores(texts, count_ngrams(texts, 1), 1)
    ]
    np.testing.assert_allclose([row.lm[:3] for row in rows], expected)
    assert all(-math.inf < row.lm.score < 0 for row in rows)


def test_empty_input(documents):
    model = train_bloom_model(documents([]))
    assert model.score(documents([])).collect() == []
    assert tuple(model.score(documents(["any text"])).first().lm) == (3, 0, 0.0, 0.0)


def test_scores_query_beats_unigram_baseline_on_held_out_texts(spark, small_dir):
    docs = sorted(tables.documents(spark, small_dir).collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 10 == 0 for doc in docs]
    counts = count_ngrams(
        [doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out], 1
    )
    expected = [
        scores[:3] for scores in reference_scores([doc.text for doc in docs], counts, 1)
    ]

    rows = sorted(queries.language_model_scores(spark, small_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {counts.total() - counts[(0,)]}
    np.testing.assert_allclose(
        [(r.n_tokens, r.n_known, r.base_score) for r in rows], expected
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
