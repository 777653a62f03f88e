"""Tests for substring deduplication and its run-length index against brute-force references."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.llm import queries, tables
from termfit.llm.repeats import remove_repeats
from termfit.llm.run_index import RunLengthIndex, has_earlier_occurrence
from tests.llm import plain
from tests.llm.made_up import SyntheticLanguage

BYTE_FRAGMENT_STRATEGY = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 9])


def unpack_dedup_result(result) -> tuple[list, bytes]:
    assert result.n_bytes - result.n_removed == len(result.kept)
    return [tuple(span) for span in result.spans], result.kept


def assert_matches_reference(
    documents, texts: list, min_length: int, **options
) -> None:
    rows = (
        remove_repeats(documents(texts), min_length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        unpack_dedup_result(row.dedup) for row in rows
    ] == plain.remove_duplicate_spans(texts, min_length)


@settings(max_examples=200)
@given(st.lists(BYTE_FRAGMENT_STRATEGY, min_size=1).map(b"".join), st.integers(1, 30))
def test_run_length_index_matches_brute_force(data, length):
    text = np.frombuffer(data, np.uint8)
    suffix_array = sorted(range(len(data) + 1), key=lambda start: data[start:])
    bwt_runs = groupby(data[start - 1] if start else -1 for start in suffix_array)
    index = RunLengthIndex.of(text)
    assert list(zip(index.symbols, index.lengths)) == [
        (s, len(list(run))) for s, run in bwt_runs
    ]

    sources, lengths = index.matching_statistics(text, length)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        lcp_length = len(os.path.commonprefix([data[prev_start:], data[start:]]))
        assert (sources[start], lengths[start]) == (prev_start, min(lcp_length, length))

    starts = np.arange(len(data) - length + 1)
    expected = [data.find(data[start : start + length]) < start for start in starts]
    assert has_earlier_occurrence(text, starts, length).tolist() == expected


def test_match_requires_min_length_within_one_document(documents):
    source_text = SyntheticLanguage().text(200)
    a = source_text[:100]
    b = source_text[200:299]
    c = source_text[400:520]
    texts = [
        f"<{a}>",
        f"[{a}]",
        f"<{b}>",
        f"[{b}]",
        c[:60],
        c[60:],
        c,
        "z" * 100,
        "y" * 101,
    ]
    assert_matches_reference(documents, texts, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_random_small_alphabet_texts_match_reference(documents, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randrange(400))) for _ in range(25)]
    assert_matches_reference(documents, texts, length)


def test_skewed_anchors_and_long_texts_are_split(documents, monkeypatch):
    monkeypatch.setattr("termfit.llm.repeats._PIECE_BYTES", 3000)
    monkeypatch.setattr("termfit.llm.repeats._SHARD_BYTES", 500)
    monkeypatch.setattr("termfit.llm.exchange._CROWDED_ENTRIES", 40)
    language = SyntheticLanguage()
    passage = language.text(40)
    line = language.text(15)
    long_text = language.text(2000)
    texts = [
        f"{language.text(9)} {shared} {language.text(9)}"
        for shared in [passage, line] * 45
    ]
    texts += [language.edited(passage, 1) for _ in range(20)]
    texts += [passage] * 20 + [long_text + long_text[1234:], "ab " * 5000, "a" * 9000]
    language.random.shuffle(texts)
    assert_matches_reference(documents, texts, 100, shard_copies=8)


def test_splitting_multibyte_character_leaves_valid_text(documents):
    prefix = "x" + SyntheticLanguage().text(40)
    rows = (
        remove_repeats(documents([f"{prefix}é1", f"{prefix}è2"]))
        .orderBy("doc_id")
        .collect()
    )
    assert (rows[1].dedup.kept, rows[1].dedup.text) == ("è2".encode()[1:], "2")


def test_edge_case_rows(odd_documents, odd_rows):
    result = remove_repeats(odd_documents)
    assert result.columns == [*odd_documents.columns, "dedup"]
    distinct = sorted(
        {row[:2] for row in odd_rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    expected = dict(
        zip(distinct, plain.remove_duplicate_spans([text for _, text in distinct], 100))
    )
    rows = result.collect()
    assert len(rows) == len(odd_rows)
    assert all(
        unpack_dedup_result(row.dedup) == expected[row.doc_id, row.text] for row in rows
    )


def test_empty_input(documents):
    assert remove_repeats(documents([])).collect() == []


def test_repeat_removal_query_matches_reference_digests(spark, small_dir):
    texts = [row.text for row in sorted(tables.documents(spark, small_dir).collect())]
    expected = [
        (
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for text, (spans, deduped) in zip(
            texts, plain.remove_duplicate_spans(texts, 100)
        )
    ]
    rows = sorted(queries.repeat_removal(spark, small_dir).collect())
    assert [(row.n_removed, row.n_spans, row.kept_sha256) for row in rows] == expected
