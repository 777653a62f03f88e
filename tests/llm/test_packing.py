"""Tests that packing preserves all tokens, leaves no gaps, and matches best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termfit.llm import queries, tables
from termfit.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return sorted(remaining_capacities)


def expected_pieces(rows, library_tokenizer, max_length: int) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), max_length):
            piece = np.array(ids[start : start + max_length], "<u4")
            pieces[doc_id, start, len(piece), len(ids), zlib.crc32(piece)] += 1
    return pieces


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(max_examples=200)
@given(st.data(), st.sampled_from([1, 7, 16, 1024]))
def test_best_fit_decreasing_matches_reference(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    remaining_capacities = capacity - np.bincount(sequence_ids, lengths)
    assert sorted(remaining_capacities) == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("pool_tokens", [1, 2**24])
def test_edge_case_rows(
    odd_documents, odd_rows, tokenizer, library_tokenizer, pool_tokens, monkeypatch
):
    monkeypatch.setattr("termfit.llm.bpe._CHUNK_BYTES", 500)
    pieces = pack_documents(
        odd_documents, tokenizer, 100, pool_tokens=pool_tokens
    ).collect()
    actual = Counter(
        (p.doc_id, p.start, p.length, p.doc_tokens, zlib.crc32(p.ids)) for p in pieces
    )
    assert actual == expected_pieces(odd_rows, library_tokenizer, 100)
    assert max(sequence_lengths(pieces)) == 100


def test_packing_is_independent_of_row_order(documents, tokenizer):
    docs = documents(["a b c"] * 6 + ["a"] * 6).coalesce(1)
    asc_df, desc_df = (
        docs.sortWithinPartitions("doc_id", ascending=asc) for asc in (True, False)
    )
    assert (
        pack_documents(asc_df, tokenizer, 10).collect()
        == pack_documents(desc_df, tokenizer, 10).collect()
    )


def test_empty_input(documents, tokenizer):
    pieces = pack_documents(documents([]), tokenizer)
    assert pieces.collect() == assemble_sequences(pieces).collect() == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    documents, tokenizer
):
    texts = [" ".join("abcdefghij"[: n_tokens - 1]) for n_tokens in (11, 8, 7, 5, 6)]
    pieces = pack_documents(documents(texts).coalesce(1), tokenizer, 12)
    ids_by_doc = {piece.doc_id: piece.ids for piece in pieces.collect()}
    sequences = assemble_sequences(pieces, 12, pad_id=70_000).collect()
    lengths = sorted((row.n_tokens, len(row.ids) // 4) for row in sequences)
    assert lengths == [(6, 12), (8, 8), (11, 12), (12, 12)]
    for row in sequences:
        assert row.ids[: 4 * row.n_tokens] == b"".join(
            ids_by_doc[piece.doc_id] for piece in row.pieces
        )
        assert (np.frombuffer(row.ids, "<u4")[row.n_tokens :] == 70_000).all()


def test_packed_pieces_query_needs_little_padding(spark, small_dir, library_tokenizer):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    rows = tables.documents(spark, small_dir).collect()
    actual = Counter(
        (p.doc_id, p.start, p.length, p.doc_tokens, p.ids_crc32) for p in pieces
    )
    assert actual == expected_pieces(rows, library_tokenizer, 1024)
    assert (
        0.99 * 1024
        < np.mean(sequence_lengths(pieces))
        <= max(sequence_lengths(pieces))
        == 1024
    )
