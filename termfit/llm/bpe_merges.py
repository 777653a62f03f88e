"""Byte-pair merging with a contiguous rank array per word."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from termfit.llm.ragged import Ragged

_NO_MERGE = np.iinfo(np.uint32).max
_REMOVED = -1

# Rescanning is quadratic in word length, so longer words keep their ranks in a heap.
_SHORT_WORD_LIMIT = 192


class MergeTable:
    """BPE merge rules in rank order: ``left[r]`` and ``right[r]`` merge into ``merged[r]``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._merged = merged

    def merge(self, words: Ragged) -> Ragged:
        """Apply the merge rules to each word's byte-level ids and return its token ids."""
        ids = np.full(len(words.values), _REMOVED, np.int32)
        self._merge_short(words, ids)
        for word_idx in np.flatnonzero(words.sizes > _SHORT_WORD_LIMIT):
            words.with_values(ids)[word_idx][:] = self._merge_long(
                words[word_idx].tolist()
            )
        return words.with_values(ids).where(ids != _REMOVED)

    def _merge_short(self, words: Ragged, ids: np.ndarray) -> None:
        """Merge each short word and write its tokens to ``ids``, starting at the word's offset.

        Words with the same token count form the rows of a matrix, and ``ranks[w, i]`` is the merge
        rank of tokens ``i`` and ``i + 1``. Each iteration merges the lowest-rank pair in every row.
        This shrinks the matrix by one column, so words that are one byte shorter can be appended.
        """
        sizes = words.sizes
        max_width = int(sizes[sizes <= _SHORT_WORD_LIMIT].max(initial=0))
        offsets = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width), np.uint32
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = words.offsets[:-1][sizes == width]
            new_tokens = words.values[new_offsets[:, None] + columns]
            new_ranks = np.full(new_tokens.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            offsets = np.concatenate([offsets, new_offsets])
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(offsets)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            ids[offsets[~can_merge, None] + columns] = tokens[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None])
            offsets, merge_pos, min_ranks = (
                offsets[can_merge],
                merge_pos[can_merge],
                min_ranks[can_merge],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(offsets), width - 1)
                for matrix in (tokens, ranks)
            )
            tokens[np.arange(len(offsets)), merge_pos] = self._merged[min_ranks]
            for neighbor in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbor >= 0) & (neighbor < width - 2))
                pos = neighbor[rows]
                ranks[rows, pos] = self._ranks(tokens[rows, pos], tokens[rows, pos + 1])

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one word in place, setting the right token of each merged pair to ``_REMOVED``."""
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end or tokens[pos] == _REMOVED:
                return None
            return self._rank_by_key.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_pair_rank(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), _REMOVED
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbor in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbor)) is not None:
                    heapq.heappush(heap, (rank, neighbor))
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for unknown pairs, which wraps to _NO_MERGE when cast to uint32.
        indices = self._pairs.get_indexer(_pack_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._pairs.tolist())}


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
