"""A log-frequency Bloom filter, based on Talbot and Osborne (2007).

A count c is quantized to its bit length q, and the n-gram is inserted once for each level from 1
to q. A lookup probes successive levels until the first miss, so the quantized count can be
overestimated but never underestimated. All bits of a probe are in the same 64-bit word.
"""

from typing import NamedTuple

import numpy as np

from termfit.llm.exchange import shard_of
from termfit.llm.hashing import GOLDEN_RATIO_64, mix64
from termfit.llm.ragged import find_sorted, concat_ranges

# Gives a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_BIT_SHIFTS = (0, 6, 12, 18, 24)

_MAX_LEVEL = 62

# Estimated count for each level: the geometric mean of the level's minimum and maximum counts.
LEVEL_COUNTS = np.array(
    [(2 ** (q - 1) * (2**q - 1)) ** 0.5 for q in range(_MAX_LEVEL + 1)]
)


class CountShards(NamedTuple):
    """A contiguous range of Bloom filter shards, with exact unigram counts for that range.

    Attributes:
        first_shard: Index of the first shard in the range.
        n_shards: Total number of shards in the filter.
        bits: The shards' bit arrays, concatenated as 64-bit words.
        bit_offsets: Start offset of each shard in ``bits``, followed by the final end offset.
        words: Sorted unigram hashes.
        word_counts: Exact count of each unigram.
    """

    first_shard: int
    n_shards: int
    bits: np.ndarray
    bit_offsets: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's filter level and exact count (0 unless it is a known unigram)."""
        shards = shard_of(hashes, self.n_shards) - self.first_shard
        starts = self.bit_offsets[shards]
        sizes = np.diff(self.bit_offsets)[shards]
        levels = np.zeros(len(hashes), np.uint8)
        pending = np.flatnonzero(sizes)
        for level in np.arange(1, _MAX_LEVEL + 1).reshape(-1, 1):
            indices, masks = _compute_probes(hashes[pending], level, sizes[pending])
            pending = pending[self.bits[starts[pending] + indices] & masks == masks]
            levels[pending] = level
            if not len(pending):
                break
        counts = np.zeros(len(hashes), np.int64)
        unigram_idx = np.flatnonzero(is_unigram(hashes))
        found, indices = find_sorted(self.words, hashes[unigram_idx])
        counts[unigram_idx[found]] = self.word_counts[indices]
        return levels, counts


def is_unigram(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram hashes, which are flagged by their lowest bit."""
    return (hashes & 1).astype(bool)


def build_filter(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array as 64-bit words, sized for its number of entries."""
    n_levels = np.frexp(counts)[1].astype(np.int64)
    levels = concat_ranges(np.ones_like(n_levels), n_levels)
    bits = np.zeros(len(levels) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(
        bits,
        *_compute_probes(np.repeat(hashes, n_levels), levels, np.array([len(bits)]))
    )
    return bits


def _compute_probes(
    hashes: np.ndarray, levels: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the 64-bit word index and bit mask to probe for each n-gram at the given level."""
    mixed = mix64(hashes + levels.view(np.uint64) * GOLDEN_RATIO_64)
    masks = np.zeros_like(mixed)
    for shift in _BIT_SHIFTS:
        masks |= np.uint64(1) << (mixed >> shift & 63)
    return ((mixed >> 32) * n_words.view(np.uint64) >> 32).view(np.int64), masks
