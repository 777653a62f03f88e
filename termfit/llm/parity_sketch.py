"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle flips the sketch bit indexed by its hash. Shingles that two sets share flip the same
bits in both, so the Hamming distance of two sketches is at most the size of the sets' symmetric
difference. The full sketch has 2**64 bits and is stored sparsely. It is split into blocks to get
signatures for use as join keys, and XOR-folded into a few words to prune pairs before verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termfit.errors import InvalidSettingsError
from termfit.llm.exchange import build_records
from termfit.llm.hashing import (
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_ngrams,
    hash_words,
    lower_ascii,
    mix64,
)
from termfit.llm.ragged import Ragged, is_run_start

# One non-zero block of the sketch of document ``key``. Up to ``spare`` of that document's
# signatures in the size band can be pruned without missing a match.
SIGNATURE_DTYPE = np.dtype(
    [("hash", "<u8"), ("key", "<i8"), ("band", "u1"), ("spare", "<i4")]
)

# Size bands have upper bounds of 16, 64, 256, ... Each bound is also the band's number of blocks.
_BAND_BITS = np.arange(4, 62, 2)

_FOLDED_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``n_words``-word shingles have at least ``percent``% Jaccard similarity."""

    n_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise InvalidSettingsError(
                "n_words must be at least 1, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in sorted order.

        A text with at least one word but fewer than ``n_words`` becomes a single shingle.
        """
        words = hash_words(lower_ascii(Ragged.of_texts(texts)))
        hashes = hash_ngrams(words, self.n_words)
        is_shingle = words.places >= self.n_words - 1
        short_rows = np.flatnonzero((words.sizes > 0) & (words.sizes < self.n_words))
        short_texts = words.take(short_rows)
        hashes[words.offsets[short_rows]] = short_texts.total(
            combine_hashes(short_texts.values, short_texts.places)
        )
        is_shingle[words.offsets[short_rows]] = True

        sets = words.with_values(hashes).where(is_shingle)
        for row in range(len(sets)):
            sets[row].sort()
        return sets.where(_is_run_or_list_start(sets, sets.values))

    def signatures(self, keys: np.ndarray, sets: Ragged) -> np.ndarray:
        """Build ``SIGNATURE_DTYPE`` records for the non-empty sets.

        Each set gets signatures in every band that could contain a match of equal or larger size.

        Matching sets differ in at most d shingles, so their sketches differ in at most d blocks.
        By the pigeonhole principle, any d + 1 of a set's blocks include one that its match shares.
        Zero blocks are omitted. If that leaves too few, one sentinel signature represents them all.
        """
        max_distance = sets.sizes * (100 - self.percent) // self.percent
        band_limits = 1 << _BAND_BITS
        min_band = np.searchsorted(band_limits, sets.sizes)
        max_band = np.searchsorted(band_limits, sets.sizes + max_distance)
        records = [np.empty(0, SIGNATURE_DTYPE)]
        for band in range(max_band.max(initial=0) + 1):
            rows = np.flatnonzero(
                (min_band <= band) & (band <= max_band) & (sets.sizes > 0)
            )
            blocks = _nonzero_blocks(sets.take(rows), int(_BAND_BITS[band]))
            n_spare = blocks.sizes - (max_distance[rows] + 1)
            sentinel_rows = np.flatnonzero(n_spare < 0)
            source_rows = np.concatenate([blocks.rows, sentinel_rows])
            bands = np.full(len(source_rows), band, np.uint64)
            hashes = mix64(
                np.pad(blocks.values, (0, len(sentinel_rows)))
                + (bands + 1) * GOLDEN_RATIO_64
            )
            records.append(
                build_records(
                    SIGNATURE_DTYPE,
                    hashes,
                    keys[rows][source_rows],
                    bands,
                    n_spare[source_rows],
                )
            )
        return np.concatenate(records)

    def merge_linked(self, sets: Ragged, groups: np.ndarray) -> np.ndarray:
        """Merge groups with matching sets, returning the lowest connected group id for each set.

        Sets that are already connected are not compared, so a cluster of near duplicates costs
        about one comparison per member.
        """
        merged = groups.copy()
        for row, matches, _ in self.links(sets, merged):
            matched_groups = merged[np.append(matches, row)]
            merged[np.isin(merged, matched_groups)] = matched_groups.min()
        return merged

    def links(
        self, sets: Ragged, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(row, matches, jaccard)`` for each set that matches later sets in other groups.

        The caller may merge ``groups`` in place between iterations.
        """
        _, shingle_ids, doc_freqs = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared = sets.with_values(shingle_ids).where(doc_freqs[shingle_ids] > 1)
        rows = np.flatnonzero(100 * shared.sizes >= self.percent * sets.sizes)
        shared = shared.take(rows)
        sizes = sets.sizes[rows]
        # Shingles unique to one of these sets always add to the distance, so need no sketch bits.
        n_unique = sizes - shared.sizes
        sketches = fold_to_bitmaps(shared.with_values(mix64(shared.values)))

        in_current_set = np.zeros(len(doc_freqs), bool)
        for i in range(len(rows) - 1):
            candidates = (
                i + 1 + np.flatnonzero(groups[rows[i + 1 :]] != groups[rows[i]])
            )
            distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, np.int64
            )
            distance += n_unique[candidates] + n_unique[i]
            candidates = candidates[
                self._allows(distance, sizes[candidates] + sizes[i])
            ]
            if not len(candidates):
                continue
            candidate_sets = shared.take(candidates)
            size_sum = sizes[candidates] + sizes[i]
            in_current_set[shared[i]] = True
            overlap = candidate_sets.total(in_current_set[candidate_sets.values])
            in_current_set[shared[i]] = False
            if (is_match := self._allows(size_sum - 2 * overlap, size_sum)).any():
                yield rows[i], rows[candidates[is_match]], (
                    overlap / (size_sum - overlap)
                )[is_match]

    def _allows(self, distance: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return distance * (100 + self.percent) <= size_sum * (100 - self.percent)


def fold_to_bitmaps(sets: Ragged) -> np.ndarray:
    """XOR-fold each set of hashes into a row of 64-bit words, sized for the largest set."""
    n_words = int(sets.sizes.max(initial=0)) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    word_indices = sets.rows * n_words + ((sets.values >> 6) % n_words).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(len(sets), n_words)


def _nonzero_blocks(sets: Ragged, n_bits: int) -> Ragged:
    """Split each sketch into ``2**n_bits`` blocks and XOR the hashes in each non-zero block."""
    block_starts = np.flatnonzero(
        _is_run_or_list_start(sets, sets.values >> (64 - n_bits))
    )
    digests = np.bitwise_xor.reduceat(sets.values, block_starts)
    return Ragged(digests, np.searchsorted(block_starts, sets.offsets))


def _is_run_or_list_start(lists: Ragged, values: np.ndarray) -> np.ndarray:
    is_start = is_run_start(values)
    is_start[lists.offsets[:-1][lists.sizes > 0]] = True
    return is_start
