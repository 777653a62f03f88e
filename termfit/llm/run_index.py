"""Run-length index (r-index) of a shard's text, based on Gagie, Navarro and Prezza (2020).

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores those runs and
samples the suffix array only at run boundaries. This is enough to stream the text's matching
statistics against itself, as in Boucher et al. (2021): for each position, the lexicographically
preceding suffix and the length of their longest common prefix.
"""

from dataclasses import dataclass

import numpy as np

from termfit.llm.hashing import uint64_windows
from termfit.llm.ragged import is_run_start

_SENTINEL = -1


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of a sentinel-terminated text, in suffix array order.

    Attributes:
        symbols: Byte value of each run, or -1 for the sentinel.
        lengths: Number of BWT rows in each run.
        first_suffixes: Suffix array sample at the first row of each run.
        last_suffixes: Suffix array sample at the last row of each run.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "RunLengthIndex":
        """Build the index from a byte array. The full suffix array is discarded after sampling."""
        suffix_array = build_suffix_array(text)
        bwt = np.insert(text.astype(np.int16), 0, _SENTINEL)[suffix_array]
        starts = np.flatnonzero(is_run_start(bwt))
        lengths = np.diff(starts, append=len(bwt))
        return cls(
            bwt[starts],
            lengths,
            suffix_array[starts],
            suffix_array[starts + lengths - 1],
        )

    def matching_statistics(
        self, text: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's match source and match length, with lengths capped at ``limit``.

        The source is the lexicographically preceding suffix. Scanning right to left, a match
        extends by one byte while both suffixes are in the same run. At the first row of a run, it
        restarts from the last sample of the previous run with the same symbol. Bytes are therefore
        compared only once per run, and the positions between restarts are filled in bulk.
        """
        symbol_order = np.argsort(self.symbols, kind="stable")
        restarts = self.first_suffixes[symbol_order[1:]] - 1
        sources = (self.last_suffixes[symbol_order[:-1]] - 1) % self.lengths.sum()
        text_order = np.argsort(restarts)
        span_ends = restarts[text_order]
        shifts = (sources - restarts)[text_order]
        sizes = np.diff(span_ends, prepend=-1)
        match_ends = span_ends + _common_prefix_lengths(
            text, span_ends, span_ends + shifts, limit
        )
        positions = np.arange(len(text))
        lengths = np.minimum(np.repeat(match_ends, sizes) - positions, limit)
        return np.repeat(shifts, sizes) + positions, lengths


def has_earlier_occurrence(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the starts whose ``length`` bytes also occur at a smaller listed start."""
    sources, lengths = RunLengthIndex.of(text).matching_statistics(text, length)
    # Equal substrings are adjacent in suffix order, so pointer jumping resolves them to one root.
    roots = np.where(lengths == length, sources, np.arange(len(text)))
    pending = np.flatnonzero(lengths == length)
    while len(pending):
        parents = roots[pending]
        roots[pending] = grandparents = roots[parents]
        pending = pending[grandparents != parents]
    earliest = np.full(len(text), len(text))
    np.minimum.at(earliest, roots[starts], starts)
    return earliest[roots[starts]] < starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The empty suffix is included and sorts first."""
    n, prefix_length = len(text), 7
    rows = suffixes = np.arange(n + 1)
    # The low byte of each key distinguishes a suffix that ends from one that continues with zeros.
    remaining = np.minimum(n - suffixes, prefix_length + 1).astype(np.uint64)
    keys = uint64_windows(text).byteswap() >> 8 << 8 | remaining
    suffix_array, ranks = np.empty((2, n + 1), np.int64)
    while len(rows):
        key_order = np.argsort(keys, kind="stable")
        suffix_array[rows] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix lengths of the suffixes at ``a`` and ``b``, capped at ``limit``."""
    windows = uint64_windows(text)
    max_lengths = np.minimum(len(text) - np.maximum(a, b), limit)
    lengths = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    while len(pending):
        n_matched = lengths[pending]
        diff_bits = windows[a[pending] + n_matched] ^ windows[b[pending] + n_matched]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lengths[pending] = n_matched = n_matched + n_equal
        pending = pending[(n_equal == 8) & (n_matched < max_lengths[pending])]
    return np.minimum(lengths, max_lengths)
