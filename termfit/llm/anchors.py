"""Minimizer anchors: a short substring of each window, determined only by the window's content.

Identical windows have the same anchor regardless of position, and adjacent windows usually share
one. A small set of anchors is therefore enough to find candidate duplicate spans in a corpus.
"""

import numpy as np
import pyarrow as pa

from termfit.llm.exchange import build_records
from termfit.llm.hashing import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_spans,
    uint64_windows,
)
from termfit.llm.ragged import Ragged, is_run_start

# ``n_windows`` consecutive windows from ``start`` in the segment at ``offset`` of document ``key``.
ANCHOR_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("key", "<i8"),
        ("offset", "<i4"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
    ]
)

BLOCK_BYTES = 2048


def find_anchors(
    segments: pa.RecordBatch, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return ``ANCHOR_DTYPE`` records for ``(key, offset, text)`` rows.

    Each window is covered by exactly one record.
    """
    texts = Ragged.of_texts(segments["text"])
    minimizers = _find_minimizers(texts.values, window_size, anchor_size)
    is_start = is_run_start(minimizers)
    is_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)),
        texts.offsets[rows + 1] - window_size + 1,
    )
    starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
    hashes = hash_spans(
        texts.values, minimizers[starts], minimizers[starts] + anchor_size
    )
    n_windows, starts = ends - starts, starts - texts.offsets[rows]

    # Periodic text repeats the same anchor. Two records per block are enough to detect that.
    is_new_run = (
        is_run_start(hashes) | is_run_start(rows) | is_run_start(starts // BLOCK_BYTES)
    )
    record_idx = np.flatnonzero(is_new_run | np.roll(is_new_run, 1))
    keys, offsets = (
        segments[name].to_numpy()[rows[record_idx]] for name in ("key", "offset")
    )
    n_windows = np.add.reduceat(n_windows, record_idx)
    return build_records(
        ANCHOR_DTYPE, hashes[record_idx], keys, offsets, starts[record_idx], n_windows
    )


def block_of(anchors: np.ndarray) -> np.ndarray:
    """Return a hashed id of the text block in which each anchor record starts."""
    blocks = anchors["start"] // BLOCK_BYTES
    return combine_hashes(anchors["key"], anchors["offset"], blocks).view(np.int64)


def _find_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the start offset of each window's leftmost anchor with the smallest prefix hash."""
    hashes = (
        uint64_windows(data)[:-1] & LOW_BYTE_MASKS[min(anchor_size, 8)]
    ) * GOLDEN_RATIO_64
    minima = hashes >> 32 << 32 | np.arange(len(data), dtype=np.uint64)
    n_covered = 1
    n_candidates = window_size - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)
