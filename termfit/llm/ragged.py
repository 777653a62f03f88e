"""Ragged arrays: batches of texts or lists stored as flat NumPy arrays to avoid per-row loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array of bytes from string or binary values. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def total(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce an array aligned with ``self.values`` to one number per row, or 0 if empty."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.offsets[:-1][is_nonempty])
        totals = np.zeros(len(self), reduced.dtype)
        totals[is_nonempty] = reduced
        return totals

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in ``sorted_values`` and their positions in it."""
    positions = np.searchsorted(sorted_values, queries)
    found = np.flatnonzero(positions < len(sorted_values))
    found = found[sorted_values[positions[found]] == queries[found]]
    return found, positions[found]


def chunk_slices(texts: pa.Array, n_bytes: int) -> list[slice]:
    """Return slices that cover about ``n_bytes`` of text each, to bound a task's memory use."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(is_run_start(starts // n_bytes)), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``n_bytes`` in their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], n_bytes)
        )
