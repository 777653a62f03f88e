"""Vectorized 64-bit hashing of byte spans, words and word n-grams over batches of texts."""

import numpy as np
import xxhash

from termfit.llm.ragged import Ragged

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Mask n keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# Sentinel hashes for the start-of-text and end-of-text markers.
START, END = np.uint64(1), np.uint64(2)

_LONG_SPAN_THRESHOLD = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix integers bijectively so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine equal-length integer arrays into one hash per row."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span. The hash depends only on the bytes in the span."""
    windows = uint64_windows(data)
    lengths = ends - starts
    first_chunk = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * GOLDEN_RATIO_64 ^ first_chunk)
    active = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_THRESHOLD))
    offset = 8
    while len(active):
        remaining = lengths[active] - offset
        chunk = (
            windows[starts[active] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
        active, offset = active[remaining > 8], offset + 8
    for span in np.flatnonzero(lengths > _LONG_SPAN_THRESHOLD):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which are the only word separators."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the letters A-Z in each text."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts.with_values(texts.values + is_upper * np.uint8(ord("a") - ord("A")))


def find_marked_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the starts (grouped by text) and ends of maximal runs of true values in ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    ends = np.flatnonzero(mask > continues_run[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_words(texts: Ragged) -> Ragged:
    """Hash the words of each text, in order."""
    starts, ends = find_marked_runs(texts, ~is_ascii_whitespace(texts.values))
    return starts.with_values(hash_spans(texts.values, starts.values, ends))


def hash_ngrams(words: Ragged, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. The first ``n - 1`` hashes of each text are invalid."""
    padded = np.concatenate([np.zeros(n - 1, np.uint64), words.values])
    return combine_hashes(
        *(padded[shift : shift + len(words.values)] for shift in range(n))
    )


def add_boundary_markers(words: Ragged) -> Ragged:
    """Wrap each list of words in ``START`` and ``END`` markers."""
    offsets = words.offsets + 2 * np.arange(len(words) + 1)
    tokens = np.full(offsets[-1], END)
    tokens[offsets[:-1]] = START
    tokens[np.arange(len(words.values)) + 2 * words.rows + 1] = words.values
    return Ragged(tokens, offsets)
