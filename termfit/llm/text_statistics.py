"""Per-text counts and histograms used by the quality rules."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termfit.llm.characters import classify_code_points, decode_code_points
from termfit.llm.hashing import (
    combine_hashes,
    hash_spans,
    hash_ngrams,
    is_ascii_whitespace,
    lower_ascii,
    find_marked_runs,
)
from termfit.llm.ragged import Ragged, is_run_start, find_sorted

CHARACTER_CLASSES = "lower upper uncased digit space punctuation symbol other".split()

STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_counts array<long>, word_counts array<long>"
)

# Symbols typical of markup and spam, although Unicode classifies some of them as punctuation.
_SYMBOLS = "#*$%&|<>"

# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_BY_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

_REPEAT_WINDOW = 8


def compute_text_statistics(
    text: pa.Array, common_words: pa.Array, n_bins: int
) -> pa.RecordBatch:
    """Compute the ``STATISTICS_SCHEMA`` columns for each text, which must be valid UTF-8.

    ``word_counts`` has ``n_bins`` bins: one for each of the row's ``common_words``, which must be
    lowercase, and a final bin for all other words.
    """
    texts = Ragged.of_texts(text)
    starts, ends = find_marked_runs(texts, ~is_ascii_whitespace(texts.values))
    words = starts.with_values(hash_spans(texts.values, starts.values, ends))
    lower_words = starts.with_values(
        hash_spans(lower_ascii(texts).values, starts.values, ends)
    )
    char_offsets, code_points = decode_code_points(texts.values)
    classes = Ragged(
        classify_code_points(code_points, _classify_code_point),
        np.searchsorted(char_offsets, texts.offsets),
    )
    is_symbol = np.isin(texts.values, list(_SYMBOLS.encode()), kind="table")
    return pa.record_batch(
        {
            "n_words": words.sizes,
            "word_chars": classes.sizes
            - texts.total(is_ascii_whitespace(texts.values)),
            "n_symbols": texts.total(is_symbol),
            "n_dup_lines": _count_duplicate_lines(texts, starts.values),
            "n_repeat_words": _count_repeated_words(words),
            "class_counts": _build_histograms(classes, len(CHARACTER_CLASSES)),
            "word_counts": _build_histograms(
                _assign_word_bins(lower_words, common_words, n_bins - 1), n_bins
            ),
        }
    )


def _classify_code_point(point: int) -> int:
    character = chr(point)
    category = "S" if character in _SYMBOLS else unicodedata.category(character)
    class_name = _CLASS_BY_CATEGORY.get(category) or _CLASS_BY_CATEGORY.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index("space" if character.isspace() else class_name)


def _count_duplicate_lines(texts: Ragged, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = find_marked_runs(texts, texts.values != ord("\n"))
    has_word = np.searchsorted(word_starts, starts.values) < np.searchsorted(
        word_starts, ends
    )
    lines = starts.with_values(hash_spans(texts.values, starts.values, ends)).where(
        has_word
    )
    _, first_indices = np.unique(
        combine_hashes(lines.values, lines.rows), return_index=True
    )
    return lines.sizes - np.bincount(lines.rows[first_indices], minlength=len(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngram_ends = np.flatnonzero(words.places >= _REPEAT_WINDOW - 1)
    ngrams = combine_hashes(hash_ngrams(words, _REPEAT_WINDOW), words.rows)[ngram_ends]
    sorted_ngrams = np.sort(ngrams)
    repeated, _ = find_sorted(
        np.unique(sorted_ngrams[~is_run_start(sorted_ngrams)]), ngrams
    )
    in_repeated_ngram = np.zeros(len(words.values), bool)
    in_repeated_ngram[ngram_ends[repeated, None] - np.arange(_REPEAT_WINDOW)] = True
    return words.total(in_repeated_ngram)


def _assign_word_bins(words: Ragged, common_words: pa.Array, other_bin: int) -> Ragged:
    vocab_bytes = Ragged.of_texts(common_words.flatten())
    hashes = hash_spans(
        vocab_bytes.values, vocab_bytes.offsets[:-1], vocab_bytes.offsets[1:]
    )
    vocab = Ragged.of_sizes(
        hashes, pc.list_value_length(common_words).fill_null(0).to_numpy()
    )
    keys = combine_hashes(vocab.values, vocab.rows)
    order = np.argsort(keys)
    found, positions = find_sorted(
        keys[order], combine_hashes(words.values, words.rows)
    )
    bins = np.full(len(words.values), other_bin)
    bins[found] = vocab.places[order[positions]]
    return words.with_values(bins)


def _build_histograms(bins: Ragged, n_bins: int) -> pa.Array:
    counts = np.bincount(bins.rows * n_bins + bins.values, minlength=len(bins) * n_bins)
    return Ragged(counts, n_bins * np.arange(len(bins) + 1)).as_lists()
