"""Pre-tokenization for byte-level BPE: split text into words before applying merges.

A word is a run of letters, of digits or of other visible characters, with one optional leading
space. The English contraction suffixes 's, 't, 're, 've, 'm, 'll and 'd are also words. A run of
whitespace followed by more text is split before its last character. These rules depend only on
nearby characters, so a whole batch is split with a few vectorized operations.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from termfit.llm.characters import classify_code_points, decode_code_points
from termfit.llm.ragged import Ragged, is_run_start, concat_ranges

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class _CharacterClassifier(dict):
    """Caches each code point's category, using the Unicode tables the tokenizer was built with."""

    def __missing__(self, code_point: int) -> int:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        matches = (
            category
            for category, sample in samples.items()
            if len(pre_tokenize(sample + chr(code_point))) == 1
        )
        return self.setdefault(code_point, next(matches, _SPACE))


class WordSplitter:
    """Splits valid UTF-8 into words. Each special token is one word and acts as a text boundary."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = _CharacterClassifier()

    def cuts(self, texts: Ragged) -> np.ndarray:
        """Return the starting byte offset of every word, followed by the end of the last text."""
        data = texts.values.tobytes()
        text_spans = pairwise(texts.offsets.tolist())
        byte_offsets, code_points = decode_code_points(texts.values)
        match_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(data, *span)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.array(match_spans, np.int64).reshape(-1, 2)
        )
        is_boundary = np.zeros(len(code_points) + 3, bool)
        is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = is_boundary[
            special_spans
        ] = True

        is_start = _is_word_start(
            code_points,
            classify_code_points(code_points, self._kinds.__getitem__),
            is_boundary,
        )
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.append(byte_offsets[is_start], len(data))


def _is_word_start(
    code_points: np.ndarray, categories: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    n = len(code_points)
    is_start = is_boundary.copy()
    is_start[:n] |= is_run_start(categories)

    is_space = categories == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:n])
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:n])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:n]
