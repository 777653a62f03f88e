"""Text tokenization and term normalization.

Text is split into tokens on whitespace. Each token is normalized to a term by lowercasing each
character and removing non-letters, so ``Ko-Ra7`` and ``kora`` are the same term.
Null text and tokens with no letters produce no terms.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

# Unicode whitespace plus the separators U+001C to U+001F, for use in a regex character class.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Excluding the most common characters first avoids most Unicode category lookups.
_NEITHER_LETTER_NOR_SPACE = rf"[[^a-z ]&&[^\p{{L}}{WHITESPACE}]]"


def tokens(text: Column | str) -> Column:
    """Split text into raw tokens, in order, as ``array<string>``."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE}]"), "")


def normalize_term(token: Column | str) -> Column:
    """Normalize a token to a term, or to the empty string if it has no letters."""
    return regexp_replace(_lowercase_per_char(token), r"\P{L}+", "")


def terms(text: Column | str) -> Column:
    """Extract terms from text as ``array<string>``, preserving order and duplicates."""
    lowercased = _lowercase_per_char(coalesce(text, lit("")))
    letters_and_spaces = regexp_replace(lowercased, _NEITHER_LETTER_NOR_SPACE, "")
    return array_remove(split(letters_and_spaces, r"\P{L}"), "")


def term_counts(text: Column | str) -> Column:
    """Return each distinct term in the text with its count, as ``array<struct<term, tf>>``.

    Counts are computed within each row by run-length encoding the sorted terms, so counting
    per document needs no shuffle.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        boundaries = F.filter(
            sequence(lit(0), size(sorted_terms)),
            lambda i: ~get(sorted_terms, i).eqNullSafe(get(sorted_terms, i - 1)),
        )
        return _bind(
            boundaries,
            lambda starts: transform(
                F.slice(starts, 2, size(starts)),
                lambda end, run_index: struct(
                    get(sorted_terms, end - 1).alias("term"),
                    (end - get(starts, run_index)).cast("bigint").alias("tf"),
                ),
            ),
        )

    return _bind(sort_array(terms(text)), run_length_encode)


def _lowercase_per_char(text: Column | str) -> Column:
    # Capital sigma is the only letter whose lowercase form depends on the surrounding characters.
    return lower(replace(text, lit("\u03a3"), lit("\u03c3")))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` reference it."""
    return get(transform(array(value), body), 0)
