r"""Parsing and formatting for score files: one pair such as ``(u'caf\xe9', 3)`` per line.

The term is single-quoted, with an optional ``u`` prefix, and may use the escapes ``\xHH``,
``\uHHHH`` and ``\UHHHHHHHH``. The score is a finite decimal, or an integer with an ``L`` suffix.
Spaces and tabs may surround each token. Lines are matched against this grammar and never evaluated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    decode,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
)

from termfit.functions.numbers import DECIMAL, is_finite

_LINE_PARTS = [
    r"\A",
    r"\(",
    r"u?'[^']*+'",
    ",",
    rf"(?:[+-]?[0-9]++L|{DECIMAL})",
    r"\)",
    r"\z",
]
_LINE_PATTERN = r"[ \t]*+".join(_LINE_PARTS)

_NON_SURROGATE = r"(?![dD][89a-fA-F])\p{XDigit}{4}"
_BEYOND_BMP = r"(?:000[1-9a-fA-F]|0010)\p{XDigit}{4}"
_INVALID_ESCAPE = (
    rf"\\(?!x\p{{XDigit}}{{2}}|(?:u|U0000){_NON_SURROGATE}|U{_BEYOND_BMP})"
)

# Matches single quotes, backslashes and anything outside printable ASCII.
_NEEDS_ESCAPE = r"[^ -~]|['\\]"


def is_score_line(line: Column) -> Column:
    """Check whether a line is a well-formed ``(term, score)`` pair."""
    has_valid_escapes = ~line.contains("\\") | ~line.rlike(_INVALID_ESCAPE)
    return line.rlike(_LINE_PATTERN) & has_valid_escapes & is_finite(parse_score(line))


def parse_term(line: Column) -> Column:
    """Extract and unescape the term from a well-formed line."""
    return unescape(substring_index(substring_index(line, "'", 2), "'", -1))


def parse_score(line: Column) -> Column:
    """Extract the score from a well-formed line as a double."""
    return btrim(substring_index(line, ",", -1), lit(" \t)L")).try_cast("double")


def format_score_line(term: Column, score: Column) -> Column:
    """Format a term and score as one ASCII line, preserving full double precision."""
    return concat(lit("(u'"), escape(term), lit("', "), score.cast("string"), lit(")"))


def strip_zero_fraction(score: Column) -> Column:
    """Format a double as a string, with ``3`` for ``3.0``, so that integer counts round-trip."""
    int_score = score.try_cast("bigint")
    return when(int_score == score, int_score.cast("string")).otherwise(
        score.cast("string")
    )


def escape(text: Column) -> Column:
    """Encode a string as printable ASCII without single quotes, using the shortest escapes."""

    def escape_character(character: Column) -> Column:
        code_point = F.ascii(character)
        return (
            when(~character.rlike(_NEEDS_ESCAPE), character)
            .when(code_point <= 0xFF, _hex_escape("x", 2, code_point))
            .when(code_point <= 0xFFFF, _hex_escape("u", 4, code_point))
            .otherwise(_hex_escape("U", 8, code_point))
        )

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    escaped = array_join(transform(characters, escape_character), "")
    return when(text.rlike(_NEEDS_ESCAPE), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. All escape sequences must be well-formed."""

    def decode_segment(segment: Column, index: Column) -> Column:
        n_digits = (
            when(segment.startswith("x"), 2)
            .when(segment.startswith("u"), 4)
            .otherwise(8)
        )
        hex_code = lpad(substring(segment, 2, n_digits), 8, "0")
        # The decoder strips one leading byte order mark, so prepend one to preserve a real U+FEFF.
        character = decode(unhex(concat(lit("0000FEFF"), hex_code)), "UTF-32")
        decoded = concat(character, substr(segment, n_digits + 2))
        return when(index == 0, segment).otherwise(decoded)

    unescaped = array_join(transform(split(text, r"\\"), decode_segment), "")
    return when(text.contains("\\"), unescaped).otherwise(text)


def _hex_escape(prefix: str, n_digits: int, code_point: Column) -> Column:
    return concat(lit("\\" + prefix), lpad(lower(F.hex(code_point)), n_digits, "0"))
