"""Strict decimal parsing, finiteness checks and rounding for stable rankings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    rint,
    rlike,
    split,
    when,
)

# Optional sign, digits with an optional decimal point, optional exponent. A plain cast would also
# accept "nan", "inf", "1.5f" and hexadecimal.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_DECIMAL_LIST = rf"\A\s*+{DECIMAL}\s*+(?:,\s*+{DECIMAL}\s*+)*+\z"

# Scores that match to six decimal places are treated as equal in rankings and thresholds.
_COMPARISON_SCALE = 1e6
COMPARISON_STEP = 1 / _COMPARISON_SCALE


def is_finite(value: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(values: Column | str) -> Column:
    """Check that an array is non-null and all its elements are finite. Never returns null.

    Spark orders NaN above infinity, and ``array_contains`` returns null if there is no match and
    an element is null. Unlike ``forall``, both functions used here support whole-stage codegen.
    """
    below_infinity = coalesce(array_max(values) < math.inf, lit(True))
    has_negative_infinity = array_contains(values, lit(-math.inf).cast("float"))
    return below_infinity & has_negative_infinity.eqNullSafe(False)


def parse_decimals(text: Column | str) -> Column:
    """Comma-separated decimals as ``array<double>``, or null if any field is something else.

    White space around a field is allowed. A decimal too large for a double becomes infinite, which
    :func:`all_finite` detects.
    """
    return when(
        rlike(text, lit(_DECIMAL_LIST)), split(text, ",").try_cast("array<double>")
    )


def format_decimals(values: Column) -> Column:
    """Format doubles as a comma-separated line that round-trips through :func:`parse_decimals`."""
    return array_join(values.cast("array<string>"), ",")


def square(value: Column | str) -> Column:
    """Square a number as a double so that large counts do not overflow."""
    return F.pow(value, 2.0)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score to six decimal places so that summation order does not affect ties."""
    score = col(score) if isinstance(score, str) else score
    return rint(score * _COMPARISON_SCALE) / _COMPARISON_SCALE
