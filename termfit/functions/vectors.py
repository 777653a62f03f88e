"""Arithmetic on dense vectors (array columns) and sparse vectors (map columns)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    expr,
    lit,
    map_values,
    map_zip_with,
    split,
    sqrt,
    try_divide,
    zip_with,
)

from termfit.functions.numbers import all_finite

# Unrolling longer sums would generate a method too large for the JVM to compile.
_MAX_UNROLLED_WIDTH = 64


def is_vector(values: Column | str, width: int) -> Column:
    """Check that an array contains exactly ``width`` finite numbers. Never returns null."""
    return array_size(values).eqNullSafe(width) & all_finite(values)


def vector_literal(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` of finite numbers, built in one call however long it is."""
    return split(lit(",".join(repr(float(v)) for v in values)), ",").cast(
        "array<double>"
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if their lengths differ."""
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def map_dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two maps in linear time."""
    products = map_zip_with(left, right, lambda _, a, b: coalesce(a * b, lit(0.0)))
    return _array_sum(map_values(products))


def cosine(
    dot_product: Column, sq_norm_a: Column | str, sq_norm_b: Column | str
) -> Column:
    """Compute cosine similarity from a dot product and two squared norms; null if a norm is 0."""
    return try_divide(dot_product, sqrt(sq_norm_a) * sqrt(sq_norm_b))


def dot_with(column: str, constants: Sequence[float]) -> Column:
    """Compute the dot product of the named array column and a constant vector of the same length.

    Short sums are unrolled, which keeps them in generated code and more than halves their cost.
    """
    if len(constants) > _MAX_UNROLLED_WIDTH:
        return dot(column, vector_literal(constants))
    products = (
        f"get(`{column}`, {i}) * {float(value)!r}D" for i, value in enumerate(constants)
    )
    return expr(" + ".join(products))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
