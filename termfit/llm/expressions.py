"""Helpers for operators implemented purely as column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise inline it into any lambda that uses it and recompute it for each element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: object, schema: str) -> Column:
    """Convert nested lists and dicts to a single literal of the SQL type ``schema``."""
    return from_json(lit(json.dumps(value)), schema)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a scan that doubles its stride each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, scan_step)

    return let(numbers, scan)
