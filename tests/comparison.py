"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import contextlib
import inspect
import io
import math
from collections.abc import Iterable
from pathlib import Path
from types import ModuleType

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from termfit.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE[]": "array<double>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables and return its (name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.execute(sql)
        columns = [
            (name, _DUCKDB_TYPES[str(dtype)]) for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match those of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
    assert_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [n for _, n in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows broadcast by its plan."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value()
            if name == "BroadcastExchange"
            else 0
        )
        children = node.children()
        return n_rows + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def queries_with_sql(*modules: ModuleType) -> list:
    """Return ``(query, sql)`` test parameters for each function ``name`` with a ``NAME_SQL``."""
    return [
        pytest.param(query, sql, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and (sql := getattr(module, f"{name.upper()}_SQL", None))
    ]


def _sort_key(row: tuple) -> tuple:
    exact = [repr(v) for v in row if not isinstance(v, float | list) and v is not None]
    return (
        exact,
        [v is None for v in row],
        [v for v in row if isinstance(v, float | list)],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, tuple | list) and actual is not None:
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
