"""Tests that every corpus query runs on empty Parquet tables."""

import inspect

import pytest

from termfit.llm import queries
from termfit.llm.tables import SCHEMAS

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]


@pytest.fixture(scope="module")
def no_rows(frame, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name, schema in SCHEMAS.items():
        frame(schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
