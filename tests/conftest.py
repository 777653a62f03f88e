"""Shared fixtures for the Spark session, data directories and join strategies."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from termfit.plans.limits import BROADCAST_BYTES, JOIN_CELL_ROWS
from termfit.session import RECOMMENDED_SETTINGS
from tests import odd_tables

# Low thresholds that force small test inputs through the large-data code paths.
LARGE_DATA_CONFIG = {BROADCAST_BYTES: "300", JOIN_CELL_ROWS: "10"}

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session with task retries and a non-UTC zone to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Reduce compilation overhead, which would dominate the runtime on small test data.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: spark.createDataFrame(
        odd_tables.make_arrow_table(ddl, rows), ddl
    )


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory where every table is empty except the saved models."""
    model_tables = {"beta_files": odd_tables.rows()["beta_files"]}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), model_tables)


@pytest.fixture(params=["broadcast", "split"])
def any_join(request, spark) -> Iterator[None]:
    """Run a test with broadcast joins, then with the strategy for data too large to broadcast."""
    with session_settings(spark, LARGE_DATA_CONFIG if request.param == "split" else {}):
        yield


@pytest.fixture(params=["small", "odd", "odd-split"])
def data_dir(request, spark) -> Iterator[str]:
    """Run a test against the typical and edge-case datasets.

    The edge-case dataset runs again with a low broadcast threshold and hot-key splitting.
    """
    dataset, _, strategy = request.param.partition("-")
    with session_settings(spark, LARGE_DATA_CONFIG if strategy else {}):
        yield request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture
def small_blocks(spark, monkeypatch) -> Iterator[None]:
    """Shrink block and batch sizes so a few short texts span multiple blocks."""
    monkeypatch.setattr("termfit.operators.packed._TERMS_PER_BLOCK", 30)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark config values on entry and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
