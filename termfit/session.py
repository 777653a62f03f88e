"""SparkSession setup for the CLI, and temporary configuration defaults."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings reduce disk usage and run time. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Text parsing is expensive, so allow splits far below the default 4 MB to use idle cores.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(app_name: str = "termfit", master: str | None = None) -> SparkSession:
    """Create a session with the recommended settings, or reuse the active one."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. Streams started in the block keep them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
