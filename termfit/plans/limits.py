"""The two session settings that choose between execution strategies. Neither affects results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.termfit.broadcastBytes"
JOIN_CELL_ROWS = "spark.termfit.joinCellRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def join_cell_rows(spark: SparkSession) -> int:
    """Return the number of rows a join key may produce before it is split across tasks."""
    return int(spark.conf.get(JOIN_CELL_ROWS, str(500_000)))
