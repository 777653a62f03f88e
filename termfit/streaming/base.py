"""Shared streaming infrastructure: a file source and a base job with a working directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termfit.session import session_defaults
from termfit.sources.batch_table import BatchTable, Merge

FILES_PER_BATCH = 1000

# Deduplication state grows without bound (one id per row), so keep it on disk with RocksDB.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, limiting the number of files per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and tables in one directory on shared storage.

    A job created on a previously used directory resumes from its checkpoint. Spark may replay the
    last batch after a crash, which is safe because :class:`BatchTable` commits are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with session_defaults(stream.sparkSession, _ROCKSDB_STATE_STORE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that keep state across batches, such as deduplication."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the stored tables.

        If :meth:`prepare` is stateful, the batch must be fully evaluated exactly once, even on a
        replay with nothing left to write. Checkpointing the batch guarantees this.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def _table(self, name: str, schema: str, merge: Merge | None = None) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)


def merge_by_sum(*sum_columns: str) -> Merge:
    """Return a merge function that sums the given columns, grouping by all other columns."""

    def merge(snapshot: DataFrame, batches: DataFrame) -> DataFrame:
        keys = [name for name in snapshot.columns if name not in sum_columns]
        sums = (F.sum(name).alias(name) for name in sum_columns)
        return snapshot.unionByName(batches).groupBy(*keys).agg(*sums)

    return merge
