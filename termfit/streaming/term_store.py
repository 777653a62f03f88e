"""Per-file term counts, updated from a change feed without recounting unchanged files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct, when

from termfit.functions.text import term_counts
from termfit.operators.changes import CHANGE_ORDER, get_latest_change_per_file
from termfit.plans.checkpoints import checkpoint
from termfit.plans.ordering import split_into_ranges
from termfit.sources.batch_table import BatchTable

INITIAL_LOAD = -1

_SCHEMA = (
    "file_id bigint, changed_at timestamp_ntz, change_id bigint, is_deleted boolean, "
    "counts array<struct<term: string, tf: bigint>>"
)


class TermCountStore:
    """Store one row per file, with its term counts and the change that produced them.

    Deleted files are kept as tombstones, so a late-arriving older write cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _SCHEMA, merge=_upsert_files)

    def load(self, corpus: DataFrame) -> DataFrame:
        """Idempotently store the term counts of ``(file_id, text)`` as the initial snapshot."""
        files = corpus.select(
            "file_id",
            *(lit(None).alias(name) for name in CHANGE_ORDER),
            lit(False).alias("is_deleted"),
            term_counts("text").alias("counts"),
        )
        return self._table.commit_snapshot(INITIAL_LOAD, files)

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of changes and return the upserted rows, including tombstones.

        Only changes that are newer than the stored version are counted and written.
        """
        latest_changes = checkpoint(get_latest_change_per_file(changes))
        stored = self._table.read_matching(
            latest_changes.select("file_id"), before=batch_id
        )
        stored_versions = stored.select("file_id", _version().alias("stored"))
        is_newer = col("stored").isNull() | (_version() > col("stored"))
        upserts = (
            latest_changes.join(stored_versions, "file_id", "left")
            .where(is_newer)
            .withColumn("counts", term_counts(when(~col("is_deleted"), col("text"))))
        )
        return self._table.commit(batch_id, upserts)

    def backfill(
        self, changes: DataFrame, timestamp_column: str, n_batches: int
    ) -> None:
        """Merge a backlog of changes in roughly equal batches, ordered by ``timestamp_column``."""
        last_id = self._table.last_batch_id()
        next_id = 0 if last_id is None else last_id + 1
        batches = split_into_ranges(changes, timestamp_column, n_batches)
        for batch_id, batch in enumerate(batches, next_id):
            self.apply(batch, batch_id)

    def replaced_by(self, upserts: DataFrame, batch_id: int) -> DataFrame:
        """Return the previous versions of the rows that :meth:`apply` upserted in this batch."""
        return self._table.read_matching(upserts.select("file_id"), before=batch_id)

    def counts(self) -> DataFrame:
        """Return ``(file_id, term, tf)`` for the current corpus."""
        return self._table.read().select("file_id", inline("counts"))


def _upsert_files(snapshot: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert each file's latest row. Batches hold only changes newer than the snapshot."""
    latest = batches.groupBy("file_id").agg(F.max(_version()).alias("version"))
    upserts = batches.join(
        latest.select("file_id", "version.change_id"), ["file_id", "change_id"]
    )
    return snapshot.join(latest, "file_id", "left_anti").unionByName(upserts)


def _version() -> Column:
    """Return the sort key for file versions. The initial load's nulls sort before every change."""
    return struct(*CHANGE_ORDER)
