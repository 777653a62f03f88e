"""A Parquet table written in numbered batches with exactly-once commits."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termfit.plans.checkpoints import measure
from termfit.sources.filesystem import (
    FileListing,
    find_completed_attempt,
    list_names,
    new_attempt,
)

Merge = Callable[[DataFrame, DataFrame], DataFrame]

_BATCH = "batch"
_SNAPSHOT = "snapshot"
_SEGMENT = "segment"

# Rewrite a large table only when pending batches reach this fraction of its size, or this count.
_GROWTH_PER_SNAPSHOT = 0.1
_MAX_BATCHES = 1000

# A lookup falls back to a full scan when its keys span more than this many files.
_MAX_SELECTED_FILES = 10_000


@dataclass(frozen=True)
class BatchTable:
    """A directory of Parquet parts: one per batch, plus periodic full snapshots.

    A commit writes only the batch's own rows, unless it triggers compaction. Commits are idempotent
    per batch id and partial writes are never read, which makes a ``foreachBatch`` sink
    exactly-once. Requires a single writer and increasing batch ids. Parts older than the
    second-latest snapshot are no longer read and may be expired by a storage retention policy.

    Attributes:
        spark: The session used for reads.
        path: The table's root directory.
        schema: The table schema as a DDL string.
        merge: Merges the latest snapshot with all later batches to produce the current rows.
            If omitted, the table is append-only and compacts its batches into segments of
            well-sized files instead of taking snapshots, so each row is rewritten only once.
        snapshot_every: The minimum number of batches to merge into a snapshot.
        segment_every: The number of batches to compact into a segment.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    snapshot_every: int = 16
    segment_every: int = 256

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch id."""
        return self._merged(self._scan, before)

    def read_matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but filter the first column by ``keys``, skipping unmatched files."""
        (key_col,) = keys.columns
        measured_keys = measure(keys, low=F.min(key_col), high=F.max(key_col))

        def filter_by_keys(df: DataFrame) -> DataFrame:
            in_range = df.where(
                col(key_col).between(
                    measured_keys.totals["low"], measured_keys.totals["high"]
                )
            )
            return in_range.join(measured_keys.for_join, key_col, "left_semi")

        def scan_matching(parts: list[str]) -> DataFrame:
            df = self._scan(parts)
            if FileListing(df).n_files > measured_keys.n_rows:
                # Scan only the key column first to find the few files that need a full read.
                matched_files = (
                    filter_by_keys(df.select(key_col, "_metadata.file_path"))
                    .drop(key_col)
                    .distinct()
                )
                file_paths = [
                    unquote(uri)
                    for (uri,) in matched_files.take(_MAX_SELECTED_FILES + 1)
                ]
                df = (
                    self._scan(file_paths)
                    if len(file_paths) <= _MAX_SELECTED_FILES
                    else df
                )
            return filter_by_keys(df)

        return self._merged(scan_matching, before)

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the committed rows."""
        part = self._write_once(_BATCH, batch_id, df)
        if self.merge is None:
            self._gather_segment(batch_id)
        elif self._snapshot_is_due():
            merged = self.read(before=batch_id + 1)
            self.commit_snapshot(
                batch_id, merged.sortWithinPartitions(merged.columns[0])
            )
        return self._scan([part])

    def commit_snapshot(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a full snapshot of the table as of ``batch_id``, unless one already exists."""
        return self._scan([self._write_once(_SNAPSHOT, batch_id, df)])

    def last_batch_id(self, before: int | None = None) -> int | None:
        """Return the latest committed batch id, optionally limited to ids below ``before``."""
        return self._last_id(_BATCH, before)

    def read_last_batch(self, before: int | None = None) -> DataFrame:
        """Read the batch identified by :meth:`last_batch_id`, or no rows if there is none."""
        batch_id = self.last_batch_id(before)
        return self._scan([] if batch_id is None else [self._part(_BATCH, batch_id)])

    def _merged(
        self, scan: Callable[[list[str]], DataFrame], before: int | None
    ) -> DataFrame:
        snapshot, batches = self._live_parts(before)
        if self.merge is None or not batches:
            return scan(snapshot + batches)
        return self.merge(scan(snapshot), scan(batches))

    def _gather_segment(self, batch_id: int) -> None:
        """Compact pending batches into a new segment once ``segment_every`` have accumulated."""
        end_id = batch_id + 1
        last_compacted_id = max(
            self._last_id(kind, end_id, default=-math.inf)
            for kind in (_SNAPSHOT, _SEGMENT)
        )
        pending_ids = [i for i in self._ids(_BATCH, end_id) if i > last_compacted_id]
        if len(pending_ids) >= self.segment_every:
            df = self._scan(
                [part for i in pending_ids if (part := self._part(_BATCH, i))]
            )
            self._write_once(_SEGMENT, batch_id, df.hint("rebalance"))

    def _snapshot_is_due(self) -> bool:
        snapshot, batches = self._live_parts()
        if len(batches) < self.snapshot_every:
            return False
        snapshot_bytes, batch_bytes = (
            FileListing(self._scan(parts)).n_bytes for parts in (snapshot, batches)
        )
        return (
            batch_bytes >= _GROWTH_PER_SNAPSHOT * snapshot_bytes
            or len(batches) >= _MAX_BATCHES
        )

    def _write_once(self, kind: str, batch_id: int, df: DataFrame) -> str:
        part = self._part(kind, batch_id)
        if part is None:
            with new_attempt(self.spark, self._folder(kind, batch_id)) as part:
                df.to(StructType.fromDDL(self.schema)).write.parquet(part)
        return part

    def _live_parts(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot, if any, and later committed segments and batches."""
        last_id = self._last_id(_SNAPSHOT, before, default=-math.inf)
        incremental_parts = []
        snapshot = [self._part(_SNAPSHOT, last_id)] if math.isfinite(last_id) else []
        for kind in (_SEGMENT, _BATCH):
            for i in self._ids(kind, before):
                if i > last_id and (part := self._part(kind, i)):
                    last_id = i
                    incremental_parts.append(part)
        return snapshot, incremental_parts

    def _last_id(
        self, kind: str, before: int | None, default: float | None = None
    ) -> int | None:
        committed_ids = (
            i for i in reversed(self._ids(kind, before)) if self._part(kind, i)
        )
        return next(committed_ids, default)

    def _ids(self, kind: str, before: int | None = None) -> list[int]:
        names = list_names(self.spark, self.path)
        ids = (
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"{kind}_(-?\d+)", name))
        )
        return sorted(i for i in ids if before is None or i < before)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}_{batch_id}"

    def _part(self, kind: str, batch_id: int) -> str | None:
        return find_completed_attempt(self.spark, self._folder(kind, batch_id))

    def _scan(self, parts: list[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*parts)
        return df if parts else df.limit(0)
