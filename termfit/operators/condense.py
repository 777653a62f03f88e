"""QR compression of any number of examples into a few rows with exactly the same squared error.

Stack a group's examples into a matrix ``A = [X y]`` and factor it as ``A = QR``. Q preserves
norms, so the ``width + 1`` rows of R have the same sum of squared residuals as all the rows of A
under *every* linear model. They can replace the data in any loss, gradient or fit. Condensed rows
can be combined with other rows and condensed again, so this works as a tree aggregation: see
Demmel et al., "Communication-optimal parallel and sequential QR and LU factorizations" (2012).

Unlike a Gram matrix, the result is never larger than its input, which matters for many tiny
groups, and it stays numerically accurate near a perfect fit.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from termfit.functions.matrices import to_lists, to_matrix

# Condensing costs O(width^2) per row. Above this width, repeated passes over the rows are cheaper.
MAX_CONDENSED_WIDTH = 256

# Number of examples a row represents. A condensed group stores its total on its first row.
ROW_COUNT = "stands_for"

# A group's partial results are merged in up to this many tasks, one per range of input partitions.
_MERGE_TASKS = 64
_PARTITIONS_PER_RUN = 256

_BUFFER_BYTES = 32 * 2**20
_QR_ROWS = 4096


def condense(examples: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    """Condense each group to a bounded number of ``(*by, stands_for, features, label)`` rows.

    Each task condenses its own rows before the shuffle, and skewed groups are merged in several
    tasks. A group yields up to ``width + 1`` rows per merge task, or twice that in the worst case.
    The examples must be valid and may already be condensed.
    """
    rows = examples.select(
        *by,
        row_count(examples).alias(ROW_COUNT),
        col("features").cast("array<double>"),
        col("label").cast("double"),
    )
    reducer = partial(_condense_partition, width=width, by=list(by))
    merge_task = floor(spark_partition_id() / _PARTITIONS_PER_RUN) % _MERGE_TASKS
    partials = rows.mapInArrow(reducer, rows.schema).withColumn(
        "merge_task", merge_task
    )
    shuffled = partials.repartition(*by, "merge_task").drop("merge_task")
    return (shuffled.sortWithinPartitions(*by) if by else shuffled).mapInArrow(
        reducer, rows.schema
    )


def condense_if_narrow(
    examples: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Condense the examples, or return them unchanged if wider than ``MAX_CONDENSED_WIDTH``."""
    return condense(examples, width, by) if width <= MAX_CONDENSED_WIDTH else examples


def row_count(examples: DataFrame) -> Column:
    """Return the number of examples each row represents: 1 unless the input is condensed."""
    return col(ROW_COUNT) if ROW_COUNT in examples.columns else lit(1).cast("bigint")


def compute_r_factor(table: pa.Table, width: int) -> np.ndarray:
    """Compute R of ``[X y] = QR`` incrementally, in batches of examples that fit the CPU cache."""
    r_factor = np.empty((0, width + 1))
    for batch in table.combine_chunks().to_batches(_QR_ROWS):
        labels = batch["label"].to_numpy(zero_copy_only=False)
        block = np.column_stack([to_matrix(batch["features"], width), labels])
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return r_factor


def _condense_partition(
    batches: Iterator[pa.RecordBatch], width: int, by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Condense a partition in bounded memory, flushing the buffer if it stays over half full."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) > _BUFFER_BYTES:
            buffer = _condense_groups(pa.Table.from_batches(buffer), width, by)
            if sum(b.nbytes for b in buffer) > _BUFFER_BYTES / 2:
                yield from buffer
                buffer = []
    if buffer:
        yield from _condense_groups(pa.Table.from_batches(buffer), width, by)


def _condense_groups(
    table: pa.Table, width: int, by: list[str]
) -> list[pa.RecordBatch]:
    """Replace each group that has more than ``width + 1`` rows with its R factor."""
    table = table.combine_chunks()
    keep_mask = np.ones(len(table), dtype=bool)
    condensed = []
    for row_indices in _groups_larger_than(table, by, width + 1):
        keep_mask[row_indices] = False
        group = table.take(row_indices) if by else table
        r_factor = compute_r_factor(group, width)
        counts = np.zeros(len(r_factor), dtype=np.int64)
        counts[0] = pc.sum(group[ROW_COUNT]).as_py()
        keys = group.select(by).slice(0, len(r_factor)).columns
        columns = [*keys, counts, to_lists(r_factor[:, :-1]), r_factor[:, -1]]
        condensed.append(pa.table(columns, schema=table.schema))
    return (
        pa.concat_tables([table.filter(keep_mask), *condensed])
        .combine_chunks()
        .to_batches()
    )


def _groups_larger_than(table: pa.Table, by: list[str], size: int) -> list[np.ndarray]:
    row_indices = np.arange(len(table))
    if not by:
        return [row_indices] if len(table) > size else []
    indexed = table.select(by).append_column("position", pa.array(row_indices))
    groups = indexed.group_by(by, use_threads=False).aggregate([("position", "list")])
    indices_by_group = groups["position_list"]
    large_groups = indices_by_group.filter(
        pc.greater(pc.list_value_length(indices_by_group), size)
    )
    return [group.values.to_numpy() for group in large_groups]
