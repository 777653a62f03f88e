"""Sparse vectors packed into blocks for iterative algorithms.

A block stores a few thousand vectors as one sparse matrix, with a column per term in the block.
Blocks are checkpointed once and never reshuffled. Each pass sends a block only the values for its
own rows and terms, so it shuffles one row per block and term instead of one per vector and term.
This avoids both hot keys and broadcasting the vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from termfit.functions import text
from termfit.operators.tfidf import compute_idf
from termfit.plans.checkpoints import Measured, checkpoint, checkpoint_in_place, measure

# A block is flushed once its texts reach this many terms, including duplicates.
_TERMS_PER_BLOCK = 3_000_000

_MATRIX = ("keys", "terms", "rows", "columns", "scores", "factors")


@dataclass(frozen=True, eq=False)
class Block:
    """A block of sparse vectors in coordinate (COO) format, sorted by row."""

    number: int
    keys: pa.Array
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def dots(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with the per-term weights."""
        return np.bincount(
            self.rows, self.scores * weights[self.columns], len(self.keys)
        )

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the vectors, given one weight per vector."""
        return np.bincount(
            self.columns, self.scores * weights[self.rows], len(self.terms)
        )

    def only(self, mask: np.ndarray) -> "Block":
        """Return a copy of the block with only the entries selected by ``mask``."""
        rows, columns, scores = (
            array[mask] for array in (self.rows, self.columns, self.scores)
        )
        return replace(self, rows=rows, columns=columns, scores=scores)


Kernel = Callable[..., dict]


class PackedVectors:
    """Checkpointed vector blocks, with helpers for joining other DataFrames to them.

    Attributes:
        terms: ``(term, df, idf)`` across all vectors.
        places: ``(key, block, row, length)`` for each vector, where ``length`` is the L2 norm.
        n_blocks: The number of blocks, with a minimum of 2.
    """

    def __init__(self, term_lists: DataFrame):
        key_type = term_lists.schema["key"].dataType.simpleString()
        schema = (
            f"n_lists bigint, keys array<{key_type}>, terms array<string>, holders array<int>, "
            "rows binary, columns binary, scores binary"
        )
        packed = term_lists.mapInArrow(partial(_pack, limit=_TERMS_PER_BLOCK), schema)
        with_block_id = packed.withColumn("block", monotonically_increasing_id())
        measured = measure(with_block_id, n_lists=F.sum("n_lists"))
        # Spark does not treat a single partition as hash-partitioned, so every join would shuffle.
        self.n_blocks = max(measured.n_rows, 2)
        n_partitions = int(
            term_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        block_terms = posexplode(arrays_zip("terms", "holders")).alias("column", "held")
        self._columns = checkpoint_in_place(
            measured.rows.select("block", block_terms)
            .selectExpr("held.terms AS term", "held.holders", "block", "column")
            .repartition(min(self.n_blocks, n_partitions), "term")
            .sortWithinPartitions("term")
        )
        counts = self._columns.groupBy("term").agg(F.sum("holders").alias("df"))
        idf = compute_idf(measured.totals["n_lists"] or 0, col("df"))
        self.terms: Measured = measure(counts.withColumn("idf", idf))

        factor = lit(1.0) if "scores" in term_lists.columns else col("idf")
        factors = self.by_term(
            self.terms.rows.select("term", factor.alias("factor")), "factors"
        )
        blocks = measured.rows.drop("n_lists", "holders").repartition(
            self.n_blocks, "block"
        )
        self._blocks = checkpoint_in_place(blocks.join(factors.hint("merge"), "block"))
        index_schema = f"key {key_type}, block bigint, row bigint, length double"
        self.places = checkpoint(
            self._blocks.mapInArrow(
                partial(_run_kernel, _build_row_index, ()), index_schema
            )
        )

    @classmethod
    def of_texts(cls, documents: DataFrame, key: str) -> "PackedVectors":
        """Build TF-IDF vectors in one pass over the texts, using the documents' own IDF.

        Documents with the same key are combined into one vector containing all their entries.
        """
        if (
            not documents.groupBy(key)
            .agg(count("*").alias("_n"))
            .where("_n > 1")
            .isEmpty()
        ):
            documents = documents.repartition(key).sortWithinPartitions(key)
        return cls(
            documents.select(col(key).alias("key"), text.terms("text").alias("terms"))
        )

    @classmethod
    def of_scores(cls, scores: DataFrame, key: str) -> "PackedVectors":
        """Build vectors from ``(key, term, score)`` rows."""
        entries = collect_list(
            struct("term", col("score").cast("double").alias("score"))
        )
        term_lists = (
            scores.dropna(subset="score").groupBy(key).agg(entries.alias("entries"))
        )
        term_lists = term_lists.select(key, "entries.term", "entries.score")
        return cls(term_lists.toDF("key", "terms", "scores"))

    def by_term(self, table: DataFrame, output_col: str, *by: str) -> DataFrame:
        """Collect each block term's ``column`` and values into ``(block, *by, output_col)``."""
        value_cols = [c for c in table.columns if c not in ("term", *by)]
        joined = self._columns.drop("holders").join(table.hint("merge"), "term")
        return self._lists(joined, output_col, by, "column", *value_cols)

    def by_row(self, table: DataFrame, output_col: str, *by: str) -> DataFrame:
        """Collect each block's ``row`` indices and values into ``(block, *by, output_col)``."""
        value_cols = [c for c in table.columns if c not in ("block", "row", *by)]
        return self._lists(table, output_col, by, "row", *value_cols)

    def apply(self, kernel: Kernel, inputs: DataFrame, schema: str) -> DataFrame:
        """Run ``kernel(block, *values)`` on each ``(block, ...)`` row and return its columns.

        A list of structs is passed to the kernel as one Arrow array per field.
        """
        input_cols = [name for name in inputs.columns if name != "block"]
        joined = self._blocks.join(inputs.hint("merge"), "block")
        return joined.mapInArrow(partial(_run_kernel, kernel, input_cols), schema)

    def _lists(
        self, rows: DataFrame, output_col: str, by: tuple[str, ...], *fields: str
    ) -> DataFrame:
        grouped = rows.repartition(self.n_blocks, "block").groupBy("block", *by)
        return grouped.agg(collect_list(struct(*fields)).alias(output_col))


def scatter_add(size: int, indices: ArrayLike, values: ArrayLike) -> np.ndarray:
    """Return a dense array with ``values`` summed at ``indices`` and zeros elsewhere."""
    return np.bincount(np.asarray(indices), np.asarray(values), size)


def _pack(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for batch in filter(len, batches):
        if size >= limit and batch["key"][0] != pending[-1]["key"][-1]:
            yield _pack_block(pa.concat_batches(pending))
            pending, size = [], 0
        pending.append(batch)
        size += len(batch) + len(batch["terms"].flatten())
    if pending:
        yield _pack_block(pa.concat_batches(pending))


def _pack_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack term lists into one block, using term counts when no scores are provided."""
    encoded = batch["terms"].flatten().dictionary_encode()
    n_terms = len(encoded.dictionary)
    parent_indices = pc.list_parent_indices(batch["terms"]).to_numpy().astype(np.int64)
    columns = encoded.indices.to_numpy()
    if "scores" in batch.schema.names:
        scores = batch["scores"].flatten().to_numpy()
    else:
        flat_indices, scores = np.unique(
            parent_indices * n_terms + columns, return_counts=True
        )
        parent_indices, columns = np.divmod(flat_indices, max(n_terms, 1))
    keys = batch["key"].to_pylist()
    is_new_key = np.array(
        [True, *(a != b for a, b in zip(keys, keys[1:], strict=False))]
    )
    arrays = {
        "keys": batch["key"].filter(is_new_key),
        "terms": encoded.dictionary,
        "holders": pa.array(np.bincount(columns, minlength=n_terms), pa.int32()),
    }
    return pa.record_batch(
        {
            "n_lists": [len(batch)],
            **{
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            },
            "rows": [
                (np.cumsum(is_new_key) - 1).astype(np.int32)[parent_indices].tobytes()
            ],
            "columns": [columns.astype(np.int32).tobytes()],
            "scores": [scores.astype(np.float64).tobytes()],
        }
    )


def _run_kernel(
    kernel: Kernel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            keys, terms, rows, columns, scores, factors = (
                batch[name][i] for name in _MATRIX
            )
            rows, columns = (
                np.frombuffer(raw.as_buffer(), np.int32).astype(np.intp)
                for raw in (rows, columns)
            )
            factors = scatter_add(len(terms), *factors.values.flatten())
            scores = np.frombuffer(scores.as_buffer()) * factors[columns]
            block_id = batch["block"][i].as_py()
            block = Block(block_id, keys.values, terms.values, rows, columns, scores)
            yield pa.record_batch(
                kernel(block, *(_to_kernel_argument(batch[name][i]) for name in names))
            )


def _to_kernel_argument(value: pa.Scalar):
    return value.values.flatten() if isinstance(value, pa.ListScalar) else value.as_py()


def _build_row_index(block: Block) -> dict:
    n_rows = len(block.keys)
    return {
        "key": block.keys,
        "block": np.full(n_rows, block.number),
        "row": np.arange(n_rows),
        "length": np.sqrt(np.bincount(block.rows, block.scores**2, n_rows)),
    }
