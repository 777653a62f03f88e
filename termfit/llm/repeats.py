"""Exact deduplication of long substrings, using run-length indexes over shards of the corpus.

1. Use anchors to find the candidate spans that may be part of a repeat.
2. Route each span to the shard of a text block with the same anchor. This co-locates identical
   windows, keeps copied passages contiguous and makes every shard highly repetitive.
3. Index each shard and use its matching statistics to flag windows with an earlier occurrence.

Very frequent (hot) anchors are salted across several shards. A window's first occurrence in one of
these shards may still duplicate a window in another, so the three steps are rerun on just those
first occurrences.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from termfit.errors import InvalidSettingsError
from termfit.llm.anchors import ANCHOR_DTYPE, BLOCK_BYTES, block_of, find_anchors
from termfit.llm.exchange import find_duplicate_entries
from termfit.llm.hashing import find_marked_runs
from termfit.llm.identity import assign_document_keys
from termfit.llm.ragged import Ragged, chunk_slices, chunk_batches, concat_ranges
from termfit.llm.run_index import has_earlier_occurrence
from termfit.llm.stages import checkpoint_and_measure, total_text_bytes

_PIECE_BYTES = 2**18
_SHARD_BYTES = 2**17

# One row per document span. ``text`` is null if the span is a confirmed repeat of earlier text.
_SPANS_SCHEMA = "doc_id long, key long, offset long, length long, text binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    output: str = "dedup",
    shard_copies: int = 256,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts at a
    smaller offset in the same document. Matches may overlap, never cross document boundaries, and
    are evaluated against the original input. They are verified byte by byte; hashes are only used
    for partitioning.

    A null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by content hash. Rows with the same id and text are treated as one document and get the
    same result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. May be empty.
        min_length: Minimum match length, in UTF-8 bytes.
        output: Name of the output column.
        shard_copies: Approximate limit on the occurrences of one anchor per shard. Bounds task
            memory and does not affect the result.

    Returns:
        ``docs`` with a struct of ``n_bytes``, ``n_removed``, ``spans`` (the ``start`` and ``end``
        of each maximal removed span), ``kept`` (the remaining bytes) and ``text`` (those bytes
        decoded, dropping partial characters at span boundaries).
    """
    if min_length < 1 or shard_copies < 4:
        raise InvalidSettingsError(
            "min_length must be at least 1, and shard_copies at least 4"
        )
    corpus = assign_document_keys(docs)
    pieces_df = _split_into_pieces(corpus.documents, min_length)
    n_bytes = total_text_bytes(docs)
    anchor_size = math.ceil(min_length / 2)
    repeat_dfs = []
    while n_bytes or not repeat_dfs:
        candidates_df = _find_candidate_spans(
            pieces_df, n_bytes, min_length, anchor_size, shard_copies
        )
        checkpoint = checkpoint_and_measure(
            _find_repeated_spans(candidates_df, min_length),
            open_bytes=F.sum(length("text")),
        )
        repeat_dfs.append(checkpoint.rows.where(isnull("text")))
        pieces_df = checkpoint.rows.where(isnotnull("text"))
        n_bytes = checkpoint.totals["open_bytes"]
        # The unresolved spans share hot anchors, so only full windows can distinguish them.
        anchor_size = min_length

    all_repeats_df = reduce(DataFrame.union, repeat_dfs)
    span = struct(col("offset").alias("start"), expr("offset + length").alias("end"))
    spans_df = all_repeats_df.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined_df = corpus.attach(spans_df, output)
    return joined_df.withColumn(
        output, _remove_spans(col("text").cast("binary"), joined_df[output].spans)
    )


def _split_into_pieces(docs: DataFrame, window_size: int) -> DataFrame:
    """Split documents into bounded-size, overlapping pieces so each window is in exactly one."""
    binary_df = docs.withColumn("text", col("text").cast("binary"))
    last_start = length("text") - window_size
    offsets = when(last_start >= 0, sequence(lit(0), last_start, lit(_PIECE_BYTES)))
    piece = substring("text", col("offset") + 1, _PIECE_BYTES + window_size - 1)
    return binary_df.withColumn("offset", explode(offsets)).select(
        "doc_id", "key", col("offset").cast("long"), piece.alias("text")
    )


def _find_candidate_spans(
    pieces_df: DataFrame,
    n_bytes: int,
    window_size: int,
    anchor_size: int,
    shard_copies: int,
) -> DataFrame:
    """Return the spans with duplicate anchors, each with a ``group`` key used for sharding."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            find_anchors(chunk, window_size, anchor_size)
            for chunk in chunk_batches(batches, _PIECE_BYTES)
        )

    n_anchors = 2 * n_bytes // (window_size - anchor_size + 2)
    texts_df = pieces_df.select("key", "offset", "text")
    duplicates_df = find_duplicate_entries(
        texts_df, extract_anchors, ANCHOR_DTYPE, block_of, n_anchors
    )

    # Round up to a power of two so adjacent spans mostly agree and a passage stays contiguous.
    n_salts = F.pow(2, ceil(log2(ceil(col("count") / shard_copies)))).cast("long")
    block_hash = xxhash64("key", "offset", floor(col("start") / BLOCK_BYTES))
    grouped_df = duplicates_df.select(
        "key",
        "offset",
        "start",
        expr("start + n_windows").alias("end"),
        xxhash64("owner", n_salts, pmod(block_hash, n_salts)).alias("group"),
        (n_salts > 1).alias("is_split"),
    )
    text = substring("text", col("start") + 1, expr("end - start") + (window_size - 1))
    return (
        _merge_adjacent_spans(grouped_df)
        .join(pieces_df, ["key", "offset"])
        .withColumns({"offset": expr("offset + start"), "text": text})
        .select("group", "is_split", "doc_id", "key", "offset", "text")
    )


def _merge_adjacent_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent spans that belong to the same piece and group."""
    window_spec = Window.partitionBy("key", "offset").orderBy("start")
    is_continuation = (lag("group").over(window_spec) == col("group")) & (
        lag("end").over(window_spec) == col("start")
    )
    merged_start = F.max(when(~col("goes_on"), col("start"))).over(window_spec)
    return (
        spans_df.withColumn("goes_on", coalesce(is_continuation, lit(False)))
        .withColumn("start", merged_start)
        .groupBy("key", "offset", "start", "group", "is_split")
        .agg(F.max("end").alias("end"))
    )


def _find_repeated_spans(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Return confirmed repeats and spans that need a cross-shard check, in ``_SPANS_SCHEMA``."""
    checkpoint = checkpoint_and_measure(candidates_df)
    n_shards = math.ceil(checkpoint.n_bytes / _SHARD_BYTES) or 1
    n_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # A fixed partition count stops Spark from coalescing shards, which are small but slow to index.
    return (
        checkpoint.rows.withColumn("shard", pmod("group", lit(n_shards)))
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeats_in_shard(shard, window_size), _SPANS_SCHEMA
        )
    )


def _find_repeats_in_shard(shard: pa.Table, window_size: int) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in ("doc_id", "key", "offset")])
    texts = Ragged.of_texts(shard["text"])
    starts = concat_ranges(texts.offsets[:-1], texts.sizes - window_size + 1)
    is_repeat, is_split = np.zeros((2, len(texts.values)), bool)
    is_repeat[starts] = has_earlier_occurrence(texts.values, starts, window_size)
    is_split[starts] = np.repeat(
        shard["is_split"].to_numpy(), texts.sizes - window_size + 1
    )

    def build_spans(window_mask: np.ndarray, include_text: bool) -> pa.Table:
        run_starts, run_ends = find_marked_runs(texts, window_mask)
        rows = run_starts.rows
        lengths = run_ends - run_starts.values + window_size - 1
        text = pa.nulls(len(rows))
        if include_text:
            data = texts.values[concat_ranges(run_starts.values, lengths)]
            text = Ragged.of_sizes(data, lengths).as_binary()
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "key": shard["key"].take(rows),
                "offset": pc.add(
                    shard["offset"].take(rows), run_starts.values - texts.offsets[rows]
                ),
                "length": lengths,
                "text": text.cast(pa.binary()),
            }
        )

    return pa.concat_tables(
        [build_spans(is_repeat, False), build_spans(is_split & ~is_repeat, True)]
    )


def _remove_spans(bytes_col: Column, spans_col: Column) -> Column:
    """Remove sorted, possibly overlapping spans from binary text and return the result struct."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    size_fields = {"n_bytes": pa.int64(), "n_removed": pa.int64()}
    result_type = pa.struct(
        size_fields
        | {"spans": pa.list_(span_type), "kept": pa.binary(), "text": pa.string()}
    )

    def remove_from_text(text: bytes, spans: list[dict]) -> tuple:
        merged = []
        for span in spans:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        boundaries = [
            0,
            *(offset for span in merged for offset in span.values()),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes = b"".join(parts)
        decoded = "".join(part.decode(errors="ignore") for part in parts)
        return len(text), len(text) - len(kept_bytes), merged, kept_bytes, decoded

    @arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for row_slice in chunk_slices(texts, _PIECE_BYTES):
            pairs = zip(texts[row_slice].to_pylist(), span_lists[row_slice].to_pylist())
            results.append(
                pa.array(
                    [
                        remove_from_text(text or b"", spans or [])
                        for text, spans in pairs
                    ],
                    result_type,
                )
            )
        return pa.concat_arrays(results)

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return remove_spans_udf.asNondeterministic()(bytes_col, spans_col)
