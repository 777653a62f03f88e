"""Fixed-size sketches for approximate queries over a corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from termfit.errors import InvalidSettingsError
from termfit.functions import text
from termfit.functions.matrices import to_lists
from termfit.plans.checkpoints import checkpoint, measure_stored
from termfit.plans.joins import balanced_join

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the stream length.
_SKETCH_ERROR = 3.5
_MAX_COUNTERS = 1_000_000
_MERGE_TASKS = 64

# 2^14 registers give a relative standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

SIGNATURE_BITS = 4096
_WAVES_PER_TERM = 12
_DOCUMENTS_PER_CHUNK = 256


def frequent_terms(documents: DataFrame, share: float) -> DataFrame:
    """Find terms with a relative frequency of at least ``share``, using bounded memory.

    Returns ``(term, tf_estimate, n_occurrences)``. The error is below ``share / 4`` of all
    occurrences, so every term that reaches ``share`` is reported and none below ``share / 2`` is.
    """
    if not 4 * _SKETCH_ERROR / _MAX_COUNTERS <= share <= 1:
        raise InvalidSettingsError(f"a share of {share} is out of the sketch's range")
    n_counters = math.ceil(4 * _SKETCH_ERROR / share)
    merge_task = (spark_partition_id() % _MERGE_TASKS).alias("merge_task")
    partial_sketches = (
        documents.select(merge_task, "text")
        .select("merge_task", explode(text.terms("text")).alias("term"))
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
            count("*").alias("n_occurrences"),
        )
    )
    # Group by a constant so that a corpus without terms produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n_occurrences").alias("n_occurrences"),
    )
    heavy_hitters = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return merged.select(
        inline(heavy_hitters).alias("term", "tf_estimate"), "n_occurrences"
    ).where(col("tf_estimate") >= col("n_occurrences") * (0.75 * share))


def vocabulary_size(documents: DataFrame, group: str) -> DataFrame:
    """Return HyperLogLog vocabulary sizes as ``(group, n_files, group_terms, corpus_terms)``."""
    sketches = checkpoint(
        documents.select(
            group, posexplode_outer(text.terms("text")).alias("pos", "term")
        )
        .groupBy(group)
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("n_files"),
            hll_sketch_agg("term", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    corpus_estimate = sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    ).scalar()
    return sketches.select(
        group,
        "n_files",
        hll_sketch_estimate("sketch").alias("group_terms"),
        corpus_estimate.alias("corpus_terms"),
    )


def cosine_signatures(scores: DataFrame, key: str) -> DataFrame:
    """Compute a 512-byte SimHash ``signature`` for each non-zero document vector.

    Each bit is the sign of a random projection, so the normalized Hamming distance between two
    signatures estimates the angle between the vectors (Charikar, "Similarity Estimation Techniques
    from Rounding Algorithms", 2002). The standard error of the cosine is below 0.03.
    """
    entry = struct(xxhash64("term").alias("seed"), "score")
    vectors = (
        scores.where(col("score") != 0)
        .groupBy(key)
        .agg(collect_list(entry).alias("entries"))
    )
    schema = vectors.select(
        key, array().cast("array<bigint>").alias("signature")
    ).schema
    return vectors.mapInArrow(_compute_signature_batches, schema)


def estimate_cosines(signatures: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Compute ``cosine_estimate`` for each distinct pair from materialized signatures.

    The estimate is null if either signature is missing.
    """
    measured = measure_stored(signatures)
    joined = pairs.dropna().distinct()
    for join_key, bits_col in zip(pairs.columns, ("bits_a", "bits_b"), strict=True):
        lookup = measured.select(
            col(key).alias(join_key), col("signature").alias(bits_col)
        )
        joined = balanced_join(joined, lookup, join_key, keep_unmatched=True)
    xor_bit_counts = zip_with(
        "bits_a", "bits_b", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
    estimate = cos(hamming_distance * (math.pi / SIGNATURE_BITS))
    return joined.select(*pairs.columns, estimate.alias("cosine_estimate"))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_CHUNK):
            keys, vectors = batch.slice(start, _DOCUMENTS_PER_CHUNK).columns
            packed_bits = np.packbits(_project(vectors) > 0, axis=1).view("<i8")
            yield pa.record_batch(
                [keys, to_lists(packed_bits)], [batch.schema.names[0], "signature"]
            )


def _project(vectors: pa.ListArray) -> np.ndarray:
    """Compute random projections of sparse vectors without building a projection matrix.

    A term's direction is a sum of a few sine waves whose frequencies and phases are derived from
    its hash. One inverse FFT per document then yields all the projections at once.
    """
    entries = vectors.flatten()
    scores = entries.field("score").to_numpy()
    state = entries.field("seed").to_numpy().view(np.uint64)
    n_frequencies = SIGNATURE_BITS // 2
    row_offsets = pc.list_parent_indices(vectors).to_numpy() * n_frequencies
    spectrum = np.zeros(len(vectors) * n_frequencies, dtype=np.complex128)
    phases = np.exp(2j * np.pi * (np.arange(256) + 0.5) / 256)
    for _ in range(_WAVES_PER_TERM):
        # Knuth's 64-bit linear congruential generator; only its high bits are used.
        state = state * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
        random_bits = (state >> np.uint64(32)).astype(np.int64)
        frequency = 1 + (random_bits >> 8) % (n_frequencies - 1)
        np.add.at(spectrum, row_offsets + frequency, scores * phases[random_bits & 255])
    return np.fft.irfft(spectrum.reshape(len(vectors), n_frequencies), SIGNATURE_BITS)
