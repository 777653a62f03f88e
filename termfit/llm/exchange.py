"""Shuffle large numbers of small hashed entries by packing them into compressed blocks.

An entry is a record of a NumPy structured array whose first field is ``hash``. As a Spark row it
would cost several times its own size, and about a microsecond on each side of the shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from termfit.llm.hashing import combine_hashes
from termfit.llm.ragged import Ragged, is_run_start, find_sorted

BLOCKS = "shard long, n_entries long, block binary"

ExtractFn = Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]]
OwnerFn = Callable[[np.ndarray], np.ndarray]

_BUFFER_ENTRIES = 2**20
_SHARD_ENTRIES = 2**19

# A buffer is split into at most this many blocks, so each still holds hundreds of entries.
_MAX_FAN_OUT = 2**12

# Hashes are truncated to the bits needed to index all entries, plus this many.
_SPARE_BITS = 14

# A hash with this many entries is a hot key that would skew its shard. It is detected in a sample
# sized to contain it about _SAMPLE_HITS times. The hot hash table takes 24 bytes per hash.
_CROWDED_ENTRIES = 2**16
_SAMPLE_HITS = 32
_MAX_CROWDED = 2**18


def buffer_arrays(
    arrays: Iterable[np.ndarray], size: int = _BUFFER_ENTRIES
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``size`` elements. Skip empty buffers."""
    buffered, n_buffered = [], 0
    for array in arrays:
        buffered.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            yield np.concatenate(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffered)


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    entries = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        entries[name] = values
    return entries


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each hash's shard. Shards are equal ranges, so sorted hashes have sorted shards."""
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def to_blocks(entries: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one ``BLOCKS`` row per shard, preserving order within each block."""
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    shards = shards[order]
    entries = entries.take(order)
    starts = np.flatnonzero(is_run_start(shards))
    parts = np.split(entries, starts[1:])
    # Transpose into byte planes so the high bytes of ids and counts compress to almost nothing.
    planes = (part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in parts)
    blocks = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    sizes = [len(part) for part in parts]
    return pa.record_batch(
        {"shard": shards[starts], "n_entries": sizes, "block": blocks}
    )


def from_blocks(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Ragged:
    """Deserialize the entries in each ``BLOCKS`` row."""
    sizes = blocks["n_entries"].to_numpy()
    entries = Ragged.of_sizes(np.empty(sizes.sum(), dtype), sizes)
    for row, block in enumerate(blocks["block"]):
        target = entries[row].view(np.uint8).reshape(-1, dtype.itemsize).T
        planes = pa.decompress(block.as_buffer(), target.size, "zstd")
        target[:] = np.frombuffer(planes, np.uint8).reshape(target.shape)
    return entries


def group_by_shard(rows: DataFrame) -> GroupedData:
    """Group by ``shard``, assigned round-robin to balance tasks even with few shards per task."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_df = rows.withColumn("shard", col("shard").cast("int"))
    return sharded_df.repartitionById(n_partitions, "shard").groupBy("shard")


def shuffle_to_shards(
    rows: DataFrame,
    extract: ExtractFn,
    dtype: np.dtype,
    n_shards: int,
    shard_key: Callable[[np.ndarray], np.ndarray] = itemgetter("hash"),
) -> DataFrame:
    """Return ``BLOCKS`` rows with entries sharded by the hash that ``shard_key`` returns.

    ``extract`` yields large buffers of entries. Splitting a buffer across millions of shards at
    once would produce single-entry blocks, so entries are routed in multiple hops. Each hop sends
    them to a shard in a narrower range around their destination, which buffers its input and
    splits it again. One hop reaches 4,096 shards, and two reach 16 million.

    The shard within a range depends only on the sender id, so a retried task routes every entry
    the same way regardless of input order.
    """
    n_hops = math.ceil(math.log(n_shards, _MAX_FAN_OUT)) or 1
    fan_out = math.ceil(n_shards ** (1 / n_hops))
    first_width, *relay_widths = (fan_out**hop for hop in reversed(range(n_hops)))

    def route_entries(
        entries: np.ndarray, width: int, sender_id: int
    ) -> pa.RecordBatch:
        starts = shard_of(shard_key(entries), n_shards) // width * width
        return to_blocks(
            entries, starts + sender_id % np.minimum(width, n_shards - starts)
        )

    def route_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in extract(batches):
            yield route_entries(entries, first_width, TaskContext.get().partitionId())

    def add_hop(blocks: DataFrame, width: int) -> DataFrame:
        def reroute_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for entries in buffer_arrays(
                from_blocks(batch, dtype).values for batch in batches
            ):
                yield route_entries(entries, width, key[0].as_py())

        return group_by_shard(blocks).applyInArrow(reroute_shard, BLOCKS)

    return reduce(add_hop, relay_widths, rows.mapInArrow(route_partition, BLOCKS))


def find_duplicate_entries(
    rows: DataFrame, extract: ExtractFn, dtype: np.dtype, owner: OwnerFn, n_entries: int
) -> DataFrame:
    """Return the entries whose hash occurs more than once in the whole table.

    Hashes are truncated for the shuffle, so collisions cause a few false positives but never
    false negatives. Hot hashes are detected in a sample beforehand, and their entries are salted
    to spread them across all shards.

    Args:
        rows: The input DataFrame.
        extract: Converts the batches of a partition into arrays of entries.
        dtype: The entry dtype: ``hash``, followed by integer fields.
        owner: Returns a 64-bit label for each entry.
        n_entries: The approximate number of entries.

    Returns:
        The fields after ``hash``, followed by two per-hash aggregates: ``count``, the number of
        entries, and ``owner``, their minimum label. For hot hashes, both come from the sample.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, math.ceil(n_entries / _SHARD_ENTRIES))
    dropped_bits = max(0, 64 - max(32, n_entries.bit_length() + _SPARE_BITS))

    def extract_truncated(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for entries in buffer_arrays(extract(batches)):
            entries["hash"] = entries["hash"] >> dropped_bits << dropped_bits
            yield entries

    hot_hash_stats = spark.sparkContext.broadcast(
        _find_hot_hashes(rows, extract_truncated, owner)
    )

    def salt_hot_hashes(entries: np.ndarray) -> np.ndarray:
        hashes = entries["hash"].copy()
        hot, _ = find_sorted(hot_hash_stats.value[0], hashes)
        hashes[hot] = combine_hashes(*(entries[name][hot] for name in dtype.names))
        return hashes

    def find_shard_duplicates(blocks: pa.Table) -> pa.Table:
        entries = from_blocks(blocks, dtype).values
        order = np.argsort(entries["hash"])
        hashes = entries["hash"][order]
        groups = Ragged(
            order, np.append(np.flatnonzero(is_run_start(hashes)), len(order))
        )
        counts = groups.sizes
        owners = groups.total(owner(entries)[order], np.minimum)
        hot_hashes, hot_counts, hot_owners = hot_hash_stats.value
        found, positions = find_sorted(hot_hashes, hashes[groups.offsets[:-1]])
        counts[found], owners[found] = hot_counts[positions], hot_owners[positions]

        dupes = np.flatnonzero(counts > 1)
        members = groups.take(dupes)
        # Restore the input order, in which each document's entries are contiguous.
        reorder = np.argsort(members.values)
        entries, group = (
            entries.take(members.values[reorder]),
            dupes[members.rows[reorder]],
        )
        fields = {name: entries[name].astype(np.int64) for name in dtype.names[1:]}
        return pa.table(fields | {"count": counts[group], "owner": owners[group]})

    schema = ", ".join(f"{name} long" for name in (*dtype.names[1:], "count", "owner"))
    blocks = shuffle_to_shards(
        rows, extract_truncated, dtype, n_shards, salt_hot_hashes
    )
    return group_by_shard(blocks).applyInArrow(find_shard_duplicates, schema)


def _find_hot_hashes(
    rows: DataFrame, extract: ExtractFn, owner: OwnerFn
) -> tuple[np.ndarray, ...]:
    """Return the most frequent hashes in sorted order, with their estimated counts and owners."""
    fraction = min(1.0, _SAMPLE_HITS / _CROWDED_ENTRIES)

    def extract_hash_owners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in extract(batches):
            yield pa.record_batch(
                {"hash": entries["hash"].view(np.int64), "owner": owner(entries)}
            )

    frequent = (
        rows.sample(fraction, seed=0)
        .mapInArrow(extract_hash_owners, "hash long, owner long")
        .groupBy("hash")
        .agg(ceil(count("*") / fraction).alias("count"), F.min("owner").alias("owner"))
        .where(col("count") >= _CROWDED_ENTRIES)
        .orderBy(desc("count"), "hash")
        .limit(_MAX_CROWDED)
        .toArrow()
    )
    hashes = frequent["hash"].to_numpy().astype(np.uint64)
    order = np.argsort(hashes)
    return (
        hashes[order],
        frequent["count"].to_numpy()[order],
        frequent["owner"].to_numpy()[order],
    )
