"""Best-fit decreasing packing of tokenized documents into training sequences."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from termfit.errors import InvalidSettingsError
from termfit.llm.bpe import Tokenizer
from termfit.llm.ragged import Ragged, concat_ranges

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# A sequence id has a per-partition counter in this many low bits, and the partition id above them.
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 1024,
    end_id: int = 0,
    pool_tokens: int = 2**24,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences with little unused space.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a
    sequence are split, into full sequences and a remainder. Pieces are placed longest first, each
    in the open sequence with the least free space that fits it.

    Each partition is packed locally, without a shuffle. Its rows are sorted first, and pieces of
    equal length are placed in ``doc_id`` order, so task retries are deterministic. Null or empty
    text becomes the single token ``end_id``. Duplicate rows and rows with a null id are packed
    normally, extra columns are ignored, and empty input gives empty output.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        tokenizer: The tokenizer used to encode the text.
        sequence_length: The maximum number of tokens in a sequence.
        end_id: The end-of-document token id.
        pool_tokens: The approximate number of tokens a task buffers and packs at a time.

    Returns:
        One row per piece: ``doc_id``, ``start`` (its token offset in the document), ``length``,
        ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (in the sequence,
        contiguous from 0) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    if sequence_length < 1:
        raise InvalidSettingsError(
            f"sequence_length must be at least 1, not {sequence_length}"
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in _buffer_into_pools(
            _split_documents(batches, tokenizer, sequence_length, end_id), pool_tokens
        ):
            sequences, offsets = best_fit_decreasing(
                pool["length"].to_numpy(), sequence_length
            )
            base_id = (pool["partition"][0].as_py() << _SEQUENCE_BITS) + n_sequences
            n_sequences += int(sequences.max()) + 1
            packed = pool.drop_columns("partition").add_column(4, "offset", [offsets])
            yield from packed.add_column(
                4, "sequence_id", [base_id + sequences]
            ).to_batches()

    return (
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per training sequence.

    A sequence is padded to ``sequence_length``, unless its own length is a power of two and so
    fits a batch of shorter sequences. An aggregation group never holds more than one sequence's
    tokens. Empty input gives empty output.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), ``ids`` (padded) and ``pieces``: the
        ``offset``, ``length``, ``doc_id`` and ``start`` of each, for building attention masks.
    """
    placement = struct("offset", "length", "doc_id", "start").alias("place")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(placement, "ids"))).alias("parts"),
    )
    n_tokens = col("n_tokens")
    full_length = greatest(n_tokens, lit(sequence_length))
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(full_length).cast("int")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("parts.place").alias("pieces"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset. Lengths are 1 to ``capacity``."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = _OpenSequences(capacity)
    n_sequences = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for piece, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        sequence, free_space = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence + 1)
        sequences[piece], offsets[piece] = sequence, capacity - free_space
        if free_space > length:
            open_sequences.add(sequence, free_space - length)
    return sequences, offsets


class _OpenSequences:
    """A max segment tree over open sequences, with one leaf per amount of free space."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._waiting = [[] for _ in range(self._n_leaves)]

    def add(self, sequence: int, free_space: int) -> None:
        self._waiting[free_space].append(sequence)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(sequence, free_space)`` for ``length``, or None if nothing fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._n_leaves
        sequence = self._waiting[free_space].pop()
        self._refresh(free_space)
        return sequence, free_space

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._n_leaves + free_space
        tree[node] = free_space if self._waiting[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    sequence_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into full-length pieces plus any remainder."""
    for batch in batches:
        row_offset = 0
        for ids in tokenizer.encode(batch["text"]):
            docs = Ragged.of_sizes(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes + 1
            )
            n_pieces = -(-docs.sizes // sequence_length)
            rows = np.repeat(np.arange(len(docs)), n_pieces)
            starts = sequence_length * concat_ranges(
                np.zeros(len(docs), np.int64), n_pieces
            )
            pieces = Ragged(
                docs.values, np.append(docs.offsets[rows] + starts, len(docs.values))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + rows),
                    "start": starts,
                    "length": pieces.sizes,
                    "doc_tokens": docs.sizes[rows],
                    "ids": pieces.as_binary().cast(pa.binary()),
                    "partition": batch["partition"].take(rows),
                }
            )
            row_offset += len(docs)


def _buffer_into_pools(
    pieces: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for batch in pieces:
        pool.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)
