"""An n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A word's
probability starts from its unigram estimate with add-0.1 smoothing. It is then interpolated with
the relative frequency for each longer history seen in training (Jelinek-Mercer smoothing).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from termfit.errors import InvalidSettingsError
from termfit.llm.bloom_counts import LEVEL_COUNTS, CountShards, build_filter, is_unigram
from termfit.llm.exchange import (
    buffer_arrays,
    from_blocks,
    build_records,
    shuffle_to_shards,
    shard_of,
)
from termfit.llm.hashing import (
    hash_ngrams,
    hash_words,
    lower_ascii,
    add_boundary_markers,
)
from termfit.llm.identity import assign_document_keys
from termfit.llm.ragged import (
    Ragged,
    is_run_start,
    chunk_slices,
    chunk_batches,
    sizes_to_offsets,
)
from termfit.llm.stages import checkpoint_and_measure, total_text_bytes
from termfit.plans.checkpoints import Measured
from termfit.plans.joins import balanced_join

SCORES = "n_tokens long, n_known long, base_score double, score double"

_PSEUDOCOUNT = 0.1

_CHUNK_BYTES = 2**18
_SHARD_TEXT_BYTES = 2**22
_REQUESTS_PER_COPY = 2**20

_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("count", "<i8")])
_SHARDS_SCHEMA = "shard long, bits binary, words binary, word_counts binary, n_tokens long, n_words long"

LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters and corpus totals used to convert counts to probabilities."""

    order: int
    history_weight: float
    n_texts: int
    n_tokens: int
    n_words: int

    def scores(self, texts: pa.Array, lookup_fn: LookupFn) -> dict[str, np.ndarray]:
        """Compute the ``SCORES`` fields for each text.

        ``lookup_fn`` is called once, with the sorted distinct n-gram hashes.
        """
        tokens, ngrams = _hash_ngrams(texts, self.order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        levels, word_counts = lookup_fn(unique_ngrams)
        counts = LEVEL_COUNTS[levels][inverse]
        exact_counts = word_counts[inverse[0]]
        positions = tokens.places
        counts[0, positions == 0] = self.n_texts

        probability = self._of_word(counts[0])
        for n in range(1, self.order):
            history_counts = np.where(positions >= n, np.roll(counts[n - 1], 1), 0)
            # Cap each count by its prefix and suffix counts, which corrects many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(history_counts, counts[n - 1]))
            frequency = counts[n] / np.maximum(history_counts, 1)
            probability += (
                self.history_weight * (history_counts > 0) * (frequency - probability)
            )
        return {
            "n_tokens": tokens.sizes - 1,
            "n_known": tokens.total(exact_counts > 0),
            "base_score": tokens.total(
                np.log10(self._of_word(exact_counts)) * (positions > 0)
            ),
            "score": tokens.total(np.log10(probability) * (positions > 0)),
        }

    def _of_word(self, counts: np.ndarray) -> np.ndarray:
        total = self.n_tokens + _PSEUDOCOUNT * (self.n_words + 1)
        return (np.minimum(counts, self.n_tokens) + _PSEUDOCOUNT) / total


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model, stored as a checkpointed table with one row per filter shard."""

    shards: Measured
    n_shards: int
    smoothing: Smoothing

    def score(
        self,
        docs: DataFrame,
        output: str = "lm",
        max_broadcast_bytes: int = 160 * 2**20,
    ) -> DataFrame:
        """Score the full text of every row, including duplicates. Null text is treated as empty.

        Args:
            docs: DataFrame with ``doc_id`` and ``text`` columns. May be empty.
            output: Name of the output column.
            max_broadcast_bytes: Maximum measured model size to broadcast, which avoids shuffling
                the texts. A larger model stays sharded, and the distinct n-grams of each block of
                texts are shuffled to it. Both strategies produce the same scores.

        Returns:
            ``docs`` with a struct of ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
            (the text's log10 probability) and ``base_score`` (its log10 probability using only
            exact unigram counts).
        """
        if self.shards.n_bytes > max_broadcast_bytes:
            corpus = assign_document_keys(docs)
            return corpus.attach(self._score_by_request(corpus.documents), output)

        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._arrays())
        smoothing = self.smoothing

        @arrow_udf(f"struct<{SCORES}>")
        def bloom_score(texts: pa.Array) -> pa.Array:
            lookup_fn = CountShards(*broadcast_model.value).look_up
            chunks = (
                texts[row_slice] for row_slice in chunk_slices(texts, _CHUNK_BYTES)
            )
            scores = [
                pa.record_batch(smoothing.scores(chunk, lookup_fn)) for chunk in chunks
            ]
            return pa.concat_batches(scores).to_struct_array()

        return docs.withColumn(output, bloom_score("text"))

    def _arrays(self) -> tuple:
        """Collect the full model to the driver as ``CountShards`` fields, a partition at a time."""
        sizes = np.zeros((3, self.n_shards), np.int64)
        lengths = (length(name) / 8 for name in ("bits", "words", "word_counts"))
        for shard, *n_values in self.shards.rows.select("shard", *lengths).collect():
            sizes[:, shard] = n_values
        bits, words, counts = (
            Ragged.of_sizes(np.empty(n.sum(), np.uint64), n) for n in sizes
        )
        for row in self.shards.rows.toLocalIterator(prefetchPartitions=True):
            for target, data in (
                (bits, row.bits),
                (words, row.words),
                (counts, row.word_counts),
            ):
                target[row.shard][:] = np.frombuffer(data, np.uint64)
        downcast_counts = counts.values.astype(
            np.min_scalar_type(self.smoothing.n_tokens)
        )
        return (
            0,
            self.n_shards,
            bits.values,
            bits.offsets,
            words.values,
            downcast_counts,
        )

    def _score_by_request(self, documents: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        n_shards = self.n_shards
        n_blocks = math.ceil(total_text_bytes(documents) / _SHARD_TEXT_BYTES) or 1
        blocks = documents.select(
            pmod(xxhash64("key"), n_blocks).alias("block"), "key", "text"
        )

        def build_requests(block: pa.Table) -> pa.Table:
            ngrams = np.sort(_hash_ngrams(block["text"], smoothing.order)[1], axis=None)
            ngrams = ngrams[is_run_start(ngrams)]
            shards, sizes = np.unique(shard_of(ngrams, n_shards), return_counts=True)
            payloads = Ragged.of_sizes(ngrams, sizes).as_binary().cast(pa.binary())
            block_ids = pa.repeat(block["block"][0], len(shards))
            return pa.table({"block": block_ids, "shard": shards, "data": payloads})

        def look_up_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
            requests = requests.drop_columns("copy")
            if not len(requests):
                return requests
            bits, words, counts = (
                _binary_to_numpy(shard[name], np.uint64)
                for name in shard.column_names[1:4]
            )
            offsets = sizes_to_offsets([len(bits)])
            shard_filter = CountShards(
                requests["shard"][0].as_py(), n_shards, bits, offsets, words, counts
            )
            payloads = Ragged.of_texts(requests["data"])
            results = build_records(
                _LOOKUP_RESULT_DTYPE,
                *shard_filter.look_up(payloads.values.view(np.uint64)),
            )
            data = Ragged(
                results.view(np.uint8),
                payloads.offsets // 8 * _LOOKUP_RESULT_DTYPE.itemsize,
            ).as_binary()
            return requests.set_column(2, "data", data.cast(pa.binary()))

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            results = _binary_to_numpy(
                responses.sort_by("shard")["data"], _LOOKUP_RESULT_DTYPE
            )
            scores = smoothing.scores(
                block["text"], lambda _: (results["level"], results["count"])
            )
            return pa.table({"key": block["key"], **scores})

        message_schema = "block long, shard long, data binary"
        requests = checkpoint_and_measure(
            blocks.groupBy("block").applyInArrow(build_requests, message_schema)
        ).rows
        requests, shards = _replicate_hot_shards(requests, self.shards.rows)
        responses = requests.cogroup(shards).applyInArrow(
            look_up_counts, message_schema
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(score_block, f"key long, {SCORES}")


def train_bloom_model(
    docs: DataFrame, order: int = 2, history_weight: float = 0.3
) -> BloomLanguageModel:
    """Count all n-grams and store the counts in a Bloom filter sized to fit them.

    Counts are pre-aggregated before the shuffle, so frequent n-grams do not become hot keys.
    Duplicate rows are counted, and null text is treated as empty. A model trained on an empty
    DataFrame assigns probability 1 to every text.

    Args:
        docs: DataFrame with a ``text`` column.
        order: Maximum n-gram length, in words.
        history_weight: Interpolation weight of the longer history.
    """
    if order < 1 or not 0 <= history_weight < 1:
        raise InvalidSettingsError(
            "order must be at least 1, and history_weight from 0 to below 1"
        )
    texts = docs.select("text")
    n_texts, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = math.ceil((n_bytes or 0) * max(1, order - 1) / _SHARD_TEXT_BYTES) or 1

    def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        _, ngrams = _hash_ngrams(chunk["text"], order)
        return ngrams[ngrams != 0]

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for ngrams in buffer_arrays(
            map(extract_ngrams, chunk_batches(batches, _CHUNK_BYTES))
        ):
            yield build_records(_COUNT_DTYPE, *np.unique(ngrams, return_counts=True))

    blocks = shuffle_to_shards(texts, count_ngrams, _COUNT_DTYPE, n_shards)
    shards_df = blocks.groupBy("shard").applyInArrow(_build_shard, _SHARDS_SCHEMA)
    shards = checkpoint_and_measure(
        shards_df, n_tokens=F.sum("n_tokens"), n_words=F.sum("n_words")
    )
    totals = {name: total or 0 for name, total in shards.totals.items()}
    return BloomLanguageModel(
        shards, n_shards, Smoothing(order, history_weight, n_texts, **totals)
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[Ragged, np.ndarray]:
    """Return the tokens and a matrix of n-gram hashes with one row per order.

    Each entry is the hash of the n-gram ending at that token, or 0 if there is none.
    """
    tokens = add_boundary_markers(hash_words(lower_ascii(Ragged.of_texts(texts))))
    ngrams = np.stack([hash_ngrams(tokens, n) >> 1 << 1 for n in range(1, order + 1)])
    ngrams[0] |= 1
    ngrams[tokens.places < np.maximum(np.arange(order), 1)[:, None]] = 0
    return tokens, ngrams


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard, aggregating incrementally so memory scales with distinct n-grams."""
    hashes = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for entries in buffer_arrays(
        from_blocks(batch, _COUNT_DTYPE).values for batch in batches
    ):
        hashes = np.append(hashes, entries["hash"])
        counts = np.append(counts, entries["count"])
        sort_idx = np.argsort(hashes, kind="stable")
        run_starts = np.flatnonzero(is_run_start(hashes[sort_idx]))
        hashes = hashes[sort_idx[run_starts]]
        counts = np.add.reduceat(counts[sort_idx], run_starts)
    unigram_mask = is_unigram(hashes)
    yield pa.record_batch(
        {
            "shard": [key[0].as_py()],
            "bits": [build_filter(hashes, counts).tobytes()],
            "words": [hashes[unigram_mask].tobytes()],
            "word_counts": [counts[unigram_mask].tobytes()],
            "n_tokens": [counts[unigram_mask].sum()],
            "n_words": [unigram_mask.sum()],
        }
    )


def _replicate_hot_shards(
    requests: DataFrame, shards: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Group requests and shards by a salted shard key.

    A shard with a frequent word gets requests from every block, so it is replicated to limit skew.
    """
    n_replicas = ceil(count("*") / _REQUESTS_PER_COPY).alias("n_copies")
    hot_shards = checkpoint_and_measure(
        requests.groupBy("shard").agg(n_replicas).where("n_copies > 1")
    )
    n_replicas = coalesce("n_copies", lit(1))
    salts = pmod("block", n_replicas), explode(sequence(lit(0), n_replicas - 1))
    return tuple(
        balanced_join(df, hot_shards, "shard", keep_unmatched=True)
        .select(*df.columns, salt.alias("copy"))
        .groupBy("shard", "copy")
        for df, salt in zip((requests, shards), salts)
    )


def _binary_to_numpy(binaries: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return Ragged.of_texts(binaries).values.view(dtype)
