"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) as a Spark table.

Tokenization splits on ASCII whitespace and is case-sensitive. A word that repeats the previous two
is mapped to a distinct token, so that repeating a common word does not score as likely text.

The model stores one additive weight per n-gram: its log probability gain over backing off, plus its
own back-off weight as a context (Heafield et al., 2012). A text's log probability is then a sum
over the n-grams it shares with the model, which takes one join and no back-off search.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log10,
    pmod,
    when,
)

from termfit.errors import InvalidSettingsError
from termfit.llm.hashing import hash_ngrams, hash_words, mix64, add_boundary_markers
from termfit.llm.ragged import Ragged, is_run_start, chunk_batches
from termfit.llm.stages import spill_to_parquet, checkpoint_and_measure
from termfit.plans.checkpoints import Measured
from termfit.sources.filesystem import scratch_folder

_CHUNK_BYTES = 2**20

# Unigrams are interpolated with a uniform distribution over a vocabulary of this size.
OPEN_VOCABULARY_SIZE = 10**7

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Log10 weights are quantized to integer multiples of this, so their sums are order-independent.
_UNIT = 1e-7

# Two tables are broadcast for scoring: the weights of the most frequent n-grams (at most 4 MB), and
# a Bloom filter for all the others (at most 32 MB), which tests four bits of one 64-bit word.
_MAX_COMMON = 2**18
_MAX_FILTER_WORDS = 2**22
_FILTER_SHIFTS = (24, 30, 36, 42)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model.

    Attributes:
        order: The maximum n-gram length.
        weights: Rows of ``gram`` (a 48-bit hash), ``n``, ``count`` and ``weight``.
        unknown: The log10 probability of an out-of-vocabulary word in an unseen context.
    """

    order: int
    weights: Measured
    unknown: float

    def log_probabilities(self, documents: DataFrame) -> DataFrame:
        """Score ``(key, text)`` rows, returning ``(key, n_tokens, log_probability)`` in base 10.

        Common n-grams, which would be hot keys, are summed map-side. Of the others, only those
        that pass the Bloom filter are shuffled and joined with the model's weights.
        """
        order = self.order
        broadcast_tables = documents.sparkSession.sparkContext.broadcast(
            (*self._common(), self._filter())
        )

        def look_up_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_index, common_weights, bloom_filter = broadcast_tables.value
            for chunk in chunk_batches(batches, _CHUNK_BYTES):
                tokens = _tokenize(chunk["text"])
                ngrams = np.stack(
                    [_ngram_keys(tokens, n) for n in range(1, order + 1)], axis=1
                )
                ngrams = Ragged(ngrams.ravel(), tokens.offsets * order)
                ngrams = ngrams.where(
                    _might_contain(bloom_filter, ngrams.values) & (ngrams.values != 0)
                )
                indices = common_index.get_indexer(ngrams.values)
                # A miss has index -1, which selects the trailing 0 in the weights.
                weights = ngrams.total(common_weights[indices])
                rare_ngrams = ngrams.where(indices < 0)
                columns = [
                    chunk["key"],
                    tokens.sizes - 1,
                    weights,
                    rare_ngrams.as_lists(),
                ]
                yield pa.record_batch(columns, ["key", "n_tokens", "common", "rare"])

        schema = "key long, n_tokens long, common long, rare array<long>"
        partial_scores = documents.select("key", "text").mapInArrow(
            look_up_ngrams, schema
        )
        # Pass per-document totals through the join on a negative key, which matches no n-gram.
        sentinel_key = bitwise_not(pmod("key", lit(2**48)))
        sentinel_columns = {
            name: when(col("gram") < 0, col(name)) for name in ("n_tokens", "common")
        }
        lookups = partial_scores.withColumn(
            "gram", explode(array_append("rare", sentinel_key))
        )
        lookups = lookups.withColumns(sentinel_columns).drop("rare")
        model_weights = self.weights.rows.select("gram", "weight").hint("shuffle_hash")
        log_probability = (
            F.sum(coalesce("common", "weight")) * _UNIT
            + F.max("n_tokens") * self.unknown
        )
        return (
            lookups.join(model_weights, "gram", "left")
            .groupBy("key")
            .agg(
                F.max("n_tokens").alias("n_tokens"),
                log_probability.alias("log_probability"),
            )
        )

    def _common(self) -> tuple[pd.Index, np.ndarray]:
        common_ngrams = self.weights.rows.where("count > 1 OR n = 1").orderBy(
            desc("count"), "n", "gram"
        )
        table = common_ngrams.select("gram", "weight").limit(_MAX_COMMON).toArrow()
        return pd.Index(table["gram"].to_numpy()), np.append(
            table["weight"].to_numpy(), 0
        )

    def _filter(self) -> np.ndarray:
        bloom_filter = np.zeros(
            min(1 << (self.weights.n_rows // 2).bit_length(), _MAX_FILTER_WORDS), int
        )
        mask = " | ".join(
            f"shiftleft(1L, int((gram >> {shift}) & 63))" for shift in _FILTER_SHIFTS
        )
        word_index = (col("gram") % len(bloom_filter)).alias("place")
        words = (
            self.weights.rows.groupBy(word_index)
            .agg(bit_or(expr(mask)).alias("word"))
            .toArrow()
        )
        bloom_filter[words["place"].to_numpy()] = words["word"].to_numpy()
        return bloom_filter


def train_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the ``text`` column. Empty input gives a uniform distribution over words."""
    if order < 1:
        raise InvalidSettingsError(f"order must be at least 1, not {order}")
    with scratch_folder(docs.sparkSession) as folder:
        counts = spill_to_parquet(_count_ngrams(docs, order), f"{folder}/counts")
        lower_orders = spill_to_parquet(
            _add_adjusted_counts(counts, order), f"{folder}/lower"
        )
        highest_order = counts.where(col("n") == order).withColumn(
            "adjusted", col("count")
        )
        discounted = spill_to_parquet(
            _compute_discounted_probabilities(
                lower_orders.unionByName(highest_order), order
            ),
            f"{folder}/shares",
        )
        unigram = discounted.where("n = 1").first()
        unknown_log_prob = math.log10(
            (unigram.back_off if unigram else 1) / OPEN_VOCABULARY_SIZE
        )
        return KneserNeyModel(
            order,
            checkpoint_and_measure(_weights(discounted, order)),
            round(unknown_log_prob, 7),
        )


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams, returning ``(gram, n, context, suffix, count)``.

    ``context`` is the hash of the n-gram without its last word, and ``suffix`` without its first.
    """

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            lower_ngrams = np.zeros(len(tokens.values), np.int64)
            for n in range(1, order + 1):
                ngrams = _ngram_keys(tokens, n)
                indices = np.flatnonzero(tokens.places >= max(1, n - 1))
                columns = [
                    ngrams[indices],
                    np.full(len(indices), n),
                    lower_ngrams[indices - 1],
                    lower_ngrams[indices],
                ]
                yield pa.record_batch(columns, ["gram", "n", "context", "suffix"])
                lower_ngrams = ngrams

    schema = "gram long, n long, context long, suffix long"
    occurrences = docs.select("text").mapInArrow(extract_ngrams, schema)
    return occurrences.groupBy(*occurrences.columns).count()


def _add_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return the lower-order n-grams with their continuation counts as ``adjusted``.

    This is the number of distinct preceding words, or the raw count if no word can precede it.
    """
    continuation_counts = (
        counts.where("n > 1").groupBy("suffix").count().toDF("gram", "adjusted")
    )
    lower_orders = counts.where(col("n") < order).join(
        continuation_counts, "gram", "left"
    )
    return lower_orders.withColumn("adjusted", coalesce("adjusted", "count"))


def _compute_discounted_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``back_off``."""
    count_rows = (
        ngrams.where("adjusted <= 4").groupBy("n", "adjusted").count().collect()
    )
    counts_of_counts = {(n, adjusted): count for n, adjusted, count in count_rows}
    discount_table = [
        _estimate_discounts([counts_of_counts.get((n + 1, k), 0) for k in (1, 2, 3, 4)])
        for n in range(order)
    ]
    discount = lit(discount_table)[col("n") - 1][least("adjusted", lit(3)) - 1]
    discounted = ngrams.withColumn("discount", discount)
    contexts = discounted.groupBy("context").agg(
        F.sum("adjusted").alias("total"),
        expr("sum(discount) / sum(adjusted)").alias("back_off"),
    )
    # Checkpointing the contexts forces a new shuffle, which lets Spark split skewed partitions.
    return discounted.join(checkpoint_and_measure(contexts).rows, "context").selectExpr(
        "gram",
        "n",
        "context",
        "suffix",
        "count",
        "(adjusted - discount) / total own",
        "back_off",
    )


def _weights(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate from unigrams upward, and sum each n-gram's gain and back-off terms."""
    terms, probabilities = [], None
    for n in range(1, order + 1):
        ngrams = discounted.where(col("n") == n)
        if n == 1:
            ngrams = ngrams.withColumn("below", lit(1 / OPEN_VOCABULARY_SIZE))
        else:
            back_offs = ngrams.groupBy("context").agg(
                F.sum("count"), log10(F.max("back_off"))
            )
            terms.append(back_offs.withColumn("n", lit(n - 1)))
            ngrams = ngrams.join(probabilities.toDF("suffix", "below"), "suffix")
        probabilities = ngrams.select("gram", expr("own + back_off * below"))
        terms.append(
            ngrams.selectExpr("gram", "count", "log10(1 + own / back_off / below)", "n")
        )

    weight = F.sum(floor(col("term") / _UNIT + 0.5)).alias("weight")
    return (
        reduce(DataFrame.union, terms)
        .toDF("gram", "count", "term", "n")
        .groupBy("gram")
        .agg(F.min("n").alias("n"), F.max("count").alias("count"), weight)
    )


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    n = dict(enumerate(counts_of_counts, 1))
    if not all(n.values()):
        return list(_DEFAULT_DISCOUNTS)
    discounts = [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else list(_DEFAULT_DISCOUNTS)


def _tokenize(texts: pa.Array) -> Ragged:
    tokens = add_boundary_markers(hash_words(Ragged.of_texts(texts)))
    is_repeat = ~is_run_start(tokens.values)
    repeat_indices = np.flatnonzero(is_repeat & np.roll(is_repeat, 1))
    tokens.values[repeat_indices] = mix64(tokens.values[repeat_indices])
    return tokens


def _ngram_keys(tokens: Ragged, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token, or 0 where too few tokens precede it."""
    return (hash_ngrams(tokens, n) >> 16).view(np.int64) * (tokens.places >= n - 1)


def _might_contain(bloom_filter: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    words = bloom_filter[ngrams & (len(bloom_filter) - 1)]
    matches = np.ones(len(ngrams), np.int64)
    for shift in _FILTER_SHIFTS:
        matches &= words >> (ngrams >> shift & 63)
    return matches.astype(bool)
