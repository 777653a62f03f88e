"""Text quality rules based on Jensen-Shannon distance from per-language reference distributions.

Each text has two histograms: one over character classes, and one over its language's most frequent
words plus a bin for all other words. The reference distributions are estimated from the corpus
itself. To exclude outliers, they average only the half of a language's distinct texts that is
closest to the language's overall mean.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    log2,
    make_valid_utf8,
    percentile_approx,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from termfit.llm.identity import assign_document_keys
from termfit.llm.ragged import chunk_slices, chunk_batches
from termfit.llm.stages import checkpoint_and_measure
from termfit.llm.text_statistics import (
    CHARACTER_CLASSES,
    STATISTICS_SCHEMA,
    compute_text_statistics,
)
from termfit.plans.joins import balanced_join
from termfit.plans.ordering import top_k

_CHUNK_BYTES = 2**19
_COUNTED_BYTES = 2**24


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the text quality checks.

    Attributes:
        min_words: Minimum word count. Shorter texts fail the base checks.
        max_repeat_percent: Maximum percentage of words in repeated 8-word windows. Texts above it
            fail the base checks.
        n_common_words: Number of most frequent words per language that get their own bin.
        max_class_distance: Maximum distance for the character class histogram.
        max_word_distance: Maximum distance for the common word histogram.
        min_words_compared: Minimum word count for the word distance check. Shorter texts have too
            few common words for a reliable comparison.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    n_common_words: int = 32
    max_class_distance: float = 0.18
    max_word_distance: float = 0.45
    min_words_compared: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), output: str = "rules"
) -> DataFrame:
    """Check each document's full text against the length, repetition and distance thresholds.

    Words are split on ASCII whitespace. Each distance threshold is widened to allow for the
    sampling noise expected at the text's length.

    A null text has no words, and a null language is treated as a separate language. Distances are
    null for texts with no words and for languages in which every text fails the base checks. Rows
    with the same id, text and language are treated as one document and get the same result.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``lang`` columns. May be empty.
        rules: Thresholds to apply.
        output: Name of the output column.

    Returns:
        ``docs`` with a struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``,
        ``base_failed`` (short or repetitive), ``kept``, ``class_distance`` and ``word_distance``.
    """
    corpus = assign_document_keys(docs, "lang")
    texts_df = corpus.documents.select(
        "key",
        coalesce("lang", lit("")).alias("lang"),
        make_valid_utf8("text").alias("text"),
    )
    stats_df = checkpoint_and_measure(_compute_statistics(texts_df, rules)).rows
    distances_df = _with_distances(
        stats_df, _compute_reference_distributions(stats_df, rules)
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, counts_col: str
    ) -> Column:
        noise = try_divide(
            F.size(counts_col) - 1, 8 * math.log(2) * _array_sum(counts_col)
        )
        return coalesce(col(distance_col) ** 2 > threshold**2 + noise, lit(False))

    is_outlier = exceeds_threshold(
        "class_distance", rules.max_class_distance, "class_counts"
    ) | (
        exceeds_threshold("word_distance", rules.max_word_distance, "word_counts")
        & (col("n_words") >= rules.min_words_compared)
    )
    results_df = distances_df.select(
        *("key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        "class_distance",
        "word_distance",
    )
    return corpus.attach(results_df, output)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def divergence(a: Column, b: Column) -> Column:
        return (
            sum(when(x == 0, 0.0).otherwise(x * log2(2 * x / (a + b))) for x in (a, b))
            / 2
        )

    return sqrt(F.abs(_array_sum(zip_with(p, q, divergence))))


def find_common_words(texts_df: DataFrame, n_words: int) -> DataFrame:
    """Return the most frequent words as ``(lang, common_words)``, breaking ties in binary order."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _COUNTED_BYTES):
            words = pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
            langs = chunk["lang"].take(pc.list_parent_indices(words))
            pairs = pa.table({"lang": langs, "word": words.flatten()})
            groups = pairs.group_by(["lang", "word"], use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    schema = "lang string, word string, count_all long"
    partial_counts_df = texts_df.select("lang", "text").mapInArrow(count_words, schema)
    counts_df = (
        partial_counts_df.where("word <> ''")
        .groupBy("lang", "word")
        .agg(F.sum("count_all").alias("n"))
    )
    top_df = top_k(counts_df, [desc("n"), "word"], n_words, by=["lang"])
    return top_df.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("common_words")
    )


def _compute_statistics(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    @arrow_udf(f"struct<{STATISTICS_SCHEMA}>")
    def statistics_udf(texts: pa.Array, common_words: pa.Array) -> pa.Array:
        slices = chunk_slices(texts, _CHUNK_BYTES)
        batches = [
            compute_text_statistics(texts[s], common_words[s], rules.n_common_words + 1)
            for s in slices
        ]
        return pa.concat_batches(batches).to_struct_array()

    vocabulary = checkpoint_and_measure(
        find_common_words(texts_df, rules.n_common_words)
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        balanced_join(texts_df, vocabulary, "lang", keep_unmatched=True)
        .withColumn("counted", statistics_udf("text", "common_words"))
        .select("key", "lang", xxhash64("text").alias("digest"), "counted.*")
        .withColumn("base_failed", is_short | is_repetitive)
    )


def _compute_reference_distributions(
    stats_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the reference distributions as ``(lang, class_reference, word_reference)``."""

    def average_by_language(df: DataFrame) -> DataFrame:
        sizes = {"class": len(CHARACTER_CLASSES), "word": rules.n_common_words + 1}
        normalized_df = df.select(
            "lang", *(_normalize_counts(f"{kind}_counts").alias(kind) for kind in sizes)
        )
        averages = (
            array(*(avg(col(kind)[i]) for i in range(size))).alias(f"{kind}_reference")
            for kind, size in sizes.items()
        )
        return normalized_df.groupBy("lang").agg(*averages)

    valid_df = stats_df.where("NOT base_failed")
    distinct_df = checkpoint_and_measure(
        valid_df.select("lang", "digest", "class_counts", "word_counts").distinct()
    ).rows
    distance = F.round(expr("class_distance + word_distance"), 9).alias("distance")
    scored_df = _with_distances(distinct_df, average_by_language(distinct_df))
    scored_df = checkpoint_and_measure(
        scored_df.select(*distinct_df.columns, distance)
    ).rows
    medians_df = scored_df.groupBy("lang").agg(
        percentile_approx("distance", 0.5).alias("median")
    )
    return average_by_language(
        balanced_join(scored_df, medians_df, "lang").where("distance <= median")
    )


def _with_distances(df: DataFrame, references_df: DataFrame) -> DataFrame:
    def compute_distance(kind: str) -> Column:
        return jensen_shannon_distance(
            _normalize_counts(f"{kind}_counts"), col(f"{kind}_reference")
        )

    joined_df = balanced_join(df, references_df, "lang", keep_unmatched=True)
    return joined_df.withColumns(
        {f"{kind}_distance": compute_distance(kind) for kind in ("class", "word")}
    )


def _normalize_counts(counts_col: str) -> Column:
    return zip_with(
        counts_col, array_repeat(_array_sum(counts_col), F.size(counts_col)), try_divide
    )


def _array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)
