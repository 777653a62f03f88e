"""A quality filter that rejects documents with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log10,
    octet_length,
    percentile_approx,
    xxhash64,
)

from termfit.llm.identity import assign_document_keys
from termfit.llm.kneser_ney import train_kneser_ney
from termfit.llm.stages import checkpoint_and_measure
from termfit.plans.joins import balanced_join

# Training texts are sampled in hash order, one whole bucket at a time.
_N_SAMPLING_BUCKETS = 1024

# A language with fewer held-out trusted texts falls back to the quantiles across all languages.
_MIN_HELD_OUT = 30

# Short texts have noisy scores, so each text is smoothed with a prior of this many typical tokens.
_PRIOR_TOKENS = 20


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    output: str = "quality",
    order: int = 3,
    quantile: float = 0.95,
    tolerance: float = 2.0,
    max_training_bytes: int = 10 * 2**20,
) -> DataFrame:
    """Score each full text with a Kneser-Ney model and apply a per-language perplexity threshold.

    The model is trained on a sample of at most half the trusted texts. The held-out trusted texts
    calibrate the thresholds, so clean text is kept however much of the corpus is low quality.

    Null text is treated as empty, and a null language as a separate language. Without held-out
    trusted text there is no threshold, and everything is kept. Rows with the same id, text and
    language are one document and all get its result.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``lang``. May be empty.
        trusted_ids: The ``doc_id`` of known-good documents. Nulls and duplicates are ignored.
        output: The name of the output column.
        order: The model's maximum n-gram length.
        quantile: The quantile of a language's trusted perplexities that its threshold is based on.
        tolerance: The multiplier applied to that quantile to get the threshold.
        max_training_bytes: The maximum total text size of the training sample.

    Returns:
        ``docs`` with a struct of ``n_tokens``, ``perplexity``, ``threshold`` (more lenient for
        short texts) and ``kept``, which is true if the perplexity is at most the threshold.
    """
    corpus = assign_document_keys(docs, "lang")
    trusted = trusted_ids.select("doc_id", lit(True).alias("is_trusted")).distinct()
    metadata = corpus.documents.select(
        "key",
        "doc_id",
        coalesce("lang", lit("")).alias("lang"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("digest"),
    )
    metadata = checkpoint_and_measure(metadata.join(trusted, "doc_id", "left")).rows

    sample = checkpoint_and_measure(
        _sample_training_texts(metadata.where("is_trusted"), max_training_bytes)
    )
    training_docs = corpus.documents.join(sample.for_join, "key", "left_semi")
    scores = train_kneser_ney(training_docs, order).log_probabilities(corpus.documents)
    scores = scores.selectExpr(
        "key", "n_tokens", "-log_probability / n_tokens AS surprise"
    )
    scored = checkpoint_and_measure(metadata.join(scores, "key")).rows

    held_out = scored.where("is_trusted").join(sample.for_join, "digest", "left_anti")
    held_out = held_out.select("lang", "digest", "surprise").distinct()
    quantiles = percentile_approx("surprise", [0.5, quantile]).alias("quantiles")
    global_quantiles = lit(held_out.agg(quantiles).first()[0]).cast("array<double>")
    language_quantiles = held_out.groupBy("lang").agg(
        quantiles, count("*").alias("n_held_out")
    )
    language_quantiles = language_quantiles.where(col("n_held_out") >= _MIN_HELD_OUT)

    median, upper_quantile = (
        coalesce("quantiles", global_quantiles)[i] for i in (0, 1)
    )
    margin = (upper_quantile - median + log10(lit(tolerance))) * (
        1 + _PRIOR_TOKENS / col("n_tokens")
    )
    results = balanced_join(
        scored, language_quantiles, "lang", keep_unmatched=True
    ).select(
        "key",
        "n_tokens",
        F.pow(10, "surprise").alias("perplexity"),
        F.pow(10, median + margin).alias("threshold"),
        coalesce(col("surprise") <= median + margin, lit(True)).alias("kept"),
    )
    return corpus.attach(results, output)


def _sample_training_texts(trusted: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct texts by hash, up to ``max_bytes`` in total, returning ``(digest, key)``."""
    texts = trusted.groupBy("digest", "n_bytes").agg(F.min("key").alias("key"))
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 1
    fraction = min(0.5, 2 * max_bytes / total_bytes)
    bucket = floor((col("digest") / 2.0**64 + 0.5) / fraction * _N_SAMPLING_BUCKETS)
    sampled = texts.withColumn("lot", bucket).where(col("lot") < _N_SAMPLING_BUCKETS)
    for bucket_id, n_bytes in sorted(sampled.groupBy("lot").sum("n_bytes").collect()):
        max_bytes -= n_bytes
        if max_bytes < 0:
            return sampled.where(col("lot") < bucket_id).select("digest", "key")
    return sampled.select("digest", "key")
