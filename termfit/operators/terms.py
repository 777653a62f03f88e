"""Document tokenization and term counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
)

from termfit.functions import text
from termfit.plans.checkpoints import measure


def normalize_terms(documents: DataFrame) -> DataFrame:
    """Return each distinct raw ``token`` with its normalized ``term`` and its count ``n``."""
    tokens = documents.select(explode(text.tokens("text")).alias("token"))
    term = text.normalize_term("token").alias("term")
    return tokens.groupBy("token").agg(term, count("*").alias("n"))


def tokenize(documents: DataFrame, key: str) -> DataFrame:
    """Return one ``(key, pos, term)`` row per term occurrence, with zero-based positions."""
    return documents.select(key, posexplode(text.terms("text")).alias("pos", "term"))


def distinct_terms(documents: DataFrame, key: str) -> DataFrame:
    """Return one ``(key, term)`` row per distinct term in each document, without a shuffle."""
    return documents.select(
        key, explode(array_distinct(text.terms("text"))).alias("term")
    )


def term_frequency(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the raw count ``tf`` of each term, across all documents or per group."""
    occurrences = documents.select(*by, explode(text.terms("text")).alias("term"))
    return occurrences.groupBy(*by, "term").agg(count("*").alias("tf"))


def term_frequency_by_doc(documents: DataFrame, key: str) -> DataFrame:
    """Return raw term counts per document as ``(key, term, tf)``, without a shuffle."""
    return documents.select(key, inline(text.term_counts("text")))


def materialize_term_frequency(documents: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return :func:`term_frequency_by_doc` checkpointed for reuse, and the document count.

    The counts are stored as one row per document, which is much faster to read than the text.
    """
    counts = documents.select(key, text.term_counts("text").alias("_counts"))
    measured = measure(counts.select(key, "_counts.term", "_counts.tf"))
    return measured.rows.select(key, inline(arrays_zip("term", "tf"))), measured.n_rows


def document_frequency(documents: DataFrame) -> DataFrame:
    """Return ``df``, the number of documents that contain each term."""
    postings = documents.select(
        explode(array_distinct(text.terms("text"))).alias("term")
    )
    return postings.groupBy("term").agg(count("*").alias("df"))


def corpus_size(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count documents, documents without terms, term occurrences and distinct terms in one scan."""
    position = col("pos")
    per_term = (
        documents.select(*by, posexplode_outer(text.terms("text")).alias("pos", "term"))
        .groupBy(*by, "term")
        .agg(
            count_if(position.isNull() | (position == 0)).alias("n_files"),
            count_if(position.isNull()).alias("n_wordless"),
            count(position).alias("n_occurrences"),
        )
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_files", "n_wordless", "n_occurrences")
    )
    return per_term.groupBy(*by).agg(*totals, count("term").alias("n_terms"))
