"""Inverse document frequency, TF-IDF and rankings by score.

IDF is ``ln(N / df)`` without smoothing. N counts all documents, including those without terms, and
a term that appears in every document scores 0. TF-IDF is the raw count times IDF.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    log,
)

from termfit.functions import text
from termfit.functions.numbers import round_for_comparison
from termfit.operators.terms import (
    materialize_term_frequency,
    term_frequency,
    term_frequency_by_doc,
)
from termfit.plans.checkpoints import Measured, checkpoint, measure
from termfit.plans.joins import balanced_join, look_up, look_up_with_hot_key_broadcast
from termfit.plans.limits import broadcast_bytes
from termfit.plans.ordering import DEFAULT_TOP_K, top_k

# Real terms are never empty. Adding this sentinel to every document gives N in the same pass as df.
ALL_DOCUMENTS_SENTINEL = ""

# Up to this fraction of the broadcast limit, broadcasting a full IDF table is faster than
# filtering it first.
_SMALL_IDF_FRACTION = 1 / 16


def compute_idf(n_documents: Column | int, doc_freq: Column) -> Column:
    """Return the IDF of a term that appears in ``doc_freq`` out of ``n_documents`` documents."""
    return log(n_documents / doc_freq)


def corpus_idf(documents: DataFrame, n_documents: int | None = None) -> Measured:
    """Compute ``(term, df, idf)`` in a single scan, checkpointed and measured for use in joins.

    If ``n_documents`` is given, the input may omit documents that have no terms.
    """
    counts = measure(
        _count_documents_per_term(documents, by=()), n_documents=F.max("df")
    )
    terms = replace(
        counts, rows=counts.rows.where(col("term") != ALL_DOCUMENTS_SENTINEL)
    )
    return _with_idf(terms, n_documents or counts.totals["n_documents"] or 0)


def inverse_document_frequency(
    documents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(*by, term, df, idf)``, treating each group of documents as a separate corpus."""
    if not by:
        return corpus_idf(documents).rows
    counts = checkpoint(_count_documents_per_term(documents, by))
    is_sentinel = col("term") == ALL_DOCUMENTS_SENTINEL
    group_sizes = counts.where(is_sentinel).select(*by, col("df").alias("n_documents"))
    idf = compute_idf(col("n_documents"), col("df")).alias("idf")
    return balanced_join(counts.where(~is_sentinel), group_sizes, by).select(
        *by, "term", "df", idf
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Join term counts to any ``(term, idf)`` table and add ``score = tf * idf``.

    This is an inner join: unmatched terms are dropped, and duplicates on either side multiply rows.
    """
    return _with_score(balanced_join(tf, idf, "term"))


def apply_idf(tf: DataFrame, idf: Measured, own_corpus: bool = False) -> DataFrame:
    """Compute :func:`tfidf` with a :func:`corpus_idf`, using ``df`` to choose terms to broadcast.

    Set ``own_corpus`` if the counts come from the IDF's corpus, so ``df`` reflects all hot keys.
    """
    return _with_score(look_up(tf, idf, "term", popularity="df", counted=own_corpus))


def document_tfidf(
    documents: DataFrame, key: str, idf: Measured | None = None
) -> DataFrame:
    """Compute ``(key, term, tf, df, idf, score)``, using the documents' own IDF by default.

    Each text is tokenized once. If a large IDF table is provided, only the terms that are most
    frequent in the documents are broadcast.
    """
    if idf and idf.n_bytes <= _SMALL_IDF_FRACTION * broadcast_bytes(
        documents.sparkSession
    ):
        return apply_idf(term_frequency_by_doc(documents, key), idf)
    counts, n_documents = materialize_term_frequency(documents, key)
    if idf:
        return _with_score(look_up_with_hot_key_broadcast(counts, idf, "term"))
    frequencies = measure(counts.groupBy("term").agg(count("*").alias("df")))
    return apply_idf(counts, _with_idf(frequencies, n_documents), own_corpus=True)


def pooled_tfidf(
    documents: DataFrame, group: str, idf: Measured | None = None
) -> DataFrame:
    """Compute TF-IDF with each group treated as one text; IDF defaults to that of all documents."""
    counts = term_frequency(documents, [group])
    return apply_idf(counts, idf or corpus_idf(documents), own_corpus=idf is None)


def top_terms(
    scores: DataFrame,
    by: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
    score: str = "score",
    exact_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` terms, overall or per group, as ``(*by, rank, term, score)``.

    Ties are broken by term in code point order. Computed scores are compared to six decimal
    places; set ``exact_ties`` for counts and for scores that were read from files.
    """
    sort_key = col(score) if exact_ties else round_for_comparison(score)
    ranked = top_k(scores.select(*by, "term", score), [sort_key.desc(), "term"], k, by)
    return ranked.select(*by, "rank", "term", score)


def top_documents_per_term(
    documents: DataFrame, key: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` highest-scoring documents per term as ``(term, rank, key, score)``.

    IDF is constant per term, so documents are ranked first and only the top ``k`` are joined to it.
    """
    top_docs = top_k(
        term_frequency_by_doc(documents, key), [desc("tf"), key], k, by=["term"]
    )
    joined = top_docs.join(corpus_idf(documents).rows, "term")
    return joined.select("term", "rank", key, (col("tf") * col("idf")).alias("score"))


def merge_scores(scores: DataFrame, key: str) -> DataFrame:
    """Sum the vectors, returning each term's total ``score`` and vector count ``n_files``."""
    return scores.groupBy("term").agg(
        F.sum("score").alias("score"), count_distinct(key).alias("n_files")
    )


def _with_idf(frequencies: Measured, n_documents: int) -> Measured:
    rows = frequencies.rows.withColumn("idf", compute_idf(n_documents, col("df")))
    return replace(
        frequencies, rows=rows, n_bytes=frequencies.n_bytes + 8 * frequencies.n_rows
    )


def _with_score(joined: DataFrame) -> DataFrame:
    return joined.withColumn("score", expr("tf * idf"))


def _count_documents_per_term(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    doc_terms = array_append(array_distinct(text.terms("text")), ALL_DOCUMENTS_SENTINEL)
    postings = documents.select(*by, explode(doc_terms).alias("term"))
    return postings.groupBy(*by, "term").agg(count("*").alias("df"))
