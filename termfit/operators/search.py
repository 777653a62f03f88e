"""Document search ranked by TF-IDF cosine similarity."""

from pyspark.sql import DataFrame

from termfit.functions.numbers import round_for_comparison
from termfit.operators.matching import Targets
from termfit.operators.terms import term_frequency_by_doc
from termfit.operators.tfidf import apply_idf, corpus_idf, document_tfidf
from termfit.plans.ordering import DEFAULT_TOP_K, top_k


def search(
    documents: DataFrame,
    key: str,
    queries: DataFrame,
    query_key: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most similar documents per query as ``(query_key, rank, key, cosine)``.

    Out-of-vocabulary query terms are ignored and do not contribute to the query's norm. Only
    documents with a positive cosine similarity are ranked; ties are broken by ascending key.
    """
    idf = corpus_idf(documents)
    targets = Targets(document_tfidf(queries, query_key, idf), query_key)
    scores = apply_idf(term_frequency_by_doc(documents, key), idf, own_corpus=True)
    matches = targets.cosines(scores, key).where("cosine > 0")
    ranked = top_k(
        matches, [round_for_comparison("cosine").desc(), key], k, by=[query_key]
    )
    return ranked.select(query_key, "rank", key, "cosine")
