"""Dot products and cosine similarity for sparse vectors.

Vectors stay in long format, one row per term, so a vector may be as large as the vocabulary.
*Pairs* are two-column DataFrames of vector keys. Pairs are deduplicated and those with a null key
are dropped; reversed pairs and self-pairs are treated like any other pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, lit, when

from termfit.functions.numbers import square
from termfit.functions.vectors import cosine
from termfit.operators.tfidf import top_terms
from termfit.plans.checkpoints import Measured, checkpoint, measure
from termfit.plans.joins import balanced_join
from termfit.plans.limits import join_cell_rows
from termfit.plans.ordering import DEFAULT_TOP_K


def squared_norm(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sum of squared scores. Rows with duplicate terms are squared separately."""
    total = coalesce(F.sum(square("score")), lit(0.0))
    return scores.groupBy(*by).agg(total.alias("squared_norm"))


def sparse_dot(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``dot`` product of two ``(term, score)`` tables as one row; 0 if disjoint."""
    return _compare_score_tables(left, right).select("dot")


def cosine_similarity(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``cosine`` similarity of two ``(term, score)`` tables, overall or per group.

    Scans each table once. Norms include all terms, shared or not; a zero norm yields null.
    """
    return _compare_score_tables(left, right, by).select(
        *by, _cosine(col("dot")).alias("cosine")
    )


def compare_pairs(
    scores: DataFrame, key: str, pairs: DataFrame, repeated_terms: bool = False
) -> DataFrame:
    """Return each pair with its ``n_shared`` term count, ``dot`` product and ``cosine``.

    The cosine is null if either vector is missing or has a zero norm.

    Args:
        scores: The vectors. They are scanned three times, so they should be materialized.
        key: The column of ``scores`` that the pairs refer to.
        pairs: The pairs of vector keys to compare.
        repeated_terms: Whether a vector may contain duplicate terms. Each duplicate is multiplied
            by every matching row of the other vector, and is squared separately in the norm.
    """
    distinct_pairs, products = _join_shared_terms(
        _aggregate_vector_entries(scores, key, repeated_terms), pairs
    )
    pair_cols = pairs.columns
    squared_norms = distinct_pairs.select(*pair_cols, "squares_a", "squares_b")
    return (
        products.select(*pair_cols, "product")
        .unionByName(squared_norms, allowMissingColumns=True)
        .groupBy(*pair_cols)
        .agg(
            count("product").alias("n_shared"),
            coalesce(F.sum("product"), lit(0.0)).alias("dot"),
            F.max("squares_a").alias("squares_a"),
            F.max("squares_b").alias("squares_b"),
        )
        .select(*pair_cols, "n_shared", "dot", _cosine(col("dot")).alias("cosine"))
    )


def explain_pairs(
    scores: DataFrame, key: str, pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each pair's top ``k`` terms by ``score``, their contribution to the cosine."""
    _, products = _join_shared_terms(
        _aggregate_vector_entries(scores, key, repeated_terms=False), pairs
    )
    contributions = products.withColumn("score", _cosine(col("product"))).where(
        col("score") > 0
    )
    return top_terms(contributions, pairs.columns, k)


def _compare_score_tables(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Group both tables by term instead of joining them, so repeated terms are summed early."""
    score = col("score").cast("double")
    zero = lit(0.0)
    combined = left.select(*by, "term", score.alias("a"), zero.alias("b")).unionByName(
        right.select(*by, "term", zero.alias("a"), score.alias("b"))
    )
    per_term = combined.groupBy(*by, "term").agg(
        (F.sum("a") * F.sum("b")).alias("dot"),
        F.sum(square("a")).alias("squares_a"),
        F.sum(square("b")).alias("squares_b"),
    )
    sum_cols = ("dot", "squares_a", "squares_b")
    return per_term.groupBy(*by).agg(
        *(coalesce(F.sum(c), zero).alias(c) for c in sum_cols)
    )


def _aggregate_vector_entries(
    scores: DataFrame, key: str, repeated_terms: bool
) -> DataFrame:
    """Return ``(vector, term, score, squares)`` with one row per vector and term."""
    entries = scores.select(
        col(key).alias("vector"),
        "term",
        col("score").cast("double"),
        square("score").alias("squares"),
    )
    if not repeated_terms:
        return entries
    sums = (F.sum(name).alias(name) for name in ("score", "squares"))
    return checkpoint(entries.groupBy("vector", "term").agg(*sums))


def _join_shared_terms(
    entries: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pairs with their squared norms, and their per-term products.

    Each pair looks up the terms of its *shorter* vector in the longer one. This avoids replicating
    a large vector that appears in many pairs; the cost is the total size of the shorter vectors.
    """
    distinct_pairs = _prepare_pairs(entries, pairs)
    shorter_entries = balanced_join(
        entries.drop("squares"), distinct_pairs, "vector", fans_out=True
    )
    longer_entries = entries.select("vector", "term", "score").toDF(
        "longer", "term", "other_score"
    )
    if distinct_pairs.fits_broadcast:
        longer_entries = longer_entries.join(
            distinct_pairs.select("longer").for_join, "longer", "left_semi"
        )
    # Each pair looks up a term once, so hot keys only arise with a very large number of pairs.
    if distinct_pairs.n_rows > join_cell_rows(entries.sparkSession):
        products = balanced_join(shorter_entries, longer_entries, ["longer", "term"])
    else:
        products = shorter_entries.join(
            longer_entries.hint("merge"), ["longer", "term"]
        )
    return distinct_pairs.rows, products.withColumn(
        "product", expr("score * other_score")
    )


def _prepare_pairs(entries: DataFrame, pairs: DataFrame) -> Measured:
    """Deduplicate pairs and add squared norms, the shorter ``vector`` and the ``longer`` one."""
    key_a, key_b = (col(name) for name in pairs.columns)
    vector_stats = entries.groupBy("vector").agg(
        count("*").alias("size"), F.sum("squares").alias("squares")
    )
    exploded_pairs = pairs.dropna().withColumn("vector", explode(array(key_a, key_b)))
    side_aggregates = (
        F.max(when(col("vector") == key, col(name))).alias(f"{name}_{side}")
        for name in ("size", "squares")
        for side, key in (("a", key_a), ("b", key_b))
    )
    # The comparison is null if a vector is missing, so such pairs get null join keys.
    a_is_shorter = expr("size_a <= size_b")
    return measure(
        balanced_join(exploded_pairs, vector_stats, "vector", keep_unmatched=True)
        .groupBy(key_a, key_b)
        .agg(*side_aggregates)
        .withColumn("vector", when(a_is_shorter, key_a).when(~a_is_shorter, key_b))
        .withColumn("longer", when(a_is_shorter, key_b).when(~a_is_shorter, key_a))
        .drop("size_a", "size_b")
    )


def _cosine(dot: Column) -> Column:
    return cosine(dot, "squares_a", "squares_b")
