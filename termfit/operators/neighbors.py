"""Document similarity search within a corpus, without comparing all pairs.

Three optimizations keep the cost close to the size of the output:

* Deduplication. Interchangeable documents, such as copies, form a *duplicate group* (``family``).
  Only the one with the lowest key, the *representative* (``head``), takes part in the search.
* Prefix filtering. Representatives are joined only on their rarest terms. With a unit vector's
  terms ordered from rare to common, its *prefix* ends where the norm of the remaining terms drops
  below the threshold. By the Cauchy-Schwarz inequality, two vectors whose prefixes share no term
  cannot reach the threshold.
* Early termination. Near-duplicates all pass the prefix filter, but a nearest-neighbour list needs
  only a few of them. Such a *dense cluster* is therefore searched starting from its most central
  members, and the search stops early.

See Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007), and Anastasiu and
Karypis, "L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds" (2014).
"""

import itertools
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    hypot,
    inline,
    least,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from termfit.errors import InvalidSettingsError
from termfit.functions.numbers import COMPARISON_STEP, round_for_comparison, square
from termfit.functions.vectors import cosine, map_dot
from termfit.operators.terms import term_frequency_by_doc
from termfit.operators.tfidf import apply_idf, corpus_idf, compute_idf
from termfit.plans.checkpoints import (
    Measured,
    checkpoint,
    measure,
    measure_preserving_partitioning,
)
from termfit.plans.joins import balanced_join
from termfit.plans.ordering import DEFAULT_TOP_K, top_k

# Up to this many terms, scanning a vector for each shared term is faster than hashing it.
_MAX_SCANNED_TERMS = 1000

# Bounds are quantized to this many integer steps per unit norm, rounding up. Small integers take
# far less space than doubles in a compressed shuffle.
_STEPS = 250

# The quantized suffix norm levels recorded in a prefix summary.
_MARKS = range(130, _STEPS, 15)

# The search depth in a dense cluster grows by this factor per stage. A member's search stops once
# a stage contributes no more than this fraction of its full top-k list.
_STAGE_GROWTH = 4
_SETTLED_SHARE = 0.05


def similar_pairs(documents: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return all ``(key_a, key_b, cosine)`` with ``key_a < key_b`` and TF-IDF cosine >= threshold."""
    index = _SimilarityIndex(documents, key, threshold)
    edges = index.links(_generate_candidate_pairs(index.leads, index.floor))
    members = index.members
    for side in "ab":
        side_members = members.select(
            col("head").alias(side), col("id").alias(f"id_{side}")
        )
        edges = balanced_join(edges, side_members, side, fans_out=True)
    return edges.where((col("a") != col("b")) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("key_a"),
        greatest("id_a", "id_b").alias("key_b"),
        "cosine",
    )


def nearest_neighbors(
    documents: DataFrame, key: str, threshold: float, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each document's top ``k`` ``(key, neighbor_id, cosine)`` at or above the threshold.

    Ties go to the lower key. A duplicate group shares one neighbour list, with one extra entry
    because each member excludes itself. The cost is therefore linear in the number of duplicates.

    Every cosine is exact. Neighbour lists are exact too, except for full lists within a large
    cluster of near-duplicates, which may miss an entry or two in favour of nearly as similar ones.
    """
    index = _SimilarityIndex(documents, key, threshold)
    members = index.members
    clustered = _find_dense_cluster_members(index, k)
    prefixes = index.leads
    if clustered.n_rows:
        prefixes = measure(
            balanced_join(
                prefixes.rows.drop("typical"), clustered, "id", keep_unmatched=True
            )
        )
    edges = index.links(_generate_candidate_pairs(prefixes, index.floor))
    edges = edges.unionByName(
        edges.where(col("a") != col("b")).toDF("b", "a", "cosine")
    )
    if clustered.n_rows:
        edges = edges.unionByName(
            _search_dense_clusters(index, prefixes.rows.dropna(subset="typical"), k)
        )

    first_members = top_k(members.rows, ["id"], k + 1, by=["head"]).select(
        col("head").alias("b"), col("id").alias("neighbor_id")
    )
    similarity_order = [round_for_comparison("cosine").desc(), "neighbor_id"]
    candidates = balanced_join(edges, first_members, "b")
    group_neighbors = top_k(candidates, similarity_order, k + 1, by=["a"]).select(
        col("a").alias("head"), "neighbor_id", "cosine"
    )
    doc_neighbors = balanced_join(members.rows, group_neighbors, "head").where(
        "id != neighbor_id"
    )
    nearest = top_k(doc_neighbors, similarity_order, k, by=["id"])
    return nearest.select(col("id").alias(key), "neighbor_id", "cosine")


class _SimilarityIndex:
    """A corpus indexed for similarity search. Documents with an empty prefix are excluded.

    Attributes:
        floor: The lowest cosine that still rounds to the threshold.
        vectors: The result of :func:`_build_shared_term_vectors`.
        members: ``(id, head)``, mapping each document to its group's representative.
        leads: The result of :func:`_build_prefix_index` for the representatives.
    """

    def __init__(self, documents: DataFrame, key: str, threshold: float):
        if not COMPARISON_STEP < threshold <= 1:
            raise InvalidSettingsError(
                f"the threshold must be in (0, 1], not {threshold}"
            )
        self.floor = threshold - COMPARISON_STEP
        vectors = _build_shared_term_vectors(documents, key, self.floor)
        self.vectors = measure_preserving_partitioning(
            vectors.sortWithinPartitions("id")
        )
        self._is_close = round_for_comparison("cosine") >= threshold

        # Members of a group differ only in unshared terms, so their cosine equals `shareable`.
        summaries = self.vectors.rows.select("id", "family", "shareable")
        representatives = summaries.groupBy("family").agg(F.min("id").alias("head"))
        members = measure(
            balanced_join(summaries, representatives, "family").drop("family")
        )
        duplicates = replace(members, rows=members.rows.where("id != head"))
        self._within = duplicates.rows.groupBy("head").agg(
            col("head"), F.max("shareable")
        )
        self.members = members.select("id", "head")
        self.leads = _build_prefix_index(
            self.vectors.rows.join(duplicates.for_join, "id", "anti")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, cosine)`` for the pairs of representatives that reach the threshold."""
        return _cosines(pairs, self.vectors).where(self._is_close)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the :meth:`verified` pairs, plus self-edges for matches within a group.

        A representative gets a self-edge if its cosine to its duplicates reaches the threshold.
        """
        self_edges = self._within.toDF("a", "b", "cosine").where(self._is_close)
        return checkpoint(self.verified(pairs).union(self_edges))


def _find_dense_cluster_members(index: _SimilarityIndex, k: int) -> Measured:
    """Return ``(id, typical)`` for representatives with a high mean cosine within their signature.

    A representative's signature is its rarest prefix term that has a long posting list. ``typical``
    measures centrality: the mean cosine to the other representatives with that signature, computed
    from a single sum of their vectors.
    """
    prefixes = index.leads.rows
    frequent_terms = (
        prefixes.groupBy("term").count().where(col("count") > _STAGE_GROWTH * 2 * k)
    )
    frequent_terms = measure(frequent_terms)
    if not frequent_terms.n_rows:
        return frequent_terms
    signatures = (
        balanced_join(prefixes, frequent_terms, "term")
        .groupBy("id")
        .agg(max_by("term", "rest").alias("signature"))
    )
    entries = (
        index.vectors.rows.join(signatures, "id")
        .select("id", "signature", "squares", inline(arrays_zip("terms", "scores")))
        .selectExpr(
            "id", "signature", "terms AS term", "scores / sqrt(squares) AS weight"
        )
    )
    sums = entries.groupBy("signature", "term").agg(
        expr("sum(weight) sum"), expr("count(*) n")
    )
    centrality = expr("try_divide(sum(weight * (sum - weight)), max(n) - 1) AS typical")
    means = (
        balanced_join(entries, sums, ["signature", "term"])
        .groupBy("id")
        .agg(centrality)
    )
    return measure(means.where(col("typical") >= index.floor / 2))


def _search_dense_clusters(
    index: _SimilarityIndex, prefixes: DataFrame, k: int
) -> DataFrame:
    """Return ``(a, b, cosine)`` for the approximate top ``k`` matches of each cluster member ``a``.

    Each stage scans deeper into the posting lists of a member's prefix terms, most central first.
    If the first term two vectors share is t, their cosine is at most the product of their norms
    from t onwards. Only pairs whose bound beats the member's current k-th best are verified, and a
    term is pruned once none of its unscanned postings can do so.
    """
    unscanned = prefixes.select(
        "term", "id", "typical", hypot("weight", "rest").alias("length")
    )
    probes = unscanned.select(
        "term", col("id").alias("a"), col("length").alias("own_length")
    )
    probes = probes.withColumn("bar", lit(index.floor))
    best = None
    n_postings = 2 * k
    for stage in itertools.count():
        postings = measure(
            top_k(unscanned, [desc("typical"), "id"], n_postings, by=["term"])
        )
        joined = balanced_join(probes, postings.select("term", "id", "length"), "term")
        pairs = joined.where("a != id AND own_length * length >= bar").select(
            "a", expr("id AS b")
        )
        matches = index.verified(checkpoint(pairs.distinct())).withColumn(
            "stage", lit(stage)
        )
        matches = matches.unionByName(best.drop("rank")) if stage else matches
        matches = matches.groupBy("a", "b").agg(
            *(F.min(c).alias(c) for c in ("cosine", "stage"))
        )
        best = checkpoint(
            top_k(matches, [round_for_comparison("cosine").desc(), "b"], k, by=["a"])
        )

        unscanned = checkpoint(
            unscanned.join(postings.for_join, ["term", "id"], "anti")
        )
        max_norms = unscanned.groupBy("term").agg(F.max("length").alias("longest"))
        top_k_stats = best.groupBy("a").agg(
            F.max(when(col("rank") == k, col("cosine") - COMPARISON_STEP)).alias("bar"),
            count_if(col("stage") == stage).alias("n_new"),
        )
        active = measure(
            balanced_join(probes.drop("bar"), max_norms, "term")
            .join(top_k_stats.dropna(), "a", "left")
            .fillna({"bar": index.floor, "n_new": k})
            .where(
                (col("n_new") > _SETTLED_SHARE * k)
                & expr("own_length * longest >= bar")
            )
            .select(probes.columns)
        )
        if not active.n_rows:
            return best.select("a", "b", "cosine")
        probes = active.rows
        n_postings = 2 * k * (_STAGE_GROWTH - 1) * _STAGE_GROWTH**stage


def _build_shared_term_vectors(
    documents: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Return one row per document with its shared ``terms`` and their ``scores``, rarest first.

    Terms are stored as 64-bit hashes. ``squares`` is the squared norm of the full vector, and
    ``shareable`` is the fraction of it from terms that other documents contain. ``family`` is a
    128-bit fingerprint that ignores which unshared terms a text has, so documents filled in from
    one template also form a duplicate group. ``dfs`` are the prefix terms' document frequencies.
    """
    is_shared = col("df") > 1
    squared_norm = F.sum(square("score"))
    entry = struct("df", xxhash64("term").alias("term"), "tf")
    fingerprint = (xxhash64(lit(seed), "entries", "unshared") for seed in (1, 2))
    idf = corpus_idf(documents)
    # A checkpoint loses its partitioning on a column that is aliased to its own name.
    id_col = col(key) if key == "id" else col(key).alias("id")

    def compute_tfidf(term_entry: Column) -> Column:
        return term_entry["tf"] * compute_idf(
            idf.totals["n_documents"] or 0, term_entry["df"]
        )

    return (
        apply_idf(term_frequency_by_doc(documents, key), idf, own_corpus=True)
        .where("score > 0")
        .groupBy(id_col)
        .agg(
            sort_array(collect_list(when(is_shared, entry))).alias("entries"),
            squared_norm.alias("squares"),
            (F.sum(when(is_shared, square("score"))) / squared_norm).alias("shareable"),
            F.sum(when(~is_shared, square("tf"))).alias("unshared"),
        )
        .where(col("shareable") >= threshold**2)
        .select(
            "id",
            "squares",
            "shareable",
            struct(*fingerprint).alias("family"),
            col("entries.term").alias("terms"),
            transform("entries", compute_tfidf).alias("scores"),
            col("entries.tf").cast("array<int>").alias("counts"),
            col("entries.df").alias("dfs"),
        )
        .withColumn("dfs", F.slice("dfs", 1, _prefix_length(threshold)))
    )


def _prefix_length(threshold: float) -> Column:
    """Count the leading ``scores`` needed for the suffix norm to drop below the threshold."""

    def accumulate(acc: Column, score: Column) -> Column:
        size = acc["size"] + (acc["excess"] >= 0).cast("int")
        return struct(
            size.alias("size"), (acc["excess"] - square(score)).alias("excess")
        )

    excess = (col("shareable") - threshold**2) * col("squares")
    initial = struct(lit(0).alias("size"), excess.alias("excess"))
    return aggregate("scores", initial, accumulate)["size"]


def _build_prefix_index(vectors: DataFrame) -> Measured:
    """Build an inverted index of prefixes: ``(term, df, id, size, weight, rest, beyond, typical)``.

    Vectors are L2-normalized. ``rest`` is the suffix norm after this term, and ``beyond`` is the
    suffix norm after the whole prefix. ``typical`` starts as null and is only filled in later for
    members of a dense cluster.
    """
    prefix = F.slice(arrays_zip("terms", "scores", "dfs"), 1, F.size("dfs"))
    entries = vectors.select(
        "*", posexplode(prefix).alias("place", "entry")
    ).withColumns(
        {
            "term": col("entry.terms"),
            "df": col("entry.dfs"),
            "size": F.size("terms"),
            "weight": col("entry.scores") / sqrt("squares"),
        }
    )

    def compute_suffix_norm(frame_end: int) -> Column:
        window = Window.partitionBy("id").orderBy("place")
        sum_squares = F.sum(square("weight")).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return sqrt(greatest(col("shareable") - sum_squares, lit(0.0)))

    norm_after_term = compute_suffix_norm(Window.currentRow).alias("rest")
    norm_after_prefix = compute_suffix_norm(Window.unboundedFollowing).alias("beyond")
    centrality = lit(None).cast("double").alias("typical")
    return measure(
        entries.select(
            "term",
            "df",
            "id",
            "size",
            "weight",
            norm_after_term,
            norm_after_prefix,
            centrality,
        )
    )


def _generate_candidate_pairs(prefixes: Measured, threshold: float) -> DataFrame:
    """Return checkpointed ``(a, b)`` pairs that share a prefix term and may reach the threshold.

    The prefixes give a partial dot product. The remainder comes from terms past the end of one
    prefix and after the last term the prefixes share. Pairs of two dense cluster members are
    excluded. The vector with fewer terms is ``a``.

    The remaining pairs are pruned with a tighter bound from their prefix summaries: a term rarer
    than the end of a prefix cannot be in its suffix, so such terms of the other vector add nothing.
    """
    bound_cols = ("weight", "rest", "beyond")
    quantized_cols = (ceil(col(c) * _STEPS).cast("int").alias(c) for c in bound_cols)
    prefixes = prefixes.select("term", "df", "id", "size", "typical", *quantized_cols)

    def alias_side(side: str) -> Measured:
        side_cols = (col(c).alias(f"{c}_{side}") for c in (*bound_cols, "typical"))
        return prefixes.select("term", col("id").alias(side), *side_cols)

    def may_reach_threshold(suffix_bound: Column) -> Column:
        return col("known") + suffix_bound >= threshold * _STEPS**2

    pairs = (
        balanced_join(
            alias_side("a").rows.where("typical_a IS NULL"), alias_side("b"), "term"
        )
        .where("a < b OR typical_b IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            expr("sum(weight_a * weight_b) AS known"),
            expr("min(greatest(beyond_a * rest_b, beyond_b * rest_a)) AS missing"),
        )
    )
    pairs = checkpoint(pairs.where(may_reach_threshold(col("missing"))).drop("missing"))
    summaries = _summarize_prefixes(prefixes.rows)
    for side in "ab":
        side_summaries = summaries.select(
            col("id").alias(side), col("outline").alias(f"of_{side}")
        )
        pairs = balanced_join(pairs, side_summaries, side)
    summary_a = col("of_a")
    summary_b = col("of_b")
    suffix_bound = greatest(
        _suffix_upper_bound(summary_a, summary_b),
        _suffix_upper_bound(summary_b, summary_a),
    )
    ordered_ids = (
        f"if(of_a.size <= of_b.size, {own}, {other}) AS {own}"
        for own, other in ("ab", "ba")
    )
    return checkpoint(
        pairs.where(may_reach_threshold(suffix_bound)).selectExpr(*ordered_ids)
    )


def _summarize_prefixes(prefixes: DataFrame) -> Measured:
    """Summarize each prefix as ``(id, outline)``.

    ``outline`` records where the prefix ends and the document frequency at which the suffix norm
    drops to each level in ``_MARKS``.
    """
    cutoffs = (F.min(when(col("rest") <= level, col("df"))) for level in _MARKS)
    summary = struct(
        F.max("size").alias("size"),
        F.max("df").alias("end"),
        F.max("beyond").alias("beyond"),
        array(*cutoffs).alias("falls"),
    )
    return measure(prefixes.groupBy("id").agg(summary.alias("outline")))


def _suffix_upper_bound(summary: Column, other: Column) -> Column:
    """Return an upper bound on the dot product over terms past the prefix in ``summary``."""
    norm_bounds = (
        when(other["falls"][i] < summary["end"], level)
        for i, level in enumerate(_MARKS)
    )
    norm_after_prefix = when(other["end"] < summary["end"], other["beyond"])
    return summary["beyond"] * least(lit(_STEPS), norm_after_prefix, *norm_bounds)


def _cosines(pairs: DataFrame, vectors: Measured) -> DataFrame:
    """Join both vectors onto each pair and compute ``(a, b, cosine)`` over all shared terms.

    The scores of ``a`` are not shuffled, since the IDF of a shared term can be derived from ``b``.
    """
    for side, fields in (("a", ["counts"]), ("b", ["counts", "scores"])):
        vector = struct("terms", *fields, "squares").alias(f"of_{side}")
        pairs = balanced_join(
            pairs, vectors.select(col("id").alias(side), vector), side
        )

    def get_term_value(side: str, field: str) -> Column:
        return expr(
            f"element_at(of_{side}.{field}, int(array_position(of_{side}.terms, term)))"
        )

    is_short = (
        greatest(F.size("of_a.terms"), F.size("of_b.terms")) <= _MAX_SCANNED_TERMS
    )
    shared_terms = when(is_short, array_intersect("of_a.terms", "of_b.terms"))
    weights = zip_with(
        "of_b.scores", "of_b.counts", lambda score, tf: square(score) / tf
    )
    maps = map_from_arrays("of_a.terms", "of_a.counts"), map_from_arrays(
        "of_b.terms", weights
    )
    product = (
        get_term_value("a", "counts")
        * square(get_term_value("b", "scores"))
        / get_term_value("b", "counts")
    )
    partial_dot = coalesce("hashed_dot", product)
    return (
        pairs.withColumn("hashed_dot", when(~is_short, map_dot(*maps)))
        .withColumn("term", explode_outer(shared_terms))
        .groupBy("a", "b")
        .agg(F.sum(cosine(partial_dot, "of_a.squares", "of_b.squares")).alias("cosine"))
    )
