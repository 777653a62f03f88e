"""Exact near-duplicate grouping using a parity-sketch join on word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. Sketch blocks are counted across the corpus. Each document keeps only as many of its rarest
   blocks as the pigeonhole principle requires, so common passages produce few false candidates.
3. Documents that share a block are assigned to the same *neighborhood* of candidates. Every
   matching pair has a neighborhood in common.
4. Each document is compared within its largest neighborhood, which connects most clusters at
   linear cost. Neighborhoods that still contain several groups are then searched exhaustively.

Neighborhoods are split into cells of bounded size, and pairs are generated only inside a task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from termfit.llm.components import connected_components
from termfit.llm.exchange import find_duplicate_entries
from termfit.llm.hashing import mix64
from termfit.llm.identity import assign_document_keys
from termfit.llm.parity_sketch import SIGNATURE_DTYPE, JaccardSimilarity
from termfit.llm.ragged import Ragged, chunk_batches
from termfit.llm.stages import checkpoint_and_measure
from termfit.plans.joins import balanced_join

DEFAULT_CELL_BYTES = 2**21

_CHUNK_BYTES = 2**20

# Per-document overhead added to the text size, to cap the number of tiny documents in a cell.
_DOCUMENT_BYTES = 512

# About this many members of a neighborhood are replicated to all of its cells to connect them.
_N_PIVOTS = 8

# Target members per cell when extra cells need little replication, to balance load across tasks.
_SMALL_CELL_LIMIT = 48


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    output: str = "group",
    cell_bytes: int = DEFAULT_CELL_BYTES,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. No matching pair is missed, and every
    match is verified on the full sets, whose shingles are compared as 64-bit hashes.

    Null, empty or whitespace-only text matches nothing. Different texts with the same id are
    different documents. Rows with the same id and text are one document and all get its result.

    Args:
        docs: Rows with ``doc_id`` and ``text``. May be empty.
        similarity: The shingle length and the similarity threshold.
        output: The name of the output column.
        cell_bytes: The approximate text size of one cell. It does not affect the result.

    Returns:
        ``docs`` with a struct of ``n_shingles``, ``component_id`` (the group's lowest ``doc_id``,
        null if it has none), ``component_size`` (its number of documents) and ``is_first``, which
        is true for one document per group: the one with that id, with ties broken by hash.
    """
    corpus = assign_document_keys(docs)
    return corpus.attach(
        _assign_groups(corpus.documents, similarity, cell_bytes), output
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row for the first document of each group found by :func:`group_near_duplicates`."""
    corpus = assign_document_keys(docs)
    groups = _assign_groups(corpus.documents, similarity, DEFAULT_CELL_BYTES)
    return corpus.without(groups.where("NOT is_first").select("key"))


def join_similar_texts(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    cell_bytes: int = DEFAULT_CELL_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    A cluster of near duplicates produces quadratically many pairs, so prefer
    :func:`group_near_duplicates` if only the groups are needed. Null, empty and duplicate rows are
    handled the same way in both.

    Returns:
        Pairs ``(set_a, set_b, jaccard)`` with ``set_a < set_b``, and one row ``(doc_id, set_id)``
        per document. If ids are unique, a set's id is the lowest ``doc_id`` with that set.
    """

    def find_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, sets in (
            tile for batch in batches for tile in _unpack_tiles(batch, similarity)
        ):
            for row, matches, jaccard in similarity.links(sets, nodes):
                endpoints = (
                    ufunc(nodes[row], nodes[matches])
                    for ufunc in (np.minimum, np.maximum)
                )
                yield pa.record_batch(
                    [*endpoints, jaccard], ["set_a", "set_b", "jaccard"]
                )

    nodes, members, texts = _generate_candidates(
        assign_document_keys(docs).documents, similarity
    )
    tiles = _collect_tile_members(
        _build_remaining_tiles(members.withColumn("root", col("node")), cell_bytes),
        texts,
    )
    pairs = tiles.mapInArrow(
        find_similar_pairs, "set_a long, set_b long, jaccard double"
    ).distinct()
    return pairs, nodes.select("doc_id", col("node").alias("set_id"))


def _generate_candidates(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, ...]:
    """Return each document's ``node``, the neighborhood memberships, and the members' texts."""
    profiles = checkpoint_and_measure(
        _compute_shingle_profiles(documents, similarity), n_shingles=F.sum("n_shingles")
    )
    set_keys = ["n_shingles", "hash_sum", "hash_xor"]
    sets = profiles.rows.where("n_shingles > 0").groupBy(*set_keys)
    sets = sets.agg(F.min("key").alias("node"), count("*").alias("n_copies"))
    nodes = balanced_join(
        profiles.rows, sets.where("n_copies > 1"), set_keys, keep_unmatched=True
    )

    memberships = _assign_neighborhoods(
        documents, similarity, profiles.totals["n_shingles"] or 0
    )
    members = checkpoint_and_measure(memberships.join(sets, "node", "left_semi")).rows
    shared_neighborhoods = members.groupBy("neighborhood").count().where("count > 1")
    members = checkpoint_and_measure(
        balanced_join(members, shared_neighborhoods, "neighborhood")
    ).rows
    texts = documents.select(col("key").alias("node"), col("text").cast("binary"))
    texts = checkpoint_and_measure(texts.join(members, "node", "left_semi")).rows
    weights = texts.select("node", (length("text") + _DOCUMENT_BYTES).alias("weight"))
    members = checkpoint_and_measure(members.join(weights, "node")).rows
    return nodes.withColumn("node", coalesce("node", "key")), members, texts


def _assign_groups(
    documents: DataFrame, similarity: JaccardSimilarity, cell_bytes: int
) -> DataFrame:
    nodes, members, texts = _generate_candidates(documents, similarity)
    initial_tiles = _collect_tile_members(
        _build_initial_tiles(members, cell_bytes), texts
    )
    roots = connected_components(_find_spanning_edges(initial_tiles, similarity))
    remaining_tiles = _collect_tile_members(
        _build_remaining_tiles(_with_roots(members, roots), cell_bytes), texts
    )
    roots = connected_components(
        roots.union(_find_spanning_edges(remaining_tiles, similarity))
    )

    assignments = checkpoint_and_measure(
        _with_roots(nodes, roots).select("key", "doc_id", "n_shingles", "root")
    ).rows
    sort_key = struct(isnull("doc_id"), "doc_id", "key")
    groups = assignments.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    return balanced_join(
        assignments, groups.where("size > 1"), "root", keep_unmatched=True
    ).select(
        "key",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (col("key") == coalesce("first.key", "key")).alias("is_first"),
    )


def _compute_shingle_profiles(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each document's shingle count and a 128-bit digest of its shingle set."""

    def profile_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            sets = similarity.shingle_sets(chunk["text"])
            hashes = sets.values.view(np.int64)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "hash_sum": sets.total(hashes),
                    "hash_xor": sets.total(hashes, np.bitwise_xor),
                }
            )

    schema = "key long, doc_id long, n_shingles long, hash_sum long, hash_xor long"
    return documents.mapInArrow(profile_partition, schema)


def _assign_neighborhoods(
    documents: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Return ``(node, neighborhood)`` memberships.

    A block's neighborhood id is derived from one of the documents that contain the block.
    """

    def extract_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            sets = similarity.shingle_sets(chunk["text"])
            yield similarity.signatures(chunk["key"].to_numpy(), sets)

    def hash_document_keys(signatures: np.ndarray) -> np.ndarray:
        return mix64(signatures["key"]).view(np.int64)

    shared_blocks = find_duplicate_entries(
        documents.select("key", "text"),
        extract_signatures,
        SIGNATURE_DTYPE,
        hash_document_keys,
        n_shingles,
    )
    # All documents prune blocks in the same order. Coarse tiers keep a cluster's blocks together.
    frequency_window = Window.partitionBy("key", "band").orderBy(
        desc("tier"), desc("owner")
    )
    return (
        shared_blocks.groupBy(
            "key", "band", "spare", floor(log2("count")).alias("tier"), "owner"
        )
        .count()
        .withColumn("n_blocks", F.sum("count").over(frequency_window))
        .where("n_blocks > spare")
        .select(col("key").alias("node"), col("owner").alias("neighborhood"))
        .distinct()
    )


def _build_initial_tiles(members: DataFrame, cell_bytes: int) -> DataFrame:
    """Assign each node to one cell of its largest neighborhood, and the pivots to every cell."""
    largest_neighborhood = max_by("neighborhood", struct("count", "neighborhood"))
    primary_members = members.groupBy("node", "weight").agg(
        largest_neighborhood.alias("neighborhood")
    )
    n_cells = ceil(
        greatest(F.sum("weight") / cell_bytes, count("*") / _SMALL_CELL_LIMIT)
    )
    cell_counts = checkpoint_and_measure(
        primary_members.groupBy("neighborhood").agg(n_cells.alias("n_cells"))
    )
    pivots = members.where(_hash_bucket("count") < _N_PIVOTS)
    all_cells = explode(sequence(lit(0), col("n_cells") - 1))
    assignment_dfs = (
        balanced_join(df, cell_counts, "neighborhood").select(
            "node", "neighborhood", cell
        )
        for df, cell in (
            (primary_members, _hash_bucket("n_cells")),
            (pivots, all_cells),
        )
    )
    tile_id = xxhash64("neighborhood", "cell").alias("tile")
    assignments = DataFrame.union(*assignment_dfs).toDF("node", "neighborhood", "cell")
    return assignments.select("node", col("node").alias("root"), tile_id).distinct()


def _build_remaining_tiles(members: DataFrame, cell_bytes: int) -> DataFrame:
    """Pair cells into tiles that cover every pair of neighborhood members with different roots.

    The largest group gets dedicated cells, which do not need to be compared with each other.
    """
    groups = members.groupBy("neighborhood", "root")
    groups = groups.agg(F.sum("weight").alias("weight"), count("*").alias("size"))
    main_cell_size = greatest(F.sum("size") - F.max("size"), lit(_SMALL_CELL_LIMIT))
    layouts = groups.groupBy("neighborhood").agg(
        max_by("root", struct("weight", "root")).alias("main_root"),
        ceil(
            greatest(F.max("weight") / cell_bytes, F.max("size") / main_cell_size)
        ).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / cell_bytes).alias("n_rest"),
    )
    in_main_group = col("root") == col("main_root")
    n_rest = col("n_rest")
    cell = when(in_main_group, n_rest + _hash_bucket("n_main")).otherwise(
        _hash_bucket("n_rest")
    )
    n_partners = when(in_main_group, n_rest).otherwise(n_rest + col("n_main"))
    tile_id = xxhash64(
        "neighborhood", least("cell", "partner"), greatest("cell", "partner")
    )
    return (
        balanced_join(members, layouts.where(n_rest > 0), "neighborhood")
        .withColumn("cell", cell)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .where("partner <> cell")
        .select("node", "root", tile_id.alias("tile"))
    )


def _collect_tile_members(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per tile, with each member's ``root`` and ``text`` collected in ``seats``."""
    n_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    members = assignments.join(texts, "node").repartition(n_partitions, "tile")
    return members.groupBy("tile").agg(
        collect_list(struct("root", "text")).alias("seats")
    )


def _unpack_tiles(
    tiles: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for tile in tiles["seats"]:
        roots, texts = tile.values.flatten()
        yield roots.to_numpy(), similarity.shingle_sets(texts)


def _find_spanning_edges(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the edges of a spanning forest over the matching roots within each tile."""

    def compare_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for roots, sets in _unpack_tiles(batch, similarity):
                merged = similarity.merge_linked(sets, roots)
                edges.append(np.stack([roots, merged])[:, roots != merged])
            yield pa.record_batch(
                [*np.unique(np.hstack(edges), axis=1)], ["node", "root"]
            )

    return tiles.mapInArrow(compare_members, "node long, root long")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("node", "neighborhood"), n_buckets_col)
