"""Connected components using minimum-neighbor hooking and pointer jumping.

Implements the connect, shortcut and alter algorithm of Liu and Tarjan (2019). The edge count never
grows, and each node's edges are distributed across tasks, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    when,
)

from termfit.llm.stages import checkpoint_and_measure
from termfit.plans.joins import balanced_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum id.

    ``edges`` has two integer columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    state = checkpoint_and_measure(edges.toDF("a", "b"), changed=count("*") > 0)
    while state.totals["changed"]:
        canonical_edges = _canonicalize_edges(state.rows)
        parents = checkpoint_and_measure(
            canonical_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        grandparents = parents.select(
            expr("node AS root"), expr("parent AS grandparent")
        )
        edges_with_parent = balanced_join(canonical_edges, parents, "node")
        is_parent_edge = col("root") == col("parent")
        updated_edges = balanced_join(
            edges_with_parent, grandparents, "root", keep_unmatched=True
        ).select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
            coalesce("grandparent", "root").alias("b"),
            (~is_parent_edge | isnotnull("grandparent")).alias("changed"),
        )
        state = checkpoint_and_measure(updated_edges, changed=bool_or("changed"))
    return _canonicalize_edges(state.rows)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    return edges.where("a <> b").select(*endpoints).distinct()
