"""A random forest trained with MLlib and evaluated as a column expression.

As an expression it can score the elements of an array, so rows need not be exploded and regrouped.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, lit, sequence, transform, when

from termfit.llm.expressions import constant, let

_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, left: int, right: int, vote: double>"
)

# MLlib's debug string lists each tree in pre-order, with one matching line per split or leaf.
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) <= (\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """Decision trees stored in a flat node list. A leaf is its own left and right child."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def vote_shares(self, feature_vectors: Column) -> Column:
        """Return the fraction of trees that predict the positive class for each feature vector."""

        def predict(nodes: Column, features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = get(features, node.feature) <= node.threshold
                return get(nodes, when(goes_left, node.left).otherwise(node.right))

            def add_vote(votes: Column, root: Column) -> Column:
                steps = sequence(lit(1), lit(self.depth))
                return votes + aggregate(steps, get(nodes, root), descend).vote

            return aggregate(lit(self.roots), lit(0.0), add_vote) / len(self.roots)

        return let(
            constant(self.nodes, f"array<{_NODE_SCHEMA}>"),
            lambda nodes: transform(
                feature_vectors, lambda features: predict(nodes, features)
            ),
        )


def train_forest(examples: DataFrame, n_trees: int, max_depth: int) -> Forest:
    """Train a forest on rows of ``features`` (an array of doubles) and a boolean ``label``."""
    train_df = examples.select(array_to_vector("features"), col("label").cast("double"))
    train_df = train_df.toDF("features", "label")
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0).fit(
        train_df
    )
    node_matches = _DEBUG_NODE_PATTERN.finditer(model.toDebugString)
    nodes = []
    roots = [_parse_tree(node_matches, nodes) for _ in range(n_trees)]
    return Forest(nodes, roots, max_depth)


def _parse_tree(node_matches: Iterator[re.Match], nodes: list[dict]) -> int:
    """Append the next tree to ``nodes`` and return the index of its root."""
    match, index = next(node_matches), len(nodes)
    feature, threshold, vote = match.groups(default="0")
    nodes.append(
        {"feature": int(feature), "threshold": float(threshold), "vote": float(vote)}
    )
    for side in ("left", "right"):
        nodes[index][side] = (
            index if match["vote"] else _parse_tree(node_matches, nodes)
        )
    return index
