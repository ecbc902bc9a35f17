"""Boosted tree models and vectorised scoring.

A model is broadcast once and applied to Arrow batches with NumPy. Written as a single CASE
expression, a typical model exceeds the JVM's method size limit and is no faster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.features import to_model_input
from claimsift.functions.numbers import sigmoid
from claimsift.schemas import FEATURES


class ModelUnavailable(LookupError):
    """Raised when no usable stored model is available."""


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays, with one entry per node and the root first.

    A row goes left if its feature is below ``split_value``. Leaves have child indices of -1.
    ``node_value`` is a leaf's log-odds contribution, or the expected value at an internal node.
    """

    split_feature: Sequence[int]
    split_value: Sequence[float]
    left_child: Sequence[int]
    right_child: Sequence[int]
    node_value: Sequence[float]

    @classmethod
    def leaf(cls, log_odds: float) -> "Tree":
        """Create a single-leaf tree that adds a constant ``log_odds`` to every row."""
        return cls([-1], [0.0], [-1], [-1], [log_odds])

    def credits(self, feature_count: int) -> np.ndarray:
        """Return each feature's cumulative contribution along the path from the root to each node."""
        contributions = np.zeros((feature_count, len(self.node_value)))
        queue = [0]
        for node in queue:
            if self.left_child[node] >= 0:
                for child in (self.left_child[node], self.right_child[node]):
                    delta = self.node_value[child] - self.node_value[node]
                    contributions[:, child] = contributions[:, node]
                    contributions[self.split_feature[node], child] += delta
                    queue.append(child)
        return contributions


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds of fraud. Null features count as 0."""

    name: str
    trees: Sequence[Tree]
    features: Sequence[str] = tuple(FEATURES)

    @property
    def base_value(self) -> float:
        """The baseline log-odds before any split: the sum of the root values."""
        return sum(tree.node_value[0] for tree in self.trees)

    def log_odds(self, spark: SparkSession) -> Column:
        values = [np.array([tree.node_value]) for tree in self.trees]
        return self._sum_at_leaves(spark, values, ["log_odds"])["log_odds"]

    def probability(self, spark: SparkSession) -> Column:
        return sigmoid(self.log_odds(spark))

    def credits(self, spark: SparkSession) -> Column:
        """Return a struct of per-feature log-odds contributions relative to ``base_value``."""
        contributions = [tree.credits(len(self.features)) for tree in self.trees]
        return self._sum_at_leaves(spark, contributions, list(self.features))

    def _sum_at_leaves(
        self, spark: SparkSession, values: Sequence[np.ndarray], fields: list[str]
    ) -> Column:
        """Return a struct that sums ``values[tree][field, leaf]`` over the leaves a row reaches."""
        # Use plain tuples and a self-contained UDF so that executors need not import this library.
        broadcast_trees = spark.sparkContext.broadcast(
            [(*tree[:4], node_values) for tree, node_values in zip(self.trees, values)]
        )

        @F.arrow_udf(", ".join(f"{name} double" for name in fields))
        def walk_trees(*columns: pa.Array) -> pa.Array:
            inputs = [column.to_numpy() for column in columns]
            batch_size = len(inputs[0])
            sums = np.zeros((len(fields), batch_size))
            for feature, threshold, left, right, node_values in broadcast_trees.value:
                leaf_indices = np.zeros(batch_size, np.min_scalar_type(len(left)))
                stack = [(0, np.ones(batch_size, bool))]
                while stack:
                    node, node_mask = stack.pop()
                    if left[node] < 0:
                        leaf_indices += node_mask * leaf_indices.dtype.type(node)
                    else:
                        left_mask = node_mask & (
                            inputs[feature[node]] < threshold[node]
                        )
                        stack += [
                            (left[node], left_mask),
                            (right[node], node_mask ^ left_mask),
                        ]
                sums += node_values.take(leaf_indices, axis=1)
            return pa.StructArray.from_arrays(list(sums), names=fields)

        # Mark as nondeterministic, or predicate pushdown on the score would score every row twice.
        return walk_trees.asNondeterministic()(
            *[to_model_input(name) for name in self.features]
        )
