"""Read saved MLlib tree models and compute exact Shapley values (Lundberg et al., 2020) on the executors.

A feature outside the coalition follows both branches of a split in proportion to their training weight. Each leaf
then defines a separate cooperative game over the features on its path: the leaf value times one factor per feature,
either whether the row satisfies its split conditions (present) or the fraction of training weight that does (absent).
The Shapley value of this product is the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly.

The result depends only on which conditions a row satisfies, so each pattern is computed once and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ringsieve.models.common import apply_to_vectors

_ROW_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Test:
    """A split condition (``feature <= threshold`` or its negation) and the fraction of training weight satisfying it."""

    feature: int
    threshold: float
    at_most: bool
    share: float


@dataclass(frozen=True)
class Leaf:
    """A leaf and the split conditions on its path from the root."""

    tree: int
    prediction: float
    tests: tuple[Test, ...]


def read_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Return one row per node of a saved decision tree classifier or boosted model. Leaves have ``feature`` -1."""
    model_df = spark.read.parquet(f"{model_path}/data")
    if "nodeData" in model_df.columns:
        nodes = model_df.select("treeID", "nodeData.*").withColumn(
            "weight", F.col("impurityStats")[0]
        )
    else:
        nodes = model_df.withColumns(
            {"treeID": F.lit(0), "weight": F.col("rawCount").cast("double")}
        )
    return nodes.select(
        F.col("treeID").alias("tree"),
        "id",
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        "prediction",
        "gain",
        "weight",
    )


def read_leaves(spark: SparkSession, model_path: str) -> list[Leaf]:
    """Collect all leaves of a saved model, ordered by tree and then left to right. Tree depth bounds the result size."""
    nodes = {
        (node.tree, node.id): node for node in read_nodes(spark, model_path).collect()
    }

    def iter_leaves(node: Row, path: tuple[Test, ...]) -> Iterator[Leaf]:
        if node.feature < 0:
            yield Leaf(node.tree, node.prediction, path)
            return
        for child, is_left in (
            (nodes[node.tree, node.left], True),
            (nodes[node.tree, node.right], False),
        ):
            yield from iter_leaves(
                child,
                (
                    *path,
                    Test(
                        node.feature,
                        node.threshold,
                        is_left,
                        child.weight / node.weight,
                    ),
                ),
            )

    return [
        leaf
        for (_, node_id), root in sorted(nodes.items())
        if node_id == 0
        for leaf in iter_leaves(root, ())
    ]


class TreeExplainer:
    """Computes Shapley values for the ensemble ``sum(tree_weights[t] * tree t)`` over ``num_features`` features."""

    def __init__(
        self, leaves: Sequence[Leaf], tree_weights: Sequence[float], num_features: int
    ) -> None:
        # One slot per distinct feature on a path. Padding slots match every row, so they do not affect the result.
        shape = (
            max(
                1,
                *(
                    len({condition.feature for condition in leaf.tests})
                    for leaf in leaves
                ),
            ),
            len(leaves),
        )
        self._feature = np.zeros(shape, dtype=np.intp)
        self._above = np.full(shape, -np.inf)
        self._at_most = np.full(shape, np.inf)
        self._share = np.ones(shape)
        self._value = np.array(
            [leaf.prediction * tree_weights[leaf.tree] for leaf in leaves]
        )
        self._dimensions = num_features
        self._used_slots = np.zeros(len(leaves), dtype=np.intp)
        self._points, self._weights = np.polynomial.legendre.leggauss(
            (shape[0] + 1) // 2
        )
        for leaf_index, leaf in enumerate(leaves):
            slot_by_feature: dict[int, int] = {}
            for condition in leaf.tests:
                cell = (
                    slot_by_feature.setdefault(condition.feature, len(slot_by_feature)),
                    leaf_index,
                )
                self._feature[cell] = condition.feature
                self._share[cell] *= condition.share
                (self._at_most if condition.at_most else self._above)[
                    cell
                ] = condition.threshold
            self._used_slots[leaf_index] = len(slot_by_feature)

    @property
    def base_value(self) -> float:
        """The model's expected output when no feature is known."""
        return float(self._share.prod(axis=0) @ self._value)

    def contributions(self, vector_col: str) -> Column:
        """Return each row's array of per-feature Shapley values. Their sum plus the base value is the model output."""
        return apply_to_vectors(
            self._explain, vector_col, "array<double>", _ROW_BATCH_SIZE
        )

    def _explain(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        shap_values = np.zeros((self._dimensions, len(matrix)))
        for leaf in np.flatnonzero(self._used_slots):
            num_slots = self._used_slots[leaf]
            features = self._feature[:num_slots, leaf]
            satisfied = np.empty((num_slots, len(matrix)), dtype=bool)
            for slot, feature in enumerate(features):
                np.greater(
                    columns[feature], self._above[slot, leaf], out=satisfied[slot]
                )
                if self._at_most[slot, leaf] < np.inf:
                    satisfied[slot] &= columns[feature] <= self._at_most[slot, leaf]
            for feature, contributions in zip(features, self._look_up(leaf, satisfied)):
                shap_values[feature] += contributions
        return shap_values.T

    def _look_up(self, leaf: int, satisfied: np.ndarray) -> Iterable[np.ndarray]:
        """Return the same values as :meth:`_solve`, using a lookup table when there are fewer patterns than rows."""
        num_slots, num_rows = satisfied.shape
        if 1 << num_slots >= num_rows:
            return self._solve(leaf, satisfied)
        bits = (1 << np.arange(num_slots, dtype=np.uint16))[:, None]
        bitmasks = (satisfied * bits).sum(axis=0, dtype=np.uint16).astype(np.intp)
        return (
            values.take(bitmasks, mode="clip")
            for values in self._solve(leaf, np.arange(1 << num_slots) & bits > 0)
        )

    def _solve(self, leaf: int, satisfied: np.ndarray) -> np.ndarray:
        """Compute the leaf's contribution to each slot's feature, for each column of the ``satisfied`` mask."""
        fractions = self._share[: len(satisfied), leaf, None]
        delta = satisfied - fractions
        integral = np.zeros(satisfied.shape)
        for point, weight in zip(self._points, self._weights):
            factors = fractions + delta * (point + 1) / 2
            integral += weight / 2 * factors.prod(axis=0) / factors
        return self._value[leaf] * delta * integral
