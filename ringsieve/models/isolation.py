"""Isolation forest (Liu, Ting and Zhou, 2008), which detects anomalies as rows isolated by few random splits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.models.common import (
    ModelError,
    apply_to_vectors,
    as_list_array,
    as_matrix,
)
from ringsieve.models.shapley import Leaf, Test, TreeExplainer

_TREE_SCHEMA = "tree int, feature array<int>, threshold array<double>, leaf_depth array<double>, node_rows array<int>"


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one matrix row per tree, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``.

    Model size depends only on the hyperparameters: about 1 MB for 200 trees with a sample size of 256.
    ``leaf_depth`` is normalised by the expected depth for the sample size. ``node_rows`` is the number of
    sampled rows that reached each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_depth: np.ndarray
    node_rows: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        vector_col: str,
        trees: int = 200,
        sample_size: int = 256,
        seed: int = 42,
    ) -> IsolationForest:
        """Fit the trees in parallel, each on an independent uniform sample of all rows."""
        row_count = df.count()
        if row_count == 0:
            raise ModelError("an isolation forest needs at least one row")
        num_samples = min(sample_size, row_count)
        # Each tree samples the rows with the lowest hashes. Prefilter with a generous cutoff to avoid shuffling the rest.
        cutoff = (num_samples + 10 * math.sqrt(num_samples) + 20) / row_count
        uniform_hash = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed).cast("long"), "tree", "key"), 11
            )
            / 2.0**53
        )
        candidates = (
            df.select(F.col(key_col).alias("key"), F.col(vector_col).alias("vector"))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
            .select("tree", "vector", uniform_hash.alias("lot"))
            .filter(F.col("lot") < cutoff)
        )

        def fit_tree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][:1]
            sample = as_matrix(group["vector"])[
                np.argsort(group["lot"].to_numpy())[:num_samples]
            ]
            arrays = _grow_tree(
                sample, np.random.default_rng([seed, tree_id[0].as_py()])
            )
            return pa.table(
                [tree_id, *(as_list_array(array[None]) for array in arrays)],
                ["tree", *cls.__annotations__],
            )

        partitioned_df = candidates.repartition(
            min(trees, df.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        return cls.from_frame(
            partitioned_df.groupBy("tree").applyInArrow(fit_tree, _TREE_SCHEMA)
        )

    @classmethod
    def from_frame(cls, trees: DataFrame) -> IsolationForest:
        """Load a forest from a DataFrame with one row per tree."""
        table = trees.toArrow().sort_by("tree")
        return cls(*(as_matrix(table[name]) for name in cls.__annotations__))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to a DataFrame with one row per tree."""
        columns = {name: as_list_array(matrix) for name, matrix in vars(self).items()}
        return spark.createDataFrame(
            pa.table({"tree": np.arange(len(self.feature), dtype=np.int32), **columns})
        )

    def score(self, vector_col: str) -> Column:
        """Return the anomaly score, between 0 and 1; higher is more anomalous."""
        return apply_to_vectors(self._score, vector_col, "double", rows=1024)

    def explainer(self, num_features: int) -> TreeExplainer:
        """Build an explainer for log2 of the score, which equals the negative mean leaf depth."""
        num_trees, num_internal_nodes = self.feature.shape

        def iter_leaves(
            tree: int, node: int, conditions: tuple[Test, ...]
        ) -> Iterator[Leaf]:
            if node >= num_internal_nodes:
                yield Leaf(
                    tree, self.leaf_depth[tree, node - num_internal_nodes], conditions
                )
            elif np.isinf(self.threshold[tree, node]):
                yield from iter_leaves(tree, 2 * node + 1, conditions)
            else:
                for child, is_left in ((2 * node + 1, True), (2 * node + 2, False)):
                    fraction = self.node_rows[tree, child] / self.node_rows[tree, node]
                    condition = Test(
                        self.feature[tree, node],
                        self.threshold[tree, node],
                        is_left,
                        fraction,
                    )
                    yield from iter_leaves(tree, child, (*conditions, condition))

        leaves = [
            leaf for tree in range(num_trees) for leaf in iter_leaves(tree, 0, ())
        ]
        return TreeExplainer(leaves, [-1 / num_trees] * num_trees, num_features)

    def _score(self, matrix: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(matrix), num_trees), dtype=np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                matrix, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return 2.0 ** -self.leaf_depth[tree_ids, node_ids - num_internal_nodes].mean(
            axis=1
        )


def _expected_depth(n: int) -> float:
    """Return the average path length needed to isolate one of ``n`` rows by random splits."""
    return (
        n - 1.0 if n <= 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Build one isolation tree. Unsplit nodes keep infinite thresholds, which route all rows to their leftmost leaf."""
    height = max(1, (len(sample) - 1).bit_length())
    num_internal_nodes = 2**height - 1
    feature = np.zeros(num_internal_nodes, dtype=np.int32)
    threshold = np.full(num_internal_nodes, np.inf)
    leaf_depth = np.ones(num_internal_nodes + 1)
    node_rows = np.zeros(2 * num_internal_nodes + 1, dtype=np.int32)
    stack = [(0, 0, sample)] if len(sample) > 1 else []
    while stack:
        node, depth, points = stack.pop()
        node_rows[node] = len(points)
        split_candidates = (
            np.flatnonzero((points != points[0]).any(axis=0))
            if depth < height and len(points) > 1
            else ()
        )
        if len(split_candidates) == 0:
            leftmost = (node + 1) * 2 ** (height - depth) - 1
            leaf_depth[leftmost - num_internal_nodes] = (
                depth + _expected_depth(len(points))
            ) / _expected_depth(len(sample))
            continue
        feature[node] = split_candidates[rng.integers(len(split_candidates))]
        values = points[:, feature[node]]
        low, high = values.min(), values.max()
        threshold[node] = min(rng.uniform(low, high), np.nextafter(high, low))
        right_mask = values > threshold[node]
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return feature, threshold, leaf_depth, node_rows
