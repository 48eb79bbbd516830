"""Tests that check the models against their mathematical definitions and against injected outliers."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from ringsieve.models.isolation import IsolationForest
from ringsieve.models.shapley import TreeExplainer, read_leaves, read_nodes
from tests.support import make_df


def make_points_df(spark, matrix, partitions=3):
    rows = [
        (f"p{index:05d}", vector)
        for index, vector in enumerate(np.asarray(matrix, dtype=float).tolist())
    ]
    return make_df(spark, rows, "id string, vector array<double>", partitions)


def collect_column(df, column):
    return np.array([value for _, value in sorted(df.select("id", column).collect())])


@pytest.fixture(scope="module")
def cloud():
    """Return 10 extreme outliers, 400 inliers and 60 duplicates of one inlier, in order. The last feature is constant."""
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(400, 5))
    matrix = np.vstack(
        [
            rng.normal(size=(10, 5)) * 3 + rng.choice([-9, 9], (10, 5)),
            inliers,
            [inliers[0]] * 60,
        ]
    )
    return np.hstack([matrix, np.ones((len(matrix), 1))])


def test_isolation_forest_ranks_outliers_first_regardless_of_partitioning(spark, cloud):
    df = make_points_df(spark, cloud)
    forest = IsolationForest.fit(df, "id", "vector")
    scores = collect_column(df, forest.score("vector"))

    assert set(np.argsort(-scores)[:10]) == set(range(10))
    assert (
        0 < scores.min()
        and np.median(scores) < 0.5 < scores[:10].min()
        and scores.max() < 1
    )
    assert len(set(scores[-60:])) == 1
    refitted = IsolationForest.fit(
        make_points_df(spark, cloud, partitions=7), "id", "vector"
    )
    reloaded = IsolationForest.from_frame(refitted.to_frame(spark))
    assert (collect_column(df, reloaded.score("vector")) == scores).all()


def exact_normalized_dual_weights(matrix, nu):
    """Solve the exact RBF one-class SVM dual with SMO and return each row's weight as a fraction of its upper bound."""
    kernel = np.exp(
        -((matrix[:, None] - matrix) ** 2).sum(axis=2)
        / (matrix.shape[1] * matrix.var())
    )
    alphas = np.full(len(matrix), nu)
    while True:
        gradient = kernel @ alphas
        i = np.where(alphas < 1, gradient, np.inf).argmin()
        j = np.where(alphas > 0, gradient, -np.inf).argmax()
        if (gap := gradient[j] - gradient[i]) < 1e-6:
            return alphas
        step = min(1 - alphas[i], alphas[j], gap / (2 - 2 * kernel[i, j]))
        alphas[[i, j]] += step, -step


def test_isolation_forest_attributes_score_to_the_anomalous_feature(spark, cloud):
    df = make_points_df(spark, np.vstack([[0, 0, 40, 0, 0, 1], cloud[10:]]))
    forest = IsolationForest.fit(df, "id", "vector", trees=40)
    explainer = forest.explainer(6)
    contributions = collect_column(df, explainer.contributions("vector"))

    assert contributions.sum(axis=1) + explainer.base_value == pytest.approx(
        np.log2(collect_column(df, forest.score("vector")))
    )
    assert contributions[0].argmax() == 2 and (contributions[:, 5] == 0).all()


def test_shapley_values_match_brute_force_over_all_coalitions(spark, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(300, 5)) * [1, 1, 1, 1, 0]
    df = make_points_df(spark, matrix).selectExpr(
        "*", "int(vector[0] * vector[1] + vector[2] > 0.2) AS label"
    )
    df = df.select("*", array_to_vector("vector").alias("features")).selectExpr(
        "*", "1 + label AS weight"
    )
    model = GBTClassifier(maxIter=4, maxDepth=5, weightCol="weight", seed=1).fit(df)
    model_path = str(tmp_path / "model")
    model.save(model_path)
    nodes = {
        (node.tree, node.id): node for node in read_nodes(spark, model_path).collect()
    }

    def tree_expectation(node, point, coalition):
        if node.feature < 0:
            return node.prediction
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        if node.feature in coalition:
            return tree_expectation(
                left if point[node.feature] <= node.threshold else right,
                point,
                coalition,
            )
        return (
            sum(
                child.weight * tree_expectation(child, point, coalition)
                for child in (left, right)
            )
            / node.weight
        )

    def coalition_value(point, coalition):
        return sum(
            weight * tree_expectation(nodes[tree, 0], point, coalition)
            for tree, weight in enumerate(model.treeWeights)
        )

    def brute_force_shapley(point, feature):
        coalitions = (
            set(subset)
            for size in range(5)
            for subset in combinations(set(range(5)) - {feature}, size)
        )
        return sum(
            (coalition_value(point, c | {feature}) - coalition_value(point, c))
            / (5 * math.comb(4, len(c)))
            for c in coalitions
        )

    explainer = TreeExplainer(read_leaves(spark, model_path), model.treeWeights, 5)
    contributions = collect_column(df, explainer.contributions("vector"))
    margins = [raw[1] for raw in collect_column(model.transform(df), "rawPrediction")]

    assert contributions[:8] == pytest.approx(
        np.array(
            [
                [brute_force_shapley(point, feature) for feature in range(5)]
                for point in matrix[:8]
            ]
        )
    )
    assert contributions.sum(axis=1) + explainer.base_value == pytest.approx(margins)
    assert (contributions[:, 4] == 0).all()
