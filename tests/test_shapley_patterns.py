"""Tests that Shapley values are computed once per pattern of satisfied split conditions rather than once per row."""

import numpy as np
import pytest

from ringsieve.models import shapley


def test_leaf_is_solved_once_per_pattern_and_contributions_are_batch_independent(
    monkeypatch,
):
    left_split = shapley.Test(0, 0.0, True, 0.4)
    right_split = shapley.Test(0, 0.0, False, 0.6)
    paths = [
        (left_split,),
        (right_split, shapley.Test(2, 0.5, True, 0.7)),
        (right_split, shapley.Test(2, 0.5, False, 0.3)),
    ]
    leaves = [
        shapley.Leaf(0, value, splits) for value, splits in zip((1.0, -2.0, 5.0), paths)
    ]
    explainer = shapley.TreeExplainer(
        [*leaves, shapley.Leaf(1, 3.0, ())], [1.0, 1.0], 3
    )
    matrix = np.random.default_rng(1).normal(size=(1000, 3))
    pattern_counts = []
    original_solve = explainer._solve
    monkeypatch.setattr(
        explainer,
        "_solve",
        lambda leaf, patterns: pattern_counts.append(patterns.shape[1])
        or original_solve(leaf, patterns),
    )

    contributions = explainer._explain(matrix)
    assert pattern_counts == [2, 4, 4]
    predictions = 3 + np.where(
        matrix[:, 0] <= 0, 1.0, np.where(matrix[:, 2] <= 0.5, -2.0, 5.0)
    )
    assert contributions.sum(axis=1) + explainer.base_value == pytest.approx(
        predictions
    )
    assert not contributions[:, 1].any()
    assert (
        np.vstack([explainer._explain(row[None]) for row in matrix[:50]])
        == contributions[:50]
    ).all()
