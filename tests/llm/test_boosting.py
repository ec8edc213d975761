"""Test the boosted trees and isotonic calibration on synthetic data."""

import numpy as np
import pytest

from watchledger.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    IsotonicCalibrator,
    fit_forest,
)


def make_noisy_dataset(seed, n_samples):
    rng = np.random.default_rng(seed)
    features = rng.random((n_samples, 3))
    signal = features[:, 0] - features[:, 1] + 0.3 * np.sin(20 * features).sum(axis=1)
    return features, (signal + rng.normal(0, 0.1, n_samples) > 0).astype(int)


def test_accuracy_on_held_out_data():
    forest = fit_forest(*make_noisy_dataset(1, 4000), [FREE] * 3)
    features, labels = make_noisy_dataset(2, 1000)
    assert ((forest.probabilities(features) >= 0.5) == labels).mean() > 0.88


def test_vectorized_scoring_matches_recursive_traversal():
    features, labels = make_noisy_dataset(3, 200)
    forest = fit_forest(features, labels, [RISING, FALLING, FREE])

    def get_leaf_value(row, node):
        if forest.left[node] == node:
            return forest.value[node]
        go_right = row[forest.feature[node]] > forest.threshold[node]
        return get_leaf_value(row, forest.left[node] + go_right)

    expected = [
        forest.bias + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features
    ]
    assert forest.log_odds(features) == pytest.approx(expected)


@pytest.mark.parametrize(("feature", "direction"), [(0, RISING), (1, FALLING)])
def test_monotonic_constraints_hold_on_non_monotonic_data(feature, direction):
    features, labels = make_noisy_dataset(4, 2000)
    grid = np.repeat(features[:50], 100, axis=0)
    grid[:, feature] = np.tile(np.linspace(-1, 2, 100), 50)

    def get_min_signed_delta(constraints):
        scores = fit_forest(features, labels, constraints).log_odds(grid)
        return (direction * np.diff(scores.reshape(50, 100))).min()

    assert get_min_signed_delta([FREE] * 3) < -0.1
    assert get_min_signed_delta([RISING, FALLING, FREE]) > -1e-12


def test_handles_empty_and_single_class_training_data():
    row = np.zeros((1, 2))
    assert fit_forest(np.zeros((0, 2)), np.zeros(0), [FREE] * 2).probabilities(row) == [
        0.5
    ]
    assert fit_forest(np.ones((9, 2)), np.ones(9), [FREE] * 2).probabilities(row) > 0.9


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 12, 80).astype(float)
    labels = (rng.random(80) < scores / 12).astype(int)
    levels = np.unique(scores)

    def mean_label(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    expected = [
        max(
            min(mean_label(low, high) for high in levels[levels >= level])
            for low in levels[levels <= level]
        )
        for level in levels
    ]
    assert IsotonicCalibrator.fit(scores, labels)(levels) == pytest.approx(expected)
