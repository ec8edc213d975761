"""Gradient-boosted trees with monotonic constraints, and isotonic calibration.

Both models are fitted on a bounded sample and stored as a few flat arrays, so tasks can run
vectorized inference on a whole batch of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

RISING, FREE, FALLING = 1, 0, -1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for second-order boosting with logistic loss (Chen and Guestrin, KDD 2016)."""

    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    n_bins: int = 128


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees stored in shared node arrays.

    A row moves from a node to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` exceeds
    the ``threshold``. A leaf points to itself and has an infinite threshold, so all rows can
    traverse all trees together in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit a boosted tree ensemble to 0/1 labels under monotonic constraints.

    Predictions are non-decreasing in ``RISING`` features and non-increasing in ``FALLING`` ones.
    With no training rows, every probability is 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(directions), boosting)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, roots = np.full(len(labels), bias), []
    for _ in range(boosting.n_trees):
        predicted = _sigmoid(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.add_tree(labels - predicted, predicted * (1 - predicted))
    return TreeEnsemble(
        *map(np.array, zip(*builder.nodes)), np.array(roots), boosting.depth, bias
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` thresholds near the quantiles, midway between observed values."""
    unique_values, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > n_bins:
        quantiles = np.arange(1, n_bins) * len(values) / n_bins
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(np.cumsum(counts), quantiles)
        )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


class _TreeBuilder:
    """Grows trees on binned features and collects their (feature, threshold, left, value) nodes."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, boosting: BoostingParams
    ):
        self.nodes: list[tuple] = []
        self._directions = directions
        self._boosting = boosting
        self._cuts = [
            _compute_bin_thresholds(column, boosting.n_bins) for column in features.T
        ]
        self._bins = [np.searchsorted(*pair) for pair in zip(self._cuts, features.T)]

    def add_tree(self, residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each training row.

        A split on a constrained feature bounds the leaf values of both subtrees at the midpoint
        of the two child weights, which keeps the whole tree monotonic.
        """
        leaf_values = np.zeros(len(residual))
        stack = [(len(self.nodes), np.arange(len(residual)), 0, -np.inf, np.inf)]
        self.nodes.append(())
        while stack:
            node, rows, depth, low, high = stack.pop()
            grad_stats = residual[rows], hessian[rows]
            split = depth < self._boosting.depth and self._best_split(
                rows, grad_stats, low, high
            )
            if not split:
                weight = self._step(
                    grad_stats[0].sum(), grad_stats[1].sum(), low, high
                )[0]
                leaf_values[rows] = leaf_value = self._boosting.learning_rate * weight
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, split_bin, midpoint = split
            child_bounds = {
                RISING: ((low, midpoint), (midpoint, high)),
                FREE: ((low, high), (low, high)),
                FALLING: ((midpoint, high), (low, midpoint)),
            }[self._directions[feature]]
            left_mask = self._bins[feature][rows] <= split_bin
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                len(self.nodes),
                0.0,
            )
            for child_rows, bounds in zip(
                (rows[left_mask], rows[~left_mask]), child_bounds
            ):
                stack.append((len(self.nodes), child_rows, depth + 1, *bounds))
                self.nodes.append(())
        return leaf_values

    def _step(self, residual_sum, hessian_sum, low: float, high: float) -> tuple:
        """Return the optimal leaf weight within ``[low, high]`` and its loss reduction."""
        hessian_sum = hessian_sum + self._boosting.l2
        weight = np.clip(residual_sum / hessian_sum, low, high)
        return weight, weight * residual_sum - weight**2 * hessian_sum / 2

    def _best_split(
        self, rows: np.ndarray, grad_stats: tuple, low: float, high: float
    ) -> tuple[int, int, float] | None:
        histograms = [
            [
                np.bincount(bins, weights, self._boosting.n_bins)
                for weights in (*grad_stats, None)
            ]
            for bins in (column[rows] for column in self._bins)
        ]
        left = np.cumsum(histograms, axis=2).transpose(1, 0, 2)
        right = left[:, :, -1:] - left
        left_weight, left_gain = self._step(*left[:2], low, high)
        right_weight, right_gain = self._step(*right[:2], low, high)
        is_valid = np.minimum(left[2], right[2]) >= self._boosting.min_leaf_rows
        is_valid &= (right_weight - left_weight) * self._directions[:, None] >= 0
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_bin] < 1e-9:
            return None
        return (
            feature,
            split_bin,
            (left_weight[feature, split_bin] + right_weight[feature, split_bin]) / 2,
        )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear map from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA).

        Tied scores share a pool. With no training rows, every score maps to 0.
        """
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[tuple] = []
        for max_score, n_positive, n_rows in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_score = max_score
            while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
                min_score, _, prev_n_positive, prev_n_rows = pools.pop()
                n_positive = n_positive + prev_n_positive
                n_rows = n_rows + prev_n_rows
            pools.append((min_score, max_score, n_positive, n_rows))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
