"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters; ``ridge`` is the L2 penalty that shrinks low-weight leaves."""

    rounds: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 3
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row; node i has children 2i+1 and 2i+2.

    A sample goes right if its ``feature`` value exceeds the ``threshold``. Unsplit nodes have an
    infinite threshold, so every traversal takes the same number of steps.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        num_trees, num_internal = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaf_value[tree_ids, node_ids - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit trees to 0/1 ``labels`` by Newton boosting on logistic loss.

    With no training samples, the model predicts a probability of 0.5.
    """
    rounds = settings.rounds if len(samples) else 0
    num_internal = 2**settings.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        feature=np.zeros((rounds, num_internal), np.intp),
        threshold=np.full((rounds, num_internal), np.inf),
        leaf_value=np.zeros((rounds, num_internal + 1)),
    )
    edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margin = np.full(len(samples), forest.bias)
    sample_ids = np.arange(len(samples))
    for tree in range(rounds):
        probability = _sigmoid(margin)
        gradient, hessian = labels - probability, probability * (1 - probability)
        node_ids = np.zeros(len(samples), np.intp)
        for num_nodes in (2**level for level in range(settings.depth)):
            feature, split_bin = _find_best_splits(
                binned, node_ids, num_nodes, gradient, hessian, settings
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, weights, num_internal + 1)
            for weights in (gradient, hessian)
        )
        forest.leaf_value[tree] = (
            settings.learning_rate * grad_sum / (hess_sum + settings.ridge)
        )
        margin += forest.leaf_value[tree, node_ids]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute each quantile bin's upper edge, midway between two values; the last is infinite."""
    if not len(values):
        return np.full(num_bins, np.inf)
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[
        np.arange(1, num_bins + 1) * (len(values) - 1) // num_bins
    ]
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_bins = settings.bins
    histograms = np.empty((3, num_nodes, len(binned), num_bins))
    for feature, column in enumerate(binned):
        flat_indices = node_ids * num_bins + column
        for index, weights in enumerate((gradient, hessian, None)):
            sums = np.bincount(flat_indices, weights, num_nodes * num_bins)
            histograms[index, :, feature] = sums.reshape(num_nodes, num_bins)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        stats[0] ** 2 / (stats[1] + settings.ridge) for stats in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gain = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, num_bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
