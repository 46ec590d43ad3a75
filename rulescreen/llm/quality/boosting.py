"""Histogram-based gradient boosting with logistic loss. Trees are stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from rulescreen.llm.arrays import sigmoid


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. ``penalty`` is the L2 regularization strength for leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.25
    min_leaf_rows: int = 3
    penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is vectorized over rows and trees, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(feature_matrix), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.bias
            + self.leaf_values[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    feature_matrix: np.ndarray, labels: np.ndarray, params: Boosting = Boosting()
) -> Forest:
    """Fit a forest to binary (0/1) labels. With no training rows, it has no trees and predicts 0.5."""
    num_trees = params.trees if len(labels) else 0
    num_leaves = 2**params.depth
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    splits_shape = (num_trees, num_leaves - 1)
    forest = Forest(
        bias,
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return forest
    edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in feature_matrix.T]
    )
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, feature_matrix.T)
        ]
    )
    margins = np.full(len(labels), bias)
    for tree in range(num_trees):
        predicted = sigmoid(margins)
        gradients = labels - predicted
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            features, bins = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, params
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice], forest.thresholds[tree, level_slice] = (
                features,
                edges[features, bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(nodes))] > bins[nodes]
            )
        steps = np.bincount(nodes, gradients, num_leaves) / (
            np.bincount(nodes, hessians, num_leaves) + params.penalty
        )
        forest.leaf_values[tree] = params.learning_rate * steps
        margins += forest.leaf_values[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next larger value. The last edge is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    bin_maxima = sorted_values[
        (np.arange(1, num_bins + 1) * len(values) - 1) // num_bins
    ]
    return (
        bin_maxima + sorted_values[np.searchsorted(sorted_values, bin_maxima, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: Boosting,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histogram_indices = nodes * params.bins + binned

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(indices, weights, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        left = (
            histograms.reshape(-1, num_nodes, params.bins).swapaxes(0, 1).cumsum(axis=2)
        )
        return left, left[:, :, -1:] - left

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.penalty)

    (left_g, right_g), (left_h, right_h) = compute_split_sums(
        gradients
    ), compute_split_sums(hessians)
    gains = (
        score_leaf(left_g, left_h)
        + score_leaf(right_g, right_h)
        - score_leaf(left_g + right_g, left_h + right_h)
    )
    gains = np.where(
        np.minimum(*compute_split_sums(None)) >= params.min_leaf_rows, gains, 0
    ).reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, params.bins - 1)
