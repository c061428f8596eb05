"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_hessian: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes that do not
    split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees at once, level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no samples, always predict 0.5."""
    n_internal = 2**settings.depth - 1
    forest = Forest(
        features=np.zeros((settings.n_trees, n_internal), np.int64),
        thresholds=np.full((settings.n_trees, n_internal), np.inf),
        leaves=np.zeros((settings.n_trees, n_internal + 1)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return forest

    bin_edges = np.stack(
        [_compute_bin_edges(column, settings.n_bins) for column in samples.T]
    )
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(settings.n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(settings.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, settings
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        leaf_grad, leaf_hess = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -settings.learning_rate * leaf_grad / (leaf_hess + settings.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles) + 1]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split per node of a level."""
    n_bins = settings.n_bins
    histogram_indices = bins + nodes * n_bins

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, n_nodes * n_bins)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(bins), n_nodes, n_bins)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    def score_leaf(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + settings.l2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= score_leaf(total_grad, total_hess)
    gains[np.minimum(left_hess, total_hess - left_hess) < settings.min_leaf_hessian] = 0
    gains = gains.reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
