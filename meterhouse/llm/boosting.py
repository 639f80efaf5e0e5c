"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count and depth, quantile bins per feature, learning rate and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_hessian: float = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees stored as arrays with one row per tree. The children of node n are 2n + 1 and 2n + 2.

    A sample goes right at an internal node if its value for the split feature exceeds the threshold. Unsplit nodes
    have an infinite threshold. A sample's log-odds are `base` plus the sum of its leaf values.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1. Traverses level by level, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return _sigmoid(
            self.base + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> GradientBoostedTrees:
    """Minimize logistic loss with Newton steps, for labels in [0, 1]. With no samples, the model predicts 0.5."""
    num_trees = config.trees if len(samples) else 0
    num_internal_nodes = 2**config.depth - 1
    base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    shape = (num_trees, num_internal_nodes)
    model = GradientBoostedTrees(
        base_log_odds,
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((num_trees, num_internal_nodes + 1)),
    )
    if not num_trees:
        return model

    bin_edges = np.stack(
        [_compute_bin_edges(values, config.bins) for values in samples.T]
    )
    binned = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, samples.T, strict=True)
        ]
    )
    log_odds = np.full(len(samples), base_log_odds)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        probabilities = _sigmoid(log_odds)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node_idx = np.zeros(len(samples), np.intp)
        for num_nodes in 1 << np.arange(config.depth):
            feature, last_left_bin = _find_best_splits(
                binned, node_idx, num_nodes, gradients, hessians, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = (
                feature,
                bin_edges[feature, last_left_bin],
            )
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], np.arange(len(samples))]
                > last_left_bin[node_idx]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node_idx, weights, len(leaves))
            for weights in (gradients, hessians)
        )
        leaves[:] = -config.learning_rate * gradient_sum / (hessian_sum + config.l2)
        log_odds += leaves[node_idx]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of a quantile and the next larger value, or infinity for the last."""
    unique_values = np.append(np.unique(values).astype(float), np.inf)
    idx = np.searchsorted(
        unique_values,
        np.quantile(values, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (unique_values[idx] + unique_values[idx + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and bin to split after for each node in a level; the last bin if no gain is positive."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, num_nodes * config.bins).reshape(num_nodes, -1)
            for idx in bin_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + config.l2)

    bin_indices = binned + node_idx * config.bins
    left_gradient = build_cumulative_histograms(gradients)
    left_hessian = build_cumulative_histograms(hessians)
    gradient_sum = left_gradient[..., -1:]
    hessian_sum = left_hessian[..., -1:]
    right_gradient = gradient_sum - left_gradient
    right_hessian = hessian_sum - left_hessian
    gains = (
        score(left_gradient, left_hessian)
        + score(right_gradient, right_hessian)
        - score(gradient_sum, hessian_sum)
    )
    gains = np.where(
        np.minimum(left_hessian, right_hessian) >= config.min_leaf_hessian, gains, 0
    ).reshape(num_nodes, -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(gains.max(axis=1) > 0, last_left_bin, config.bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
