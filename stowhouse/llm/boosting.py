"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. The children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its feature value exceeds the threshold. Unsplit nodes have an
    infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorised over samples and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        sample_idx = np.arange(len(X))[:, None]
        nodes = np.zeros((len(X), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    X[sample_idx, self.features[tree_idx, nodes]]
                    > self.thresholds[tree_idx, nodes]
                )
            )
        return _sigmoid(
            self.bias + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    X: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
    n_bins: int = 64,
    l2: float = 1.0,
    min_samples_leaf: int = 2,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton steps, growing each tree level by level from quantile histograms.

    If the training set is empty, the model always predicts 0.5.
    """
    (n_samples, n_features), n_internal = X.shape, 2**depth - 1
    bias = float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1)))
    shape = (n_trees, n_internal)
    model = BoostedTrees(
        bias,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_samples:
        return model

    bin_edges = np.quantile(X, np.arange(1, n_bins) / n_bins, axis=0).T
    bins = np.stack([np.searchsorted(bin_edges[f], X[:, f]) for f in range(n_features)])
    margins = np.full(n_samples, bias)
    sample_idx = np.arange(n_samples)
    for tree_idx in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(n_samples, np.int64)
        for level in range(depth):
            width = 2**level
            gains = _compute_split_gains(
                bins + nodes * n_bins,
                gradients,
                hessians,
                (width, n_bins),
                l2,
                min_samples_leaf,
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins - 1)
            threshold = np.where(
                gains.max(axis=1) > 1e-6,
                _compute_midpoint_thresholds(
                    X, nodes, feature, bin_edges[feature, split_bin]
                ),
                np.inf,
            )
            model.features[tree_idx, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree_idx, width - 1 : 2 * width - 1] = threshold
            nodes = 2 * nodes + (X[sample_idx, feature[nodes]] > threshold[nodes])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        model.leaves[tree_idx] = learning_rate * gradient_sums / (hessian_sums + l2)
        margins += model.leaves[tree_idx, nodes]
    return model


def _compute_split_gains(
    node_bins, gradients, hessians, shape, l2, min_samples_leaf
) -> np.ndarray:
    """Return each node's split gain per feature and bin.

    ``node_bins`` holds the flattened (node, bin) index for each feature and sample.
    """

    def compute_left_right_sums(weights):
        histograms = np.stack(
            [
                np.bincount(indices, weights, shape[0] * shape[1]).reshape(shape)
                for indices in node_bins
            ],
            axis=1,
        )
        cumulative = histograms.cumsum(axis=2)
        return cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]

    (g_left, g_right), (h_left, h_right), counts = (
        compute_left_right_sums(gradients),
        compute_left_right_sums(hessians),
        compute_left_right_sums(None),
    )
    gains = (
        g_left**2 / (h_left + l2)
        + g_right**2 / (h_right + l2)
        - (g_left + g_right) ** 2 / (h_left + h_right + l2)
    )
    return np.where(np.minimum(*counts) >= min_samples_leaf, gains, 0).reshape(
        shape[0], -1
    )


def _compute_midpoint_thresholds(X, nodes, feature, split_edges) -> np.ndarray:
    """Place each node's threshold midway between the nearest values on either side, to generalise to unseen data."""
    values = X[np.arange(len(X)), feature[nodes]]
    is_right = values > split_edges[nodes]
    left_max = np.full(len(split_edges), values.min())
    right_min = np.full(len(split_edges), values.max())
    np.maximum.at(left_max, nodes[~is_right], values[~is_right])
    np.minimum.at(right_min, nodes[is_right], values[is_right])
    return (left_max + right_min) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
