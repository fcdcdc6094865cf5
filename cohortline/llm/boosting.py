"""Histogram-based gradient-boosted trees with logistic loss (Friedman 2001; Ke et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_HESSIAN = 0.1


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored as arrays with one row per tree.

    Node `n` routes a sample to node `2n + 2` if its feature exceeds the threshold, and to `2n + 1` otherwise. A node
    that does not split has an infinite threshold. `leaves` holds the values of the nodes below the last split level.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(x, self.features[tree, node], 1)
                    > self.thresholds[tree, node]
                )
            )
        return _logistic(self.prior + self.leaves[tree, node - n_splits].sum(1))


def fit_forest(
    x: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
) -> Forest:
    """Fit boosted trees to the feature matrix `x` and labels in [0, 1], with learning rate `rate`.

    Ties in gain go to the first feature and threshold. With no training data, the model always predicts 0.5.
    """
    n_splits = 2**depth - 1
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (n_trees, n_splits)
    forest = Forest(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((n_trees, n_splits + 1)),
    )
    if not len(labels):
        return forest
    edges = np.stack([_compute_bin_edges(column) for column in x.T])
    bins = np.stack(
        [np.searchsorted(bounds, column) for bounds, column in zip(edges, x.T)]
    )
    margins = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    for tree in range(n_trees):
        probs = _logistic(margins)
        gradient, hessian, node = (
            probs - labels,
            probs * (1 - probs),
            np.zeros(len(labels), np.intp),
        )
        for n_nodes in (1 << level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, gradient, hessian
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
        gradient_sums, hessian_sums = (
            np.bincount(node, values, n_splits + 1) for values in (gradient, hessian)
        )
        forest.leaves[tree] = -rate * gradient_sums / (hessian_sums + _L2_PENALTY)
        margins += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute histogram bin edges: half at quantiles and half evenly spaced. The last edge is infinite.

    The evenly spaced edges cover gaps between clusters, which quantiles alone can miss.
    """
    fractions = np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1]
    values = np.unique(column).astype(np.float64)
    candidates = np.concatenate(
        [
            np.quantile(column, fractions),
            values[0] + fractions * (values[-1] - values[0]),
        ]
    )
    upper = np.unique(np.searchsorted(values, candidates, "right"))
    upper = upper[upper < len(values)]
    return np.pad(
        (values[upper - 1] + values[upper]) / 2,
        (0, _NUM_BINS - len(upper)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    node_bins = bins + node * _NUM_BINS

    def sum_left_right(values: np.ndarray) -> np.ndarray:
        hists = np.stack(
            [
                np.bincount(idx, values, n_nodes * _NUM_BINS).reshape(n_nodes, -1)
                for idx in node_bins
            ],
            1,
        )
        left = hists.cumsum(2)
        return np.stack([left, left[:, :, -1:] - left])

    gradient_sums = sum_left_right(gradient)
    hessian_sums = sum_left_right(hessian)
    scores = (gradient_sums**2 / (hessian_sums + _L2_PENALTY)).sum(0)
    gains = np.where(
        hessian_sums.min(0) >= _MIN_HESSIAN, scores - scores[:, :, -1:], 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(1), _NUM_BINS)
    return feature, np.where(gains.max(1) > 1e-9, split_bin, _NUM_BINS - 1)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
