"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned once. Trees grow level-wise: gradients are summed per node, feature and bin,
and each node takes the split with the highest second-order gain (Chen and Guestrin, "XGBoost",
2016; Ke et al., "LightGBM", 2017).
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

from tapline.llm.arrays import sigmoid

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row; node i has children 2i + 1 and 2i + 2.

    Values above a node's threshold go right, so a node with no split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, traversing all trees for all samples level by level."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.base + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    n_bins: int = 64,
    feature_fraction: float = 0.5,
    seed: int = 0,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. With no samples, the model predicts 0.5.

    Each tree uses a random subset of the features, so the model does not over-rely on any one.
    """
    edges = np.full((samples.shape[1], n_bins), np.inf)
    for feature, values in enumerate(samples.T):
        feature_edges = _bin_edges(values, n_bins)
        edges[feature, : len(feature_edges)] = feature_edges
    bins = np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )

    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), base_logit)
    trees = []
    rng = np.random.default_rng(seed)
    n_sampled_features = ceil(feature_fraction * len(bins))
    for _ in range(n_trees):
        probabilities = sigmoid(logits)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[:n_sampled_features]
        split_features, split_bins, leaf_indices = _grow_tree(
            bins[sampled_features], gradients, hessians, depth, n_bins
        )
        sums = [
            np.bincount(leaf_indices, values, minlength=2**depth)
            for values in (gradients, hessians)
        ]
        leaf_values = -learning_rate * sums[0] / (sums[1] + _L2_PENALTY)
        logits += leaf_values[leaf_indices]
        trees.append(
            (
                sampled_features[split_features],
                edges[sampled_features[split_features], split_bins],
                leaf_values,
            )
        )
    return Forest(base_logit, *map(np.stack, zip(*trees)))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than `n_bins` edges midway between values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = n_bins // 8
    quantile_ranks = np.linspace(0, len(values), n_bins - n_gaps, endpoint=False)[1:]
    lower_indices = np.union1d(
        np.searchsorted(np.cumsum(counts), quantile_ranks),
        np.argsort(-np.diff(distinct))[:n_gaps],
    )
    lower_indices = lower_indices[lower_indices + 1 < len(distinct)]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and last bin that goes left, and each sample's leaf index."""
    node = np.zeros(len(gradients), np.intp)
    sample_indices = np.arange(len(gradients))
    split_features, split_bins = [], []
    for level in range(depth):
        n_nodes = 2**level
        histograms = np.empty((2, n_nodes, len(bins), n_bins))
        for feature, feature_bins in enumerate(bins):
            flat_indices = node * n_bins + feature_bins
            for histogram, values in zip(histograms, (gradients, hessians)):
                sums = np.bincount(flat_indices, values, minlength=n_nodes * n_bins)
                histogram[:, feature] = sums.reshape(n_nodes, n_bins)
        left = histograms.cumsum(axis=-1)
        total = left[..., -1:]
        gains = (
            _structure_score(*left)
            + _structure_score(*(total - left))
            - _structure_score(*total)
        ).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
        split_bin[gains.max(axis=1) < _MIN_SPLIT_GAIN] = n_bins - 1
        node = 2 * node + (bins[feature[node], sample_indices] > split_bin[node])
        split_features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node


def _structure_score(gradient_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
    return gradient_sums**2 / (hessian_sums + _L2_PENALTY)
