"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``min_leaf_weight`` is the minimum sum of hessians in a leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_leaf_weight: float = 0.25


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per row of each array.

    The children of node i are at 2i + 1 and 2i + 2. A node that does not split has an infinite
    threshold, which routes every sample to the left child.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing all trees at once, level by level."""
        n_trees, n_internal_nodes = self.features.shape
        roots = np.arange(n_trees) * n_internal_nodes
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(roots + nodes), axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(roots + nodes))
        return _sigmoid(
            self.prior
            + self.leaves[np.arange(n_trees), nodes - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> GradientBoostedTrees:
    """Minimise logistic loss with one Newton step per tree. A model fit on no data predicts 0.5."""
    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margin = np.full(len(samples), prior)
    trees = []
    for _ in range(config.trees):
        probs = _sigmoid(margin)
        residual = labels - probs
        hessian = probs * (1 - probs)
        features, split_bins, leaf_values, leaf_indices = _grow_tree(
            binned, residual, hessian, config
        )
        margin += leaf_values[leaf_indices]
        trees.append((features, edges[features, split_bins], leaf_values))
    return GradientBoostedTrees(prior, *map(np.array, zip(*trees)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between adjacent values. The last is infinite."""
    edges = np.full(n_bins, np.inf)
    if len(column):
        distinct = np.append(np.unique(column), np.inf)
        quantiles = np.unique(
            np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree. Return split features, split bins, leaf values and each sample's leaf index.

    A split bin is the last bin routed to the left child.
    """
    sample_indices = np.arange(len(residual))
    node = np.zeros(len(residual), np.intp)
    features, split_bins = [], []
    for level in range(config.depth):
        flat_indices, shape = node * config.bins + binned, (2**level, config.bins)
        histograms = (
            _cumulative_histograms(flat_indices, values, shape)
            for values in (residual, hessian)
        )
        feature, split_bin = _find_best_splits(*histograms, config)
        node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**config.depth) for values in (residual, hessian)
    )
    leaf_values = config.learning_rate * residual_sum / (hessian_sum + config.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, node


def _cumulative_histograms(
    flat_indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return cumulative sums of ``values`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, values, shape[0] * shape[1]).reshape(shape)
        for indices in flat_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _find_best_splits(
    left_residual: np.ndarray, left_hessian: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and bin, or the last bin if no split has any gain."""
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    split_score = left_residual**2 / (
        left_hessian + config.l2
    ) + right_residual**2 / (right_hessian + config.l2)
    is_valid = np.minimum(left_hessian, right_hessian) >= config.min_leaf_weight
    gain = np.where(is_valid, split_score - split_score[..., -1:], 0).reshape(
        len(left_residual), -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)
