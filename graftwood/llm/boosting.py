"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.1
    l2: float = 5.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees of equal depth, one per array row. Node p has children 2p + 1 and 2p + 2.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes that do not split.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1. Traversal is level by level, vectorized over rows and trees."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return _sigmoid(
            self.bias + self.leaf_value[trees, node - n_internal].sum(axis=1)
        )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no training rows, the model always predicts 0.5."""
    edges = _bin_edges(features, settings.n_bins)
    bins = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(settings.n_trees):
        predicted = _sigmoid(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        feature, split_bin, leaf = _grow_tree(bins, gradient, hessian, settings)
        gradient_sum, hessian_sum = (
            np.bincount(leaf, weights, 2**settings.depth)
            for weights in (gradient, hessian)
        )
        leaf_value = (
            -settings.learning_rate * gradient_sum / (hessian_sum + settings.l2)
        )
        margins += leaf_value[leaf]
        trees.append((feature, edges[feature, split_bin], leaf_value))
    return BoostedTrees(bias, *map(np.array, zip(*trees)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each feature's upper bin edges: midpoints between a quantile and the next value, padded with infinity."""
    edges = np.full((features.shape[1], n_bins), np.inf)
    for col_edges, column in zip(edges, features.T.astype(float), strict=True):
        values = np.unique(column)
        if len(values) > 1:
            quantiles = np.quantile(
                column, np.arange(1, n_bins) / n_bins, method="lower"
            )
            lower_idx = np.unique(
                np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
            )
            col_edges[: len(lower_idx)] = (
                values[lower_idx] + values[lower_idx + 1]
            ) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level. Return each node's split feature and highest left bin, and each row's leaf."""
    rows = np.arange(len(gradient))
    node = np.zeros(len(gradient), np.int64)
    splits = []
    for level in range(settings.depth):
        cells, n_cells = node * settings.n_bins + bins, 2**level * settings.n_bins
        histograms = [
            [np.bincount(idx, weights, n_cells) for idx in cells]
            for weights in (gradient, hessian, None)
        ]
        by_node = (
            np.array(histograms, float)
            .reshape(3, len(bins), 2**level, settings.n_bins)
            .swapaxes(1, 2)
        )
        feature, split_bin = _best_splits(by_node, settings)
        node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        splits.append((feature, split_bin))
    return *map(np.concatenate, zip(*splits)), node


def _best_splits(
    histograms: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best split from gradient, hessian and count histograms indexed by node, feature and bin.

    If no split has positive gain, all rows go left.
    """
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2)

    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gain = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        histograms.shape[1], -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), settings.n_bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, settings.n_bins - 1)
