"""Gradient-boosted decision trees for the logistic loss, grown level by level from histograms."""

from dataclasses import dataclass

import numpy as np

from herdstats.llm.training import logistic

_BINS = 32
_L2_PENALTY = 1.0
_LEARNING_RATE = 0.35
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class Tree:
    """A complete binary tree with split features and thresholds per level. Values above a threshold go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        n_samples = features.shape[1]
        nodes = np.zeros(n_samples, np.int64)
        sample_ids = np.arange(n_samples)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features.take((split_features * n_samples)[nodes] + sample_ids)
                > thresholds[nodes]
            )
        return self.leaves[nodes]


def predict_log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Predict log-odds for a feature matrix of shape (n_features, n_samples)."""
    return sum((tree.predict(features) for tree in trees), np.zeros(features.shape[1]))


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    feature_ids: np.ndarray,
    grad_hess: np.ndarray,
    depth: int,
) -> Tree:
    """Fit a tree to the gradients and Hessians of the loss, given as the two rows of ``grad_hess``."""
    nodes, sample_ids, levels = (
        np.zeros(bins.shape[1], np.int64),
        np.arange(bins.shape[1]),
        [],
    )
    for level in range(depth):
        n_nodes = 1 << level
        cells = [nodes * _BINS + bins[feature] for feature in feature_ids]
        histograms = np.array(
            [
                [np.bincount(cell, deriv, n_nodes * _BINS) for cell in cells]
                for deriv in grad_hess
            ]
        )
        left = histograms.reshape(2, len(feature_ids), n_nodes, _BINS).cumsum(axis=-1)
        right = left[..., -1:] - left
        gains = sum(
            grad_sum**2 / (hess_sum + _L2_PENALTY)
            for grad_sum, hess_sum in (left, right)
        )
        feature_positions, split_bins = np.divmod(
            gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        split_features = feature_ids[feature_positions]
        levels.append((split_features, edges[split_features, split_bins]))
        nodes = 2 * nodes + (
            bins[split_features[nodes], sample_ids] > split_bins[nodes]
        )
    grad_sum, hess_sum = (np.bincount(nodes, deriv, 1 << depth) for deriv in grad_hess)
    return Tree(levels, -_LEARNING_RATE * grad_sum / (hess_sum + _L2_PENALTY))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit ``n_trees`` boosted trees, each on a random half of the features so that no single feature dominates."""
    edges = np.quantile(features, np.linspace(0, 1, _BINS), axis=1, method="lower").T
    edges[:, -1] = np.inf
    bins = np.array(
        [np.searchsorted(bounds, values) for bounds, values in zip(edges, features)],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        feature_ids = rng.permutation(len(features))[
            : max(2, int(_FEATURE_FRACTION * len(features)))
        ]
        probs = logistic(margins)
        trees.append(
            _fit_tree(
                bins,
                edges,
                feature_ids,
                np.array([probs - labels, probs * (1 - probs)]),
                depth,
            )
        )
        margins += trees[-1].predict(features)
    return trees
