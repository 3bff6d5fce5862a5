"""Gradient-boosted trees for binary classification, small enough to serialise with every task.

The trees are oblivious: all nodes at a level share the same split. A row's split outcomes form
the bits of its leaf index, so scoring takes only a few array operations per tree.
"""

from typing import NamedTuple

import numpy as np

from civicmart.llm.logistic import sigmoid

_BINS = 32


class Tree(NamedTuple):
    """An oblivious tree with a split feature and threshold per level, and a score per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    scores: np.ndarray


def predict_log_odds(trees: list[Tree], samples: np.ndarray) -> np.ndarray:
    """Predict the log odds for each row of a feature matrix."""
    log_odds = np.zeros(len(samples))
    for tree in trees:
        above_threshold = samples[:, tree.features] > tree.cuts
        log_odds += tree.scores[above_threshold @ (1 << np.arange(len(tree.cuts)))]
    return log_odds


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3
) -> list[Tree]:
    """Fit trees with histogram-based splits, each taking a damped Newton step on the log loss."""
    thresholds = np.array([_candidate_thresholds(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, samples.T)]
    )
    trees, log_odds = [], np.zeros(len(samples))
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        leaf_ids, splits = np.zeros(len(samples), np.int64), []
        for level in range(depth):
            gains = [
                _split_gains(leaf_ids * _BINS + column, residuals, hessians, 1 << level)
                for column in bins
            ]
            feature, split_bin = np.unravel_index(
                np.argmax(gains), (len(bins), _BINS - 1)
            )
            leaf_ids |= (bins[feature] > split_bin) << level
            splits.append((feature, split_bin))
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, weights, 1 << depth)
            for weights in (residuals, hessians)
        )
        features, split_bins = np.transpose(splits)
        trees.append(
            Tree(
                features,
                thresholds[features, split_bins],
                learning_rate * residual_sums / (hessian_sums + 1),
            )
        )
        log_odds += trees[-1].scores[leaf_ids]
    return trees


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    return np.quantile(
        np.unique(column), np.linspace(0, 1, _BINS - 1), method="nearest"
    )


def _split_gains(
    leaf_bin_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Compute the gain from splitting every leaf at each candidate threshold of one feature."""
    residual_sums, hessian_sums = (
        np.bincount(leaf_bin_ids, weights, n_leaves * _BINS)
        .reshape(n_leaves, _BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + 1)
    right_gain = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + 1
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
