"""A binary decision tree, trained with Gini impurity on data that fits on a single machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SplitNode:
    """An internal node that routes rows with ``feature`` at most ``threshold`` to ``low``. Leaves are class labels."""

    feature: int
    threshold: float
    low: SplitNode | bool
    high: SplitNode | bool


Tree = SplitNode | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a decision tree, pruning subtrees that reduce errors by fewer than ``min_leaf`` rows per leaf.

    Tied or empty leaves predict ``False``.
    """
    count, positives = len(labels), int(labels.sum())
    splits = (
        (_find_best_split(column, labels, min_leaf) for column in features.T)
        if max_depth and 0 < positives < count
        else ()
    )
    candidates = [
        (split[0], feature, split[1]) for feature, split in enumerate(splits) if split
    ]
    if not candidates:
        return 2 * positives > count
    _, feature, threshold = min(candidates)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    node = SplitNode(feature, threshold, low, high)
    error_reduction = min(positives, count - positives) - np.sum(
        classify(node, features) != labels
    )
    return (
        node
        if error_reduction >= min_leaf * _count_leaves(node)
        else 2 * positives > count
    )


def fit_tree_by_feature(
    feature: int,
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a separate subtree for each value of ``feature``, so rules learned for one value never apply to another."""
    values = np.unique(features[:, feature])
    if len(values) < 2:
        return fit_tree(features, labels, max_depth, min_leaf)
    masks = features[:, feature] == values[0], features[:, feature] > values[0]
    low, high = (
        fit_tree_by_feature(feature, features[mask], labels[mask], max_depth, min_leaf)
        for mask in masks
    )
    return SplitNode(feature, float(values[:2].mean()), low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, classify(tree.low, features), classify(tree.high, features))


def _count_leaves(tree: Tree) -> int:
    return (
        1
        if isinstance(tree, bool)
        else _count_leaves(tree.low) + _count_leaves(tree.high)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return the impurity and threshold of the best split on ``values``, or ``None`` if there is no valid split."""
    unique_values, bin_indices = np.unique(values, return_inverse=True)
    n_low = np.bincount(bin_indices).cumsum()[:-1]
    low_positives = np.bincount(bin_indices, labels).cumsum()[:-1]
    n_high = len(labels) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    valid_splits = np.flatnonzero(np.minimum(n_low, n_high) >= min_leaf)
    if not len(valid_splits):
        return None
    best = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best]), float(unique_values[best : best + 2].mean())
