"""A decision tree classifier for small, hand-labelled datasets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A node that routes rows with ``feature <= threshold`` to ``low``. Leaves are class labels."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def _weighted_gini(labels: np.ndarray) -> float:
    """Return the Gini impurity, weighted by the number of rows."""
    return labels.sum() * (1 - labels.mean())


def fit_tree(features: np.ndarray, labels: np.ndarray, max_depth: int = 8) -> Tree:
    """Split greedily by Gini impurity until each leaf is pure, unsplittable or at ``max_depth``."""
    candidate_splits = []
    if max_depth and labels.any() and not labels.all():
        for feature, column in enumerate(features.T):
            values = np.unique(column)
            for threshold in ((values[1:] + values[:-1]) / 2).tolist():
                is_low = column <= threshold
                impurity = _weighted_gini(labels[is_low]) + _weighted_gini(
                    labels[~is_low]
                )
                candidate_splits.append((impurity, feature, threshold))
    if not candidate_splits:
        return bool(2 * labels.sum() > len(labels))
    _, feature, threshold = min(candidate_splits)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))
