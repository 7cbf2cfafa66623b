"""Gradient-boosted trees for binary classification, trained on a small sample and scored as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    ``bins`` limits the candidate thresholds per feature, and ``penalty`` is the L2 regularization on leaf values.
    """

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    penalty: float = 1.0
    min_gain: float = 0.01


class Split(NamedTuple):
    """An internal tree node. Feature values <= ``threshold`` go to ``low``. A leaf is a float added to the log-odds."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> list[Tree]:
    """Fit trees by Newton boosting on the log loss, starting from zero log-odds."""
    quantiles = np.linspace(0, 1, config.bins)
    thresholds = [
        np.unique(np.quantile(np.unique(values), quantiles, method="lower"))
        for values in features.T
    ]
    binned = np.array(
        [
            bin_edges.searchsorted(values)
            for bin_edges, values in zip(thresholds, features.T)
        ]
    )
    log_odds = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> Tree:
        if depth:
            gain, feature, split_bin = _find_best_split(
                binned[:, rows], gradients[rows], hessians[rows], config
            )
            if gain > config.min_gain:
                is_left = binned[feature, rows] <= split_bin
                left, right = (
                    grow_tree(subset, gradients, hessians, depth - 1)
                    for subset in (rows[is_left], rows[~is_left])
                )
                return Split(
                    feature, float(thresholds[feature][split_bin]), left, right
                )
        leaf_value = (
            -config.learning_rate
            * gradients[rows].sum()
            / (hessians[rows].sum() + config.penalty)
        )
        log_odds[rows] += leaf_value
        return float(leaf_value)

    trees = []
    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(
            grow_tree(
                np.arange(len(labels)),
                probs - labels,
                probs * (1 - probs),
                config.depth,
            )
        )
    return trees


def _find_best_split(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[float, int, int]:
    """Return the gain, feature index and bin index of the highest-gain split."""
    cum_grad, cum_hess = (
        np.cumsum([np.bincount(bins, weights, config.bins) for bins in binned], axis=1)
        for weights in (gradients, hessians)
    )
    left_score = cum_grad**2 / (cum_hess + config.penalty)
    right_score = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + config.penalty
    )
    gains = left_score + right_score - left_score[:, -1:]
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    return gains[feature, split_bin], int(feature), int(split_bin)


def probability_sql(trees: Sequence[Tree], features: Sequence[str]) -> str:
    """Build a SQL expression for the probability of label 1. ``features`` are the SQL names of the feature columns."""

    def to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return f"if({features[tree.feature]} <= {tree.threshold!r}D, {to_sql(tree.low)}, {to_sql(tree.high)})"
        return f"{tree!r}D"

    return f"1 / (1 + exp(-({' + '.join(map(to_sql, [0.0, *trees]))})))"
