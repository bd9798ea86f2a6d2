"""Gradient-boosted decision trees with logistic loss, evaluated in Spark as CASE expressions.

Each tree is fitted to the gradients and Hessians of the current ensemble's loss, and its leaf
values are damped Newton steps (Friedman, 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature <= threshold`` to ``low``, others to ``high``."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose log odds are ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: tuple[Split | float, ...]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of the positive class."""

        def build_tree_expr(tree: Split | float) -> Column:
            if not isinstance(tree, Split):
                return F.lit(tree)
            is_low = features[tree.feature] <= tree.threshold
            return F.when(is_low, build_tree_expr(tree.low)).otherwise(
                build_tree_expr(tree.high)
            )

        return 1 / (1 + F.exp(-sum(map(build_tree_expr, self.trees), F.lit(self.bias))))


def fit_boosted_trees(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit on one array per feature and boolean labels. With no examples, the model predicts 0.5."""
    if not len(labels):
        return BoostedTrees(0.0, ())
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    bias = float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    log_odds = np.full(len(labels), bias)

    def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
        """Grow a tree on the given rows and update their log odds in place."""
        probs = 1 / (1 + np.exp(-log_odds[rows]))
        residuals = labels[rows] - probs
        hessians = probs * (1 - probs)
        if depth:
            splits = {
                name: _find_best_split(bins[name][rows], residuals, hessians)
                for name in bins
            }
            name = max(splits, key=lambda feature: splits[feature][0])
            gain, split_bin = splits[name]
            if gain > _MIN_GAIN:
                is_low = bins[name][rows] <= split_bin
                branches = grow_tree(rows[is_low], depth - 1), grow_tree(
                    rows[~is_low], depth - 1
                )
                return Split(name, float(thresholds[name][split_bin]), *branches)
        leaf_value = learning_rate * residuals.sum() / (hessians.sum() + _LEAF_PENALTY)
        log_odds[rows] += leaf_value
        return float(leaf_value)

    return BoostedTrees(
        bias,
        tuple(grow_tree(np.arange(len(labels)), max_depth) for _ in range(num_trees)),
    )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles if too many."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= _MAX_BINS:
        return midpoints
    quantiles = np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="lower")
    return midpoints[np.isin(unique_values[:-1], quantiles)]


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the gain of the best split and the last bin on its low side."""
    cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, values)) for values in (residuals, hessians)
    )
    low_score = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    high_score = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + _LEAF_PENALTY
    )
    gains = low_score + high_score - low_score[-1]
    return float(gains.max()), int(gains.argmax())
