"""Decision lists of threshold rules, learned by sequential covering.

Uses incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995): grow a rule on
two thirds of the examples by FOIL gain, prune it on the remaining third, remove the examples it
covers, and repeat until a new rule would be wrong at least as often as it is right.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each feature name to its array of values.
Features = Mapping[str, np.ndarray]

_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """Threshold test: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features, labels: np.ndarray, min_support: int = 3
) -> list[Rule]:
    """Learn rules that each cover at least ``min_support`` previously uncovered positives."""
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    while (labels & remaining).sum() >= min_support:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(class_mask & remaining)[1::_PRUNING_STRIDE]] = (
                True
            )
        conditions = _grow_rule(features, labels, remaining & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered = rule.holds(features) & remaining
        if (covered & labels).sum() < min_support or _margin(
            covered & prune_mask, labels
        ) <= 0:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negatives are covered or no gain remains."""
    conditions = []
    while (covered & ~labels).any():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _best_conditions(name, values[covered], labels[covered])
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _best_conditions(
    name: str, values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, Condition]]:
    """Yield the FOIL gain and best condition on one feature for each comparison direction."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not labels.any():
        return
    rows_below = np.cumsum(np.bincount(value_idx))[:-1]
    positives_below = np.cumsum(np.bincount(value_idx, labels))[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(labels) - rows_below),
    }
    for above, (positives, totals) in counts_by_side.items():
        gains = positives * np.log2(np.maximum(positives, 1) / totals / labels.mean())
        best = gains.argmax()
        yield gains[best], Condition(
            name, above, float(unique_values[best : best + 2].mean())
        )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the condition prefix with the lowest pruning-set error. Ties go to the shorter rule."""
    rules = (Rule(conditions[:count]) for count in range(1, len(conditions) + 1))
    return max(
        rules, key=lambda rule: _margin(rule.holds(features) & prune_mask, labels)
    )


def _margin(covered: np.ndarray, labels: np.ndarray) -> int:
    """Return the number of covered positives minus the number of covered negatives."""
    return int((covered & labels).sum()) - int((covered & ~labels).sum())
