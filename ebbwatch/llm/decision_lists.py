"""Ordered threshold rules, learned by sequential covering with pruning (Cohen 1995).

Each rule is grown on two thirds of the rows not covered by earlier rules, by adding the condition
with the highest information gain until it covers only bad rows. The remaining third is the pruning
set, which determines how many conditions to keep. Training stops when a rule's precision is too low.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from ebbwatch.functions.columns import case_when

MAX_RULES = 32
MAX_CONDITIONS = 4

# Maps column names to NumPy arrays or Spark columns.
Table = Mapping[str, np.ndarray | Column]


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features: Table) -> np.ndarray | Column:
        values = features[self.statistic]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Table) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    no_match = lit(None).cast("string")
    cases = [(rule.holds(statistics), str(rule)) for rule in rules]
    return case_when(cases, no_match) if cases else no_match


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> list[Rule]:
    """Learn an ordered list of rules covering the rows flagged by `is_bad`.

    A rule must cover at least two bad rows, amounting to at least `min_support` of all rows, and
    reach `min_precision` on both the growing set and the pruning set.
    """
    rules, uncovered = [], np.arange(len(is_bad))
    while len(rules) < MAX_RULES and is_bad[uncovered].any():
        remaining = {name: column[uncovered] for name, column in features.items()}
        labels = is_bad[uncovered]
        prune_mask = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(remaining, labels, ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, remaining, labels, prune_mask)
        covered = rule.holds(remaining)
        label_subsets = (
            labels[covered & subset] for subset in (prune_mask, ~prune_mask)
        )
        is_precise = all(
            subset.sum() >= min_precision * len(subset) for subset in label_subsets
        )
        if not is_precise or labels[covered].sum() < max(2, min_support * len(is_bad)):
            break
        rules.append(rule)
        uncovered = uncovered[~covered]
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while len(conditions) < MAX_CONDITIONS and not labels[covered].all():
        candidates = (
            _find_best_split(name, column[covered], labels[covered])
            for name, column in features.items()
        )
        score, condition = max(candidates, key=lambda candidate: candidate[0])
        if score[0] <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return `((gain, gap), condition)` for the split with the highest FOIL gain.

    The relative gap breaks ties between features, since a wider gap is more robust.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return (0.0, 0.0), None
    positives_below = np.cumsum(labels[order])[splits]
    true_positives = np.stack([positives_below, labels.sum() - positives_below])
    n_covered = np.stack([splits + 1, len(values) - splits - 1])
    gains = true_positives * np.log2(true_positives.clip(1) / n_covered / labels.mean())
    side, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best] : splits[best] + 2]
    gap = (high - low) / (abs(high) + abs(low))
    return (gains[side, best], gap), Condition(
        name, bool(side), _shortest_decimal_between(low, high)
    )


def _shortest_decimal_between(low: float, high: float) -> float:
    """Return the shortest decimal in the middle half of `[low, high]`, falling back to `low`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the condition prefix with the fewest pruning errors, breaking ties by total errors."""

    def count_errors(rule: Rule) -> tuple[int, int]:
        is_misclassified = rule.holds(features) != labels
        return is_misclassified[prune_mask].sum(), is_misclassified.sum()

    return min(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=count_errors,
    )
