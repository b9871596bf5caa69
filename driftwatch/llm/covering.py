"""Sequential covering: learning an ordered list of threshold rules from labelled statistics.

Each rule is grown on two thirds of the examples by information gain and pruned on the other third.
The examples it covers are removed before the next rule is learned (Cohen, "Fast Effective
Rule Induction", 1995).
"""

import functools
import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate that compares one statistic to a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Any) -> Any:
        """Evaluate to a boolean mask for a mapping of arrays, or a Column for a DataFrame."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Any) -> Any:
        """Evaluate to a boolean mask for a mapping of arrays, or a Column for a DataFrame."""
        return functools.reduce(
            operator.and_, (cond.holds(statistics) for cond in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_covering_rules(
    statistics: Statistics, is_positive: np.ndarray, min_positives: int = 3
) -> tuple[Rule, ...]:
    """Learn an ordered list of rules that cover the positive examples.

    Learning stops at the first rule that covers fewer than `min_positives` positives, or that
    covers at least as many negatives as positives in the holdout set.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while True:
        positive_rank = np.cumsum(remaining & is_positive)
        negative_rank = np.cumsum(remaining & ~is_positive)
        rank_in_class = np.where(is_positive, positive_rank, negative_rank)
        holdout = remaining & (rank_in_class % 3 == 0)
        conditions = _grow_rule(statistics, is_positive, remaining & ~holdout)
        if not conditions:
            return tuple(rules)
        rule = _prune_rule(conditions, statistics, is_positive, holdout)
        covered = remaining & rule.holds(statistics)
        if (covered & is_positive).sum() < min_positives or _net_correct_count(
            covered & holdout, is_positive
        ) <= 0:
            return tuple(rules)
        rules.append(rule)
        remaining &= ~covered


def _grow_rule(
    statistics: Statistics, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < is_positive[covered].sum() < covered.sum():
        splits = (
            _find_best_condition(name, values[covered], is_positive[covered])
            for name, values in statistics.items()
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return conditions


def _find_best_condition(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Find the split on one statistic with the highest FOIL gain (positives times bits gained)."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) == 1:
        return 0.0, None
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    row_counts = np.array([rows_below, len(values) - rows_below])
    positive_counts = np.array([positives_below, is_positive.sum() - positives_below])
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / is_positive.mean()
    )
    above, index = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, index], Condition(
        name, bool(above), _rounded_midpoint(*unique_values[index : index + 2])
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint rounded to a few digits, or `low` if it falls outside `[low, high)`."""
    midpoint = round(float(low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return midpoint if low <= midpoint < high else float(low)


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    is_positive: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Prune the rule to the shortest prefix of conditions with the best holdout score."""
    candidates = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return max(
        candidates,
        key=lambda rule: _net_correct_count(
            holdout & rule.holds(statistics), is_positive
        ),
    )


def _net_correct_count(covered: np.ndarray, is_positive: np.ndarray) -> int:
    return (covered & is_positive).sum() - (covered & ~is_positive).sum()
