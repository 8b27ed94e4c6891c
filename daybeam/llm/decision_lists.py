"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

FeatureTable = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if `above` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays, or build an expression from Spark columns."""
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays, or build an expression from Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none matches."""
    if not rules:
        return lit(None).cast("string")
    case_expr = when(rules[0].holds(features), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(examples: FeatureTable, is_target: np.ndarray) -> list[Rule]:
    """Learn an ordered list of rules that cover the target examples.

    The uncovered examples are split into three stratified folds. Each rule is grown on two folds
    and pruned on the third. Learning stops when no choice of holdout fold gives a rule with holdout
    precision above 0.5; there is no other limit on the number of rules or conditions. Examples
    should be in an arbitrary but deterministic order.

    Ties in gain between thresholds of one feature go to the strictest threshold. Ties between
    features are broken by the wider margin, then by feature order.
    """
    rules: list[Rule] = []
    while is_target.any():
        folds = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target)) % 3
        candidates = (
            _learn_next_rule(examples, is_target, folds == fold) for fold in range(3)
        )
        if (rule := next(filter(None, candidates), None)) is None:
            break
        rules.append(rule)
        examples, is_target = _subset(examples, is_target, ~rule.holds(examples))
    return rules


def _subset(
    examples: FeatureTable, is_target: np.ndarray, mask: np.ndarray
) -> tuple[FeatureTable, np.ndarray]:
    return {name: values[mask] for name, values in examples.items()}, is_target[mask]


def _learn_next_rule(
    examples: FeatureTable, is_target: np.ndarray, is_holdout: np.ndarray
) -> Rule | None:
    conditions = _grow_rule(*_subset(examples, is_target, ~is_holdout))
    examples, is_target = _subset(examples, is_target, is_holdout)

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = is_target[rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefix_rules = [
        Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))
    ]
    best_rule = max(prefix_rules, key=smoothed_precision, default=None)
    return best_rule if best_rule and smoothed_precision(best_rule) > 0.5 else None


def _grow_rule(examples: FeatureTable, is_target: np.ndarray) -> list[Condition]:
    conditions: list[Condition] = []
    while is_target.any() and not is_target.all():
        splits = [
            _best_threshold(name, above, values, is_target)
            for name, values in examples.items()
            for above in (True, False)
            if values.min() < values.max()
        ]
        (gain, _), condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        examples, is_target = _subset(examples, is_target, condition.holds(examples))
    return conditions


def _best_threshold(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple:
    """Return ((gain, margin), condition) for the threshold with the highest information gain."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_pos = np.cumsum(is_target[order])
    splits = np.flatnonzero(np.diff(values))
    gains = true_pos[splits] * np.log2(
        np.maximum(true_pos[splits], 1) / (splits + 1) / is_target.mean()
    )
    low, high = np.sort(values[splits[gains.argmax()] :][:2])
    # The midpoint of two adjacent floats may round up to the higher one.
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (gains.max(), (high - low) / values.std()), Condition(
        name, above, float(threshold)
    )
