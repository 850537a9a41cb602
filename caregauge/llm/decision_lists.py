"""Learn an ordered list of interpretable rules by sequential covering.

Based on Cohen, "Fast Effective Rule Induction" (1995): each rule is grown on two thirds of the uncovered examples
and pruned on the remaining third. The examples it covers are then removed before the next rule is learned.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}
# Retry, since a rule may fail only because of the random grow/prune split.
_MAX_ATTEMPTS = 3


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


type Rule = Sequence[Condition]


def _evaluate_rule[T: (np.ndarray, Column)](rule: Rule, features: Mapping[str, T]) -> T:
    return reduce(
        operator.and_,
        (
            _COMPARISONS[cond.comparison](features[cond.feature], cond.threshold)
            for cond in rule
        ),
    )


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. An example is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "keep"]
        )

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                _evaluate_rule(rule, features), _format_rule(rule)
            )
        return case_expr

    def to_json(self) -> str:
        return json.dumps(self.rules)

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        return cls(
            tuple(
                tuple(Condition(*condition) for condition in rule)
                for rule in json.loads(text)
            )
        )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits in the middle half of the range, falling back to ``low``."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            number
            for number in rounded
            if abs(2 * number - low - high) < (high - low) / 2
        ),
        float(low),
    )


def _find_best_condition(
    examples: Examples, labels: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest information gain on ``rows``, breaking ties by the widest relative gap."""
    best = None
    best_score = (1e-9, 0.0)
    total_positives = labels[rows].sum()
    for feature, values in examples.items():
        order = rows[np.argsort(values[rows], kind="stable")]
        values = values[order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        gaps = (values[splits + 1] - values[splits]) / np.ptp(values)
        positives_below = np.cumsum(labels[order])[splits]
        sides = {
            "<=": (positives_below, splits + 1),
            ">": (total_positives - positives_below, len(rows) - splits - 1),
        }
        for comparison, (true_positives, covered) in sides.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / covered * len(rows) / total_positives
            )
            split = np.lexsort([gaps, gains])[-1]
            if (gains[split], gaps[split]) > best_score:
                best_score = gains[split], gaps[split]
                best = Condition(
                    feature,
                    comparison,
                    _choose_round_threshold(
                        values[splits[split]], values[splits[split] + 1]
                    ),
                )
    return best


def _grow_rule(examples: Examples, labels: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add conditions until the rule has no false positives or no condition improves it."""
    rule = []
    while 0 < labels[rows].sum() < len(rows) and (
        condition := _find_best_condition(examples, labels, rows)
    ):
        rule.append(condition)
        rows = rows[_evaluate_rule([condition], examples)[rows]]
    return tuple(rule)


def _prune_rule(
    rule: Rule,
    examples: Examples,
    labels: np.ndarray,
    rows: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the rule's shortest best-scoring prefix on ``rows``. A false positive outweighs several true positives."""
    weights = np.where(labels[rows], 1 - min_precision, -min_precision)
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: weights[_evaluate_rule(prefix, examples)[rows]].sum(),
    )


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_recall: float = 0.01,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject the positive examples (true in ``labels``), given one array of values per feature.

    Each rule must reach ``min_precision`` on both its newly covered examples and their held-out subset, and cover
    a ``min_recall`` fraction of all positives, at least two. No rules are learned unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    rows = np.arange(len(labels))
    min_positives = max(2, min_recall * labels.sum())
    while failures < _MAX_ATTEMPTS and labels[rows].sum() >= min_positives:
        shuffled = rng.permutation(rows)
        shuffled = shuffled[np.argsort(~labels[shuffled], kind="stable")]
        held_out = np.arange(len(rows)) % 3 == 2
        failures += 1
        if rule := _grow_rule(examples, labels, shuffled[~held_out]):
            rule = _prune_rule(
                rule, examples, labels, shuffled[held_out], min_precision
            )
            covered = _evaluate_rule(rule, examples)[shuffled]
            covered_labels = (
                labels[shuffled[covered]],
                labels[shuffled[covered & held_out]],
            )
            if covered_labels[0].sum() >= min_positives and all(
                subset.sum() >= min_precision * len(subset) for subset in covered_labels
            ):
                rules.append(rule)
                rows, failures = shuffled[~covered], 0
    return DecisionList(tuple(rules))
