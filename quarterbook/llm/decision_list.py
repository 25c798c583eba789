"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from quarterbook.functions.sql import literal

Statistics = Mapping[str, np.ndarray]

_PRUNING_FRACTION = 1 / 3
_MAX_FAILED_ATTEMPTS = 3


class Condition(NamedTuple):
    """A threshold test: ``statistic > threshold`` if ``above``, otherwise ``statistic < threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.threshold!r}"

    def holds(self, features: Statistics) -> np.ndarray:
        return (
            features[self.statistic] > self.threshold
            if self.above
            else features[self.statistic] < self.threshold
        )


Rule = tuple[Condition, ...]


def rule_text(rule: Rule) -> str:
    """Format a rule as a human-readable Spark SQL predicate."""
    return " AND ".join(map(str, rule))


def first_match(rules: Sequence[str]) -> str:
    """Build a ``CASE`` expression returning the text of the first matching SQL predicate, or null if none matches."""
    branches = " ".join(f"WHEN {rule} THEN {literal(rule)}" for rule in rules)
    return f"CASE {branches} END" if rules else "CAST(NULL AS string)"


def learn_rules(
    features: Statistics,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that identify the positive (bad) rows, where ``labels`` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third. It is accepted
    if it covers at least ``min_support`` positive rows with a precision of at least ``min_precision``.
    """
    rng = np.random.default_rng(0)
    rules = []
    uncovered = np.ones(len(labels), bool)
    failures = 0
    while failures < _MAX_FAILED_ATTEMPTS and (uncovered & labels).any():
        holdout = rng.random(len(labels)) < _PRUNING_FRACTION
        rule = _prune_rule(
            _grow_rule(features, labels, uncovered & ~holdout),
            features,
            labels,
            uncovered & holdout,
        )
        covered = _coverage_mask(rule, features, uncovered)
        if rule and (covered & labels).sum() >= max(
            min_support, min_precision * covered.sum()
        ):
            rules.append(rule)
            uncovered &= ~covered
        else:
            failures += 1
    return rules


def _coverage_mask(
    rule: Rule, features: Statistics, row_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [row_mask, *(condition.holds(features) for condition in rule)]
    )


def _grow_rule(
    features: Statistics, labels: np.ndarray, train_mask: np.ndarray
) -> Rule:
    """Greedily add the condition with the highest FOIL information gain until no condition has a positive gain."""
    rule = ()
    while True:
        covered = _coverage_mask(rule, features, train_mask)
        candidates = product(features, (True, False))
        splits = (
            _best_split(name, above, features[name][covered], labels[covered])
            for name, above in candidates
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            return rule
        rule += (condition,)


def _best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best split's gain, margin (gap between adjacent values relative to the range) and condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    cut_points = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(cut_points):
        return 0.0, 0.0, None
    gains = true_positives[cut_points] * np.log2(
        true_positives[cut_points]
        * len(values)
        / ((cut_points + 1) * true_positives[-1])
    )
    low, high = sorted(values[cut_points[gains.argmax()] :][:2].tolist())
    return (
        gains.max(),
        (high - low) / np.ptp(values),
        Condition(name, above, _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Rule, features: Statistics, labels: np.ndarray, holdout_mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the highest Laplace-smoothed precision on the holdout set."""

    def score_prefix(prefix: Rule) -> float:
        covered = _coverage_mask(prefix, features, holdout_mask)
        return ((covered & labels).sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
