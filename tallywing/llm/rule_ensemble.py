"""A sparse ensemble of interpretable rules (Friedman and Popescu, 2008), fitted in NumPy.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
conditions. Logistic regression with a lasso (L1) penalty then selects a small subset.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_CUTS_PER_FEATURE = 63
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.6
_BOOSTING_RATE = 0.2
_MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features: Mapping):
    return reduce(and_, [condition.holds(features) for condition in rule])


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds for label 1 are `intercept` plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of label 1 as a single Spark expression."""
        terms = [lit(self.intercept)] + [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                sum(terms[i + 1 : i + 2], terms[i]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-30, 30)))


def _find_best_split(
    values: np.ndarray, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain of a feature's best split and a threshold midway between its two sides."""
    cum_counts, cum_residuals, cum_hessians = (
        np.cumsum(np.bincount(bins, weights)) for weights in (None, residuals, hessians)
    )
    gains = cum_residuals**2 / (cum_hessians + 1) - cum_residuals[-1] ** 2 / (
        cum_hessians[-1] + 1
    )
    gains += (cum_residuals[-1] - cum_residuals) ** 2 / (
        cum_hessians[-1] - cum_hessians + 1
    )
    gains[
        (cum_counts < _MIN_LEAF_ROWS) | (cum_counts[-1] - cum_counts < _MIN_LEAF_ROWS)
    ] = 0
    if gains.max() <= 1e-9:
        return 0.0, 0.0
    is_left = bins <= gains.argmax()
    return gains.max(), float(values[is_left].max() + values[~is_left].min()) / 2


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last, and therefore tightest, condition for each feature and direction."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def extract_tree_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit gradient-boosted trees and return their distinct root-to-node paths."""
    rng = np.random.default_rng(seed)
    log_odds = np.zeros(len(labels))
    quantiles = np.linspace(0, 1, _CUTS_PER_FEATURE + 2)[1:-1]
    bins = {}
    for name, values in features.items():
        # Add equal-width edges to the quantiles so wide gaps between clusters get a split point.
        bin_edges = np.r_[
            np.quantile(values, quantiles), values.min() + quantiles * np.ptp(values)
        ]
        bins[name] = np.searchsorted(np.unique(bin_edges), values)

    def grow(rows: np.ndarray, path: Rule, names: Sequence[str]) -> Iterator[Rule]:
        derivatives = residuals[rows], hessians[rows]
        splits = [
            (
                *_find_best_split(features[name][rows], bins[name][rows], *derivatives),
                name,
            )
            for name in (names if len(path) < max_depth else [])
        ]
        gain, threshold, name = max(splits, default=(0, 0, ""))
        if gain > 0:
            for above in (False, True):
                condition = Condition(name, above, threshold)
                yield _simplify_path((*path, condition))
                yield from grow(
                    rows[condition.holds(features)[rows]], (*path, condition), names
                )
        elif path:
            leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
            log_odds[_evaluate_rule(path, features)] += _BOOSTING_RATE * leaf_value

    paths: dict[Rule, None] = {}
    for _ in range(num_trees):
        predicted = _sigmoid(log_odds)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        rows = rng.permutation(len(labels))[: int(np.ceil(_ROW_SHARE * len(labels)))]
        names = rng.permutation(list(features))[
            : int(np.ceil(_FEATURE_SHARE * len(features)))
        ]
        paths |= dict.fromkeys(grow(rows, (), names.tolist()))
    return list(paths)


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 50
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus `penalty` times the L1 norm of the weights.

    `rule_matrix[rule, row]` is 0 or 1. Each iteration adds the rules that most violate the
    optimality conditions to the active set, then minimises a quadratic approximation of the loss
    by coordinate descent.
    """
    design = np.vstack(
        [np.ones(len(labels), np.float32), rule_matrix.astype(np.float32)]
    )
    weights = np.zeros(len(design))
    penalties = np.r_[0, np.full(len(rule_matrix), penalty)]

    def objective(coefs: np.ndarray) -> float:
        log_odds = coefs[active] @ x_active
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(coefs)

    predicted = np.full(len(labels), 0.5)
    for _ in range(max_iter):
        gradient = design @ (predicted - labels).astype(np.float32) / len(labels)
        violations = np.abs(gradient + penalties * np.sign(weights)) - penalties * (
            weights == 0
        )
        if violations.max() < penalty / 100:
            break
        active = np.union1d(
            np.flatnonzero(weights), np.r_[0, np.argsort(-violations)[:20]]
        )
        x_active = design[active].astype(np.float64)
        hessian = (
            x_active * (predicted * (1 - predicted) + 1e-6) @ x_active.T / len(labels)
        )
        new_weights = weights.copy()
        active_gradient = gradient[active].astype(np.float64)
        for _ in range(40):
            for i, rule in enumerate(active):
                rho = new_weights[rule] * hessian[i, i] - active_gradient[i]
                new_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[rule], 0) / hessian[i, i]
                )
                active_gradient += hessian[i] * (new_weight - new_weights[rule])
                new_weights[rule] = new_weight
        while objective(new_weights) > objective(weights) + 1e-12:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        predicted = _sigmoid(new_weights[active] @ x_active)
    return float(weights[0]), weights[1:]


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    if len(set(labels)) < 2:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )
    # Deduplicate rules that match identical or complementary row sets, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        extract_tree_paths(features, labels, num_trees, max_depth, seed), key=len
    ):
        mask = _evaluate_rule(rule, features)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    masks = np.array([_evaluate_rule(rule, features) for rule in rules]).reshape(
        -1, len(labels)
    )
    intercept, weights = fit_lasso_logistic(masks, labels, penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )
