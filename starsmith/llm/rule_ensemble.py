"""Train a sparse ensemble of weighted rules and compile it into a Spark expression.

Based on RuleFit: Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Boosted
trees generate candidate rules: each root-to-node path is a conjunction of threshold conditions.
Logistic regression with a lasso (L1) penalty then selects a small subset of them.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# (feature index, whether the feature must exceed the threshold, threshold)
Condition = tuple[int, bool, float]
Rule = tuple[Condition, ...]

_SHRINKAGE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for candidate rule generation and regularisation.

    The lasso penalty scales with the square root of the row count, as does a rule's fit to noise.
    """

    trees: int = 24
    depth: int = 3
    min_leaf_rows: int = 4
    penalty: float = 0.2


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are the intercept plus the weights of the matching rules."""

    features: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability, given a struct column with one field per feature."""

        def to_expr(feature: int, above: bool, threshold: float) -> Column:
            value = statistics[self.features[feature]]
            return value > threshold if above else value <= threshold

        terms = (
            when(
                reduce(and_, (to_expr(*condition) for condition in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{self.features[feature]} {'>' if above else '<='} {threshold:.3g}"
                for feature, above, threshold in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]

    def to_json(self) -> str:
        """Serialise the model to JSON so that later crawls can be scored with the same rules."""
        rules = list(self.weights.items())
        return json.dumps(
            {"features": self.features, "intercept": self.intercept, "rules": rules}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Load a model serialised by ``to_json``."""
        data = json.loads(text)
        weights = {tuple(map(tuple, rule)): weight for rule, weight in data["rules"]}
        return cls(tuple(data["features"]), data["intercept"], weights)


def fit_rules(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Fit an ensemble to ``values`` and 0/1 labels. No rules are learned without both classes."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = list(dict.fromkeys(_boosted_paths(values, labels, prior, config)))
    if not rules:
        return RuleEnsemble(tuple(features), prior, {})
    design = np.column_stack([_holds(rule, values) for rule in [(), *rules]])
    intercept, *weights = _fit_lasso_logistic(
        design, labels, config.penalty * len(labels) ** 0.5
    )
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules, weights) if abs(weight) > 1e-6
    }
    return RuleEnsemble(tuple(features), intercept, nonzero_weights)


def _holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    for feature, above, threshold in rule:
        mask &= (values[:, feature] > threshold) == above
    return mask


def _boosted_paths(
    values: np.ndarray, labels: np.ndarray, prior: float, config: TrainingConfig
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield each root-to-node path as a candidate rule."""
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(0)
    sort_orders = np.argsort(values, axis=0, kind="stable").T.copy()
    log_odds = np.full(len(labels), prior)
    for _ in range(config.trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessian = probs * (1 - probs)
        feature_subset = rng.permutation(len(sort_orders))[
            : (len(sort_orders) + 1) // 2
        ].tolist()
        paths: list[Rule] = [()]
        while paths:
            path = paths.pop()
            node_mask = _holds(path, values)
            splits = []
            for feature in feature_subset if len(path) < config.depth else ():
                sorted_rows = sort_orders[feature][node_mask[sort_orders[feature]]]
                split = _best_split(
                    values[sorted_rows, feature], residuals[sorted_rows], config
                )
                splits.append((*split, feature))
            gain, threshold, feature = max(splits, default=(0, 0, 0))
            if gain > 1e-9:
                branches = [
                    (*path, (feature, above, threshold)) for above in (False, True)
                ]
                paths += branches
                yield from (tuple(sorted(branch)) for branch in branches)
            else:
                leaf_value = residuals[node_mask].sum() / (hessian[node_mask].sum() + 1)
                log_odds[node_mask] += _SHRINKAGE * leaf_value


def _best_split(
    sorted_values: np.ndarray, residuals: np.ndarray, config: TrainingConfig
) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces the squared error."""
    row_count = len(sorted_values)
    left_sizes = np.flatnonzero(np.diff(sorted_values)) + 1
    left_sizes = left_sizes[
        np.minimum(left_sizes, row_count - left_sizes) >= config.min_leaf_rows
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals - residuals.mean())[left_sizes - 1]
    gains = left_sums**2 * row_count / (left_sizes * (row_count - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(
        sorted_values[split_index - 1 : split_index + 1].mean()
    )


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit with Newton steps solved by coordinate descent. Column 0 (intercept) is not penalised."""
    packed = np.packbits(design, axis=1)
    _, unique_indices, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    totals = np.bincount(inverse)
    positives = np.bincount(inverse, labels)
    design = design[unique_indices].astype(np.float32)
    penalties = np.r_[0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = (design @ weights.astype(np.float32)).astype(float)
        return (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(12):
        probs = _sigmoid(design @ weights.astype(np.float32))
        gradient = (totals * probs - positives).astype(np.float32) @ design
        variances = (totals * probs * (1 - probs) + 1e-6).astype(np.float32)
        hessian = ((design.T * variances) @ design).astype(float)
        target = _coordinate_descent(
            weights, gradient.astype(float), hessian, penalties
        )
        candidates = (
            weights + (target - weights) * step for step in (1, 0.5, 0.25, 0.1, 0)
        )
        weights = min(candidates, key=loss)
    return weights.tolist()


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic around ``initial_weights``, one weight at a time."""
    weights = initial_weights.copy()
    for sweep in range(200):
        # Most weights stay at zero, so most sweeps update only the active (nonzero) set.
        for index in (
            np.flatnonzero(weights).tolist() if sweep % 20 else range(len(weights))
        ):
            diagonal = hessian[index, index]
            penalty = penalties[index]
            rho = weights[index] * diagonal - gradient[index]
            new_weight = (max(rho - penalty, 0) + min(rho + penalty, 0)) / diagonal
            if new_weight != weights[index]:
                gradient += hessian[index] * (new_weight - weights[index])
                weights[index] = new_weight
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
