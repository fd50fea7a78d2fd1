"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to an in-memory feature matrix.

Shallow gradient-boosted trees generate the candidate rules, one for the path to each node. A lasso logistic
regression then assigns the rule weights, shrinking most of them to zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of quantiles considered as split thresholds for each feature.
MAX_SPLIT_THRESHOLDS = 63

# Fraction of rows sampled for each tree, and the shrinkage applied to its Newton step on the log-odds.
TREE_SHARE, LEARNING_RATE = 0.7, 0.2

# Regularisation path, as fractions of the smallest penalty that sets every weight to zero.
PENALTY_PATH = np.geomspace(1, 1e-3, 16)


class Condition(NamedTuple):
    """A threshold test on one feature: `value > threshold` if `above`, otherwise `value <= threshold`."""

    column: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy every condition of the rule."""
    return np.logical_and.reduce(
        [
            (features[:, column] > threshold) == above
            for column, above, threshold in rule
        ]
    )


def generate_candidate_rules(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
) -> list[Rule]:
    """Extract rules from boosted trees. Among rules that split the rows identically, keep the first shortest one."""
    thresholds = [_quantile_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T, strict=True)
        ]
    )
    log_odds = np.full(len(labels), prior_log_odds(labels))
    rng = np.random.default_rng(0)
    rules = []

    def grow_tree(
        path: Rule, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> Iterator[Rule]:
        split = (
            _find_best_split(bins[rows], residuals[rows], hessians[rows], min_leaf)
            if len(path) < max_depth
            else None
        )
        if split:
            column, split_bin = split
            for above in (False, True):
                branch = (
                    *path,
                    Condition(column, above, float(thresholds[column][split_bin])),
                )
                yield _simplify_rule(branch)
                yield from grow_tree(
                    branch,
                    rows[(bins[rows, column] > split_bin) == above],
                    residuals,
                    hessians,
                )
        elif path:
            log_odds[evaluate_rule(path, features)] += (
                LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
            )

    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < TREE_SHARE)
        rules += grow_tree((), sampled_rows, labels - probs, probs * (1 - probs))

    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=len):
        mask = evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(unique_rules.values())


def fit_sparse_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a lasso logistic regression with the penalty selected by BIC, and return its intercept and weights."""
    null_model = prior_log_odds(labels), np.zeros(features.shape[1])
    max_penalty = np.abs((labels - labels.mean()) @ features).max(initial=0) / len(
        labels
    )
    models = [null_model]

    def bic(model: tuple[float, np.ndarray]) -> float:
        return 2 * len(labels) * _log_loss(features, labels, *model) + np.log(
            len(labels)
        ) * np.count_nonzero(model[1])

    for penalty_ratio in PENALTY_PATH:
        models.append(
            fit_lasso_logistic(
                features, labels, penalty_ratio * max_penalty, *models[-1]
            )
        )
        # Stop early: smaller penalties only add rules, so the BIC won't recover once it is this far above its minimum.
        if bic(models[-1]) > min(map(bic, models)) + 10 * np.log(len(labels)):
            break
    return min(models, key=bic)


def fit_lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    intercept: float,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus `penalty` times the weights' L1 norm, using warm-started proximal Newton steps."""

    def objective(model: tuple[float, np.ndarray]) -> float:
        return _log_loss(features, labels, *model) + penalty * np.abs(model[1]).sum()

    while True:
        probs = _sigmoid(intercept + features @ weights)
        residuals = (labels - probs) / len(labels)
        curvature = np.maximum(probs * (1 - probs), 1e-6) / len(labels)
        active = np.flatnonzero(
            (weights != 0) | (np.abs(residuals @ features) > penalty)
        )
        # Centre the features to decouple them from the unpenalised intercept.
        means = curvature @ features[:, active] / curvature.sum()
        centred = features[:, active] - means
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            centred.T * curvature @ centred,
            residuals @ centred,
            weights[active],
            penalty,
        )
        intercept_step = residuals.sum() / curvature.sum() - means @ step[active]
        best = min(
            (
                (intercept + scale * intercept_step, weights + scale * step)
                for scale in (1, 0.3, 0.1, 0.01)
            ),
            key=objective,
        )
        if objective(best) > objective((intercept, weights)) - 1e-10:
            return intercept, weights
        intercept, weights = best


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed with a pseudocount of 0.5 per class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _quantile_thresholds(values: np.ndarray) -> np.ndarray:
    """Return split thresholds at quantiles, each the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, MAX_SPLIT_THRESHOLDS, endpoint=False), method="lower"
    )
    indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_leaf: int
) -> tuple[int, int] | None:
    """Return the column and bin with the highest gain (the first on ties), or None if no split reduces the loss."""
    left_count, left_residual, left_hessian = (
        np.array(
            [
                np.bincount(column, weights, MAX_SPLIT_THRESHOLDS + 1)
                for column in bins.T
            ]
        ).cumsum(axis=1)
        for weights in (None, residuals, hessians)
    )
    gains = left_residual**2 / (left_hessian + 1) + (
        residuals.sum() - left_residual
    ) ** 2 / (hessians.sum() - left_hessian + 1)
    gains[np.minimum(left_count, len(bins) - left_count) < min_leaf] = 0
    column, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (int(column), int(split_bin))
        if gains[column, split_bin] > residuals.sum() ** 2 / (hessians.sum() + 1)
        else None
    )


def _simplify_rule(path: Rule) -> Rule:
    """Keep only the last condition for each feature and direction, since it is the strictest."""
    return tuple(
        sorted(
            {
                (condition.column, condition.above): condition for condition in path
            }.values()
        )
    )


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent, and return the step from `initial_weights`."""
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(100):
        previous_weights = weights.copy()
        for i, row in enumerate(hessian):
            rho = neg_gradient[i] + row[i] * weights[i]
            new_weight = (
                np.sign(rho) * (abs(rho) - penalty) / row[i]
                if abs(rho) > penalty
                else 0.0
            )
            neg_gradient -= row * (new_weight - weights[i])
            weights[i] = new_weight
        if np.allclose(weights, previous_weights, rtol=0, atol=1e-7):
            break
    return weights - initial_weights


def _log_loss(
    features: np.ndarray, labels: np.ndarray, intercept: float, weights: np.ndarray
) -> float:
    log_odds = intercept + features @ weights
    return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
