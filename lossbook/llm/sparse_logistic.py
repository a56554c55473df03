"""Sparse logistic regression with non-negative weights, fitted on a bounded sample."""

import math
from typing import NamedTuple

import numpy as np

from lossbook.llm.labels import prior_logit, probability

# Features enter the active set in small batches, steepest gradient first. This is much faster than
# sweeping over all features, and lets one word explain a group of duplicate texts before their many
# rare words are added. A large active set grows by a fraction of its size instead.
NEW_ACTIVE_FEATURES = 40
ACTIVE_SET_GROWTH = 0.25
SWEEPS = 4
# Convergence threshold for each component of the projected gradient of the summed loss.
TOLERANCE = 1e-3
# Newton steps are clipped to this size because curvature vanishes when texts are well separated.
MAX_STEP = 1.0


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.lexsort((self.rows, self.columns))
        bounds = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], bounds), np.split(self.values[order], bounds)
            )
        )

    def plus_diagonal(self, values: np.ndarray) -> "Sparse":
        """Return a copy of the matrix with ``values`` added to its diagonal."""
        indices = np.arange(len(values))
        return Sparse(*map(np.concatenate, zip(self, (indices, indices, values))))


def fit_nonnegative_logistic(
    matrix: Sparse,
    labels: np.ndarray,
    n_features: int,
    sparsity: float,
    penalty: Sparse,
) -> tuple[float, np.ndarray]:
    """Fit a non-negative logistic regression and return its intercept and weights.

    Minimises log loss + ``sparsity`` * sum(w) + w' ``penalty`` w subject to w >= 0. ``penalty``
    must be symmetric. Runs coordinate descent on a growing active set until the projected gradient
    is within ``TOLERANCE`` for every feature, active or not.
    """
    columns = matrix.by_column(n_features)
    penalty_columns = penalty.by_column(n_features)
    feature_bounds = [float(np.abs(values).max(initial=1)) for _, values in columns]
    intercept = prior_logit(labels)
    weights = np.zeros(n_features)
    logits = np.full(len(labels), intercept)

    def update_weight(feature: int) -> None:
        (rows, values), (penalty_rows, penalty_values) = (
            columns[feature],
            penalty_columns[feature],
        )
        predicted = probability(logits[rows])
        gradient = (
            (predicted - labels[rows]) @ values
            + 2 * penalty_values @ weights[penalty_rows]
            + sparsity
        )
        curvature = (predicted * (1 - predicted)) @ values**2 + 2 * penalty_values @ (
            penalty_rows == feature
        )
        step = max(
            _damped_newton_step(gradient, curvature, feature_bounds[feature]),
            -weights[feature],
        )
        weights[feature] += step
        logits[rows] += step * values

    while n_features:
        residuals = probability(logits) - labels
        gradients = (
            np.bincount(
                matrix.columns, matrix.values * residuals[matrix.rows], n_features
            )
            + 2
            * np.bincount(
                penalty.columns, penalty.values * weights[penalty.rows], n_features
            )
            + sparsity
        )
        kkt_violations = np.where(weights > 0, np.abs(gradients), -gradients)
        if not (np.append(kkt_violations, abs(residuals.sum())) > TOLERANCE).any():
            break
        candidates = np.flatnonzero((weights == 0) & (kkt_violations > TOLERANCE))
        max_new = max(
            NEW_ACTIVE_FEATURES, int(ACTIVE_SET_GROWTH * np.count_nonzero(weights))
        )
        new_features = candidates[
            np.argsort(gradients[candidates], kind="stable")[:max_new]
        ]
        active_set = [*np.flatnonzero(weights), *new_features]
        for _ in range(SWEEPS):
            for feature in active_set:
                update_weight(feature)
            predicted = probability(logits)
            step = _damped_newton_step(
                (predicted - labels).sum(), predicted @ (1 - predicted)
            )
            intercept += step
            logits += step
    return intercept, weights


def _damped_newton_step(
    gradient: float, curvature: float, feature_bound: float = 1.0
) -> float:
    """Return a damped Newton step that always lowers the loss, which prevents oscillation.

    A unit step changes any logit by at most ``feature_bound``, so it multiplies the curvature by at
    most exp(``feature_bound``). The logarithmic damping accounts for this.
    """
    step_size = (
        math.log1p(feature_bound * abs(gradient) / (curvature + 1e-9)) / feature_bound
    )
    return math.copysign(min(MAX_STEP, step_size), -gradient)
