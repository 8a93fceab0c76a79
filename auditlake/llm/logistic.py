"""Non-negative logistic regression that scales to any number of features.

The objective is the log loss plus a quadratic penalty w'Qw and elastic net regularization. The
solution is sparse, so the solver optimizes over an active set, adding features whose gradient would
increase their weight. Once no such feature remains, the solution is optimal over all features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

L1, L2 = 0.15, 0.005

_FIRST_FEATURES = 128
_TOLERANCE = 5e-3
_MAX_STEPS = 50_000


class PenaltyMatrix(NamedTuple):
    """A sparse symmetric matrix Q in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LogisticProblem(NamedTuple):
    """A sparse training problem in which example ``rows[i]`` has feature ``features[i]``.

    Each example is centered by subtracting its ``group``'s baseline feature rates, ``chances``.
    """

    rows: np.ndarray
    features: np.ndarray
    group: np.ndarray
    chances: np.ndarray
    labels: np.ndarray
    penalty: PenaltyMatrix

    def slope(self, point: np.ndarray) -> np.ndarray:
        """Return the gradient of the objective at ``point`` (the weights followed by the bias)."""
        weights, bias = point[:-1], point[-1]
        raw_scores = np.bincount(self.rows, weights[self.features], len(self.labels))
        logits = raw_scores - (self.chances @ weights)[self.group] + bias
        rows, columns, values = self.penalty
        penalty_product = np.bincount(rows, values * weights[columns], len(weights))
        # The prior makes the bias converge to a negative value when there are no examples.
        prior_gradient = np.append(2 * penalty_product + L1 + L2 * weights, bias + 1)
        return (
            self._transposed(0.5 + 0.5 * np.tanh(logits / 2) - self.labels, -1)
            + prior_gradient
        )

    def curvature(self) -> np.ndarray:
        """Return per-coordinate curvature bounds, so rare and common features converge evenly."""
        feature_counts = np.bincount(self.rows, minlength=len(self.labels))
        loss_bound = (
            self._transposed(
                feature_counts + self.chances.sum(axis=1)[self.group] + 1, 1
            )
            / 4
        )
        penalty_bound = np.bincount(
            self.penalty.rows, np.abs(self.penalty.values), len(loss_bound) - 1
        )
        return loss_bound + np.append(2 * penalty_bound + L2, 1)

    def on(self, feature_mask: np.ndarray) -> LogisticProblem:
        """Return the subproblem on ``feature_mask``, with all other weights fixed at zero."""
        new_indices = np.cumsum(feature_mask) - 1
        entry_mask = feature_mask[self.features]
        rows, columns, values = self.penalty
        penalty_mask = feature_mask[rows] & feature_mask[columns]
        return self._replace(
            rows=self.rows[entry_mask],
            features=new_indices[self.features[entry_mask]],
            chances=self.chances[:, feature_mask],
            penalty=PenaltyMatrix(
                new_indices[rows[penalty_mask]],
                new_indices[columns[penalty_mask]],
                values[penalty_mask],
            ),
        )

    def _transposed(self, row_values: np.ndarray, sign: int) -> np.ndarray:
        baseline_sums = (
            np.bincount(self.group, row_values, len(self.chances)) @ self.chances
        )
        feature_sums = np.bincount(
            self.features, row_values[self.rows], len(baseline_sums)
        )
        return np.append(feature_sums + sign * baseline_sums, row_values.sum())


def solve(problem: LogisticProblem) -> np.ndarray:
    """Return the optimal weights followed by the bias. Raise if the solver does not converge."""
    point = np.zeros(problem.chances.shape[1] + 1)
    is_active = np.arange(len(point)) == len(point) - 1
    # Common features have large gradients by chance alone and make every step more expensive.
    frequencies = np.bincount(problem.features, minlength=len(point)) + 1
    while True:
        point[is_active] = _descend(problem.on(is_active[:-1]), point[is_active])
        gradient = problem.slope(point)
        candidates = np.flatnonzero(~is_active & (gradient < -_TOLERANCE))
        if not len(candidates):
            return point
        ranked_candidates = candidates[
            np.argsort((gradient / np.sqrt(frequencies))[candidates], kind="stable")
        ]
        is_active[ranked_candidates[: max(_FIRST_FEATURES, is_active.sum())]] = True


def _descend(problem: LogisticProblem, point: np.ndarray) -> np.ndarray:
    """Run accelerated projected gradient descent with gradient-based adaptive restart."""
    curvature = problem.curvature()
    lower_bounds = np.append(np.zeros(len(point) - 1), -np.inf)
    lookahead, momentum_steps = point, 0
    for _ in range(_MAX_STEPS):
        next_point = np.maximum(
            lookahead - problem.slope(lookahead) / curvature, lower_bounds
        )
        projected_gradient = (lookahead - next_point) * curvature
        if np.abs(projected_gradient).max() < _TOLERANCE:
            return next_point
        momentum_steps = (
            0 if projected_gradient @ (next_point - point) > 0 else momentum_steps + 1
        )
        point, lookahead = next_point, next_point + (
            next_point - point
        ) * momentum_steps / (momentum_steps + 3)
    raise ArithmeticError(f"The fit has not converged after {_MAX_STEPS:,} steps.")
