"""Logistic regression on a bounded sample, and decision threshold selection."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseRows":
        return cls(*np.indices(dense.shape).reshape(2, -1), dense.ravel(), dense.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> "SparseRows":
        """Return the matrix with the columns of ``dense`` appended on the right."""
        other = self.of(dense)
        return SparseRows(
            np.append(self.rows, other.rows),
            np.append(self.columns, other.columns + self.shape[1]),
            np.append(self.values, other.values),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )

    def only(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "SparseRows":
        """Select the rows in ``row_mask`` and zero out the columns not in ``column_mask``."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        reindexed_rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        shape = int(row_mask.sum()), self.shape[1]
        return SparseRows(
            reindexed_rows, self.columns[entry_mask], self.values[entry_mask], shape
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    n_iterations: int = 12,
) -> np.ndarray:
    """Fit weights that minimise the log loss plus the L2 term ``penalties @ weights**2 / 2``.

    Uses Newton's method with a conjugate gradient solver and a backtracking line search.
    """
    features_t = features.transposed()
    squared_features_t = features_t._replace(values=features_t.values**2)

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(n_iterations):
        probabilities = sigmoid(features.times(weights))
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features_t.times(curvature * features.times(v)) + penalties * v,
            features_t.times(labels - probabilities) - penalties * weights,
            diagonal=squared_features_t.times(curvature) + penalties,
        )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def best_f1_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the decision threshold that maximises F1. Ties go to the one nearest 0.5."""

    def f1(threshold: float) -> float:
        predictions = probabilities >= threshold
        return (predictions & labels).sum() / max(predictions.sum() + labels.sum(), 1)

    return float(
        max(
            np.arange(1, 20) / 20,
            key=lambda threshold: (f1(threshold), -abs(threshold - 0.5)),
        )
    )


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by Jacobi-preconditioned conjugate gradients.

    ``matvec`` must apply a positive definite matrix.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(25):
        if sq_norm <= 1e-3 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, previous_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / previous_sq_norm * direction
    return solution
