"""L2-regularised logistic regression on a small sparse matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 50
GRADIENT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.width
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return this matrix with the columns of ``dense`` appended on the right."""
        rows, columns = (index.ravel() for index in np.indices(dense.shape))
        coo_arrays = (
            (self.rows, rows),
            (self.columns, self.width + columns),
            (self.values, dense.ravel()),
        )
        return SparseMatrix(
            *map(np.concatenate, coo_arrays), self.height, self.width + dense.shape[1]
        )

    def only(self, row_mask: np.ndarray, column_mask: np.ndarray) -> SparseMatrix:
        """Return this matrix with entries outside the selected rows and columns set to zero."""
        mask = row_mask[self.rows] & column_mask[self.columns]
        return SparseMatrix(
            self.rows[mask],
            self.columns[mask],
            self.values[mask],
            self.height,
            self.width,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise the regularised log loss, using Newton's method. All-zero rows have no effect."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.width)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = features.column_sums(probabilities - labels) + l2_penalty * weights
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            break
        step = _newton_step(
            features, probabilities * (1 - probabilities), gradient, l2_penalty
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _newton_step(
    features: SparseMatrix,
    variances: np.ndarray,
    gradient: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Approximate the Newton step with preconditioned conjugate gradients, without forming the Hessian."""
    hessian_diagonal = features.column_sums(variances, power=2) + l2_penalty
    step, residual = np.zeros_like(gradient), gradient
    direction = residual / hessian_diagonal
    rho = initial_rho = residual @ direction
    for _ in range(len(gradient)):
        hessian_product = (
            features.column_sums(variances * features.times(direction))
            + l2_penalty * direction
        )
        step_size = rho / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_rho = rho
        rho = residual @ (residual / hessian_diagonal)
        if rho < 1e-3 * initial_rho:
            break
        direction = residual / hessian_diagonal + rho / previous_rho * direction
    return step
