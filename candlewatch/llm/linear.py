"""Logistic regression for the bounded training sets that Spark has already sampled or aggregated."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "Sparse":
        """Build a sparse matrix from the non-zero entries of a dense matrix."""
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns].astype(float), dense.shape)

    def beside(self, other: "Sparse") -> "Sparse":
        """Stack this matrix and ``other`` horizontally."""
        return Sparse(
            np.concatenate((self.rows, other.rows)),
            np.concatenate((self.columns, other.columns + self.shape[1])),
            np.concatenate((self.values, other.values)),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )

    def transposed(self) -> "Sparse":
        """Return the transpose of this matrix."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Sparse, targets: np.ndarray, counts: np.ndarray, l2_reg: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the log loss with L2 regularization of strength ``l2_reg``.

    ``targets`` may be soft labels. ``counts`` gives the number of examples each row represents; 0 excludes the row.
    """
    features_t = features.transposed()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:-1] + params[-1]
        residuals = counts * (sigmoid(logits) - targets)
        loss = np.sum(
            counts * (np.logaddexp(0, logits) - targets * logits)
        ) + l2_reg / 2 * np.sum(params**2)
        return (
            loss,
            np.append(features_t @ residuals, residuals.sum()) + l2_reg * params,
        )

    fitted_params = _minimize(loss_and_gradient, np.zeros(features.shape[1] + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while next_loss > loss + 1e-4 * (gradient @ step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if loss - next_loss <= _TOLERANCE * loss:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
