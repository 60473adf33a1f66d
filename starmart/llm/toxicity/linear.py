"""Logistic regression on sparse features and soft labels."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `height` rows, in coordinate (COO) format."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.height)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalties: np.ndarray, offset: float
) -> np.ndarray:
    """Return weights that fit `sigmoid(offset + features.times(weights))` to `targets`, with per-weight L2 penalties."""
    # Precondition by each weight's curvature so that frequent and rare features converge at similar rates.
    scale = (
        penalties
        + np.bincount(features.column, features.value**2, len(penalties)) / 100
    ) ** -0.5

    def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        logits = offset + features.times(weights)
        errors = sigmoid(logits) - targets
        gradient = np.bincount(
            features.column, errors[features.row] * features.value, len(weights)
        )
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2
        return loss, (gradient + penalties * weights) * scale

    return _minimise(objective, np.zeros(len(penalties))) * scale


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_ITERATIONS):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            direction += delta_x * (
                alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
            )

        step = 1.0
        while (trial := objective(x + step * direction))[0] >= loss + 1e-4 * step * (
            gradient @ direction
        ):
            step /= 4
            if step < _MIN_STEP_SIZE:
                return x
        history.append((step * direction, trial[1] - gradient))
        x, (loss, gradient) = x + step * direction, trial
    return x
