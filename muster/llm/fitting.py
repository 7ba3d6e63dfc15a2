"""Numerical helpers for fitting the small models in this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    iterations: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Find the parameters that minimize a smooth ``objective`` using L-BFGS with backtracking line search.

    ``objective`` must return its value and gradient.
    """
    params = initial_params
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        direction = -_lbfgs_step(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            step_size /= 2
            if step_size < tolerance:
                return params
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        converged = loss - new_loss <= tolerance * max(abs(loss), 1.0)
        params = params + param_delta
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += param_delta * (alpha - grad_delta @ step / (param_delta @ grad_delta))
    return step
