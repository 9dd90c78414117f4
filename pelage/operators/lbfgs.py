"""Limited-memory BFGS (L-BFGS) on the driver, for losses that take one Spark pass over the data per evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 30
_MAX_LINE_SEARCH_STEPS = 40
# Constants for the two Wolfe conditions: sufficient decrease (c1) and curvature (1 - c2).
_DECREASE, _FLATTENING = 1e-4, 0.1


def minimize(
    loss_fn: Loss, point: np.ndarray
) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Yield each iterate with its loss and gradient, starting with ``point``, until no acceptable step is found.

    Each iterate is yielded immediately after the ``loss_fn`` call that evaluated it.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_fn(point)
    while True:
        yield point, loss, gradient
        direction = -_apply_inverse_hessian(gradient, history)
        slope = np.vdot(gradient, direction)
        if not slope < 0:
            return
        lower_bound, step, upper_bound = 0.0, 1.0, np.inf
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = loss_fn(point + step * direction)
            if not new_loss <= loss + _DECREASE * step * slope:
                upper_bound = step
            elif np.vdot(new_gradient, direction) < (1 - _FLATTENING) * slope:
                lower_bound = step
            else:
                break
            step = (
                4 * step
                if upper_bound == np.inf
                else (lower_bound + upper_bound) / (2 if lower_bound else 4)
            )
        else:
            return
        history.append((step * direction, new_gradient - gradient))
        point = point + step * direction
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for point_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(point_delta, gradient) / np.vdot(point_delta, grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    point_delta, grad_delta = history[-1]
    result = (
        gradient * np.vdot(point_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
    )
    for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - np.vdot(grad_delta, result) / np.vdot(point_delta, grad_delta)
        ) * point_delta
    return result
