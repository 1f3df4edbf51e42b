"""Preconditioned L-BFGS (Nocedal, 1980), for objectives that need a table scan per evaluation."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_NOISE_TOLERANCE = 1e-13


def _compute_search_direction(
    gradient: np.ndarray, history: deque, precondition: Callable
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = precondition(direction)
    if history:
        step, grad_diff = history[-1]
        direction = (
            direction
            * np.vdot(step, grad_diff)
            / np.vdot(grad_diff, precondition(grad_diff))
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)) * step
        )
    return direction


def minimize(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
    max_passes: int = 1_000,
) -> tuple[np.ndarray, float]:
    """Minimize a smooth convex function and return the solution and its objective value.

    ``evaluate`` returns value and gradient; ``precondition`` applies an approximate inverse
    Hessian. Converges when the next step would change no coordinate by more than ``tolerance``.
    """
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = evaluate(point)
    step = _compute_search_direction(gradient, history, precondition)
    for _ in range(max_passes):
        if np.abs(step).max() <= tolerance:
            return point + step, value
        new_value, new_gradient = evaluate(point + step)
        if (
            new_value
            > value + _SUFFICIENT_DECREASE * np.vdot(gradient, step) + _NOISE_TOLERANCE
        ):
            step = step / 2
            continue
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = _compute_search_direction(gradient, history, precondition)
    raise RuntimeError(f"no minimum was reached in {max_passes} passes")
