"""L-BFGS optimiser for fitting the weights of small models."""

import math
from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 30


def inner(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead dominates at this model size."""
    return float((left * right).sum())


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    has_converged: Callable[[np.ndarray, float], bool],
    max_evaluations: int = 2000,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS until ``has_converged(point, gradient_norm)`` is true.

    Each evaluation is a pass over the data, so the line search tries the full step first and nearly always accepts it.
    """
    point, (loss, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations):
        if has_converged(point, math.sqrt(inner(gradient, gradient))):
            return point
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(point + step)
        if new_loss > loss + 1e-4 * inner(gradient, step) + 1e-13 * abs(loss):
            step_size /= 3
            continue
        gradient_delta = new_gradient - gradient
        if (curvature := inner(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    raise RuntimeError(f"the fit did not converge in {max_evaluations} passes")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(inner(step, result) / curvature)
        result -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / inner(gradient_delta, gradient_delta)
    else:
        result /= math.sqrt(inner(gradient, gradient))
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - inner(gradient_delta, result) / curvature) * step
    return result
