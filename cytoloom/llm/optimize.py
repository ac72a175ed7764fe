"""Limited-memory BFGS (Nocedal, 1980) for the small convex problems that arise in training the text classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_STEPS = 1000


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize ``objective``, which returns (value, gradient), until the relative decrease is within ``tolerance``."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=12)
    for _ in range(_MAX_STEPS):
        step = -_quasi_newton_step(gradient, history)
        while True:
            new_value, new_gradient = objective(point + step)
            if (
                new_value <= value + 1e-4 * (gradient @ step)
                or np.abs(step).max() < 1e-12
            ):
                break
            step /= 2
        converged = value - new_value <= tolerance * abs(value) and (
            len(history) > 1 or new_value >= value
        )
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            return point
    raise RuntimeError(f"The fit did not settle in {_MAX_STEPS} steps.")


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
