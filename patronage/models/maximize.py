"""Newton's method for objectives that require a table scan per evaluation.

One scan can evaluate many points for little more than the cost of one. Each iteration therefore
makes two batched calls: one to estimate the derivatives and one to evaluate candidate steps.
"""

from collections.abc import Callable
from itertools import combinations

import numpy as np

# Maps an array with one point per row to the objective value at each point.
Objective = Callable[[np.ndarray], np.ndarray]

_FINITE_DIFFERENCE_STEP = 1e-3
_DAMPING_FACTORS = (1e-7, 1e-4, 1e-2, 1.0, 100.0)
_STEP_LENGTHS = (0.25, 0.6, 1.0, 1.5, 3.0)
_MAX_STEP_LENGTH = 2.0
_MAX_ITERATIONS = 100


def maximize(
    objective: Objective,
    initial_points: np.ndarray,
    bound: float,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Maximize from the best initial point, within +-`bound`, until gains are below `tolerance`."""
    point = initial_points[np.argmax(objective(initial_points))]
    for _ in range(_MAX_ITERATIONS):
        value, gradient, hessian = _estimate_derivatives(objective, point)
        candidates = np.clip(
            point + _damped_newton_steps(gradient, hessian), -bound, bound
        )
        gains = objective(candidates) - value
        if gains.max() > 0:
            point = candidates[np.argmax(gains)]
        if gains.max() < tolerance:
            return point
    raise RuntimeError(f"the fit did not settle in {_MAX_ITERATIONS} iterations")


def _estimate_derivatives(
    objective: Objective, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective value and central-difference estimates of the gradient and Hessian."""
    num_dims = len(point)
    axes = np.eye(num_dims) * _FINITE_DIFFERENCE_STEP
    pairs = list(combinations(range(num_dims), 2))
    offsets = np.array([*axes, *[axes[i] + axes[j] for i, j in pairs]])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:], 2)
    curvatures = (forward + backward - 2 * values[0]) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:num_dims])
    for (i, j), curvature in zip(pairs, curvatures[num_dims:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return (
        values[0],
        (forward - backward)[:num_dims] / (2 * _FINITE_DIFFERENCE_STEP),
        hessian,
    )


def _damped_newton_steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return damped Newton steps, using absolute eigenvalues to ensure ascent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    steps = []
    for damping in _DAMPING_FACTORS:
        step = eigenvectors @ (
            eigenvectors.T @ gradient / (np.abs(eigenvalues) + damping)
        )
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_LENGTH)
        steps += [step * length for length in _STEP_LENGTHS]
    return np.array(steps)
