"""Vectorized solver for batches of small box-constrained minimization problems in a kernel."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Damping factors, ranging from a near-Newton step to a short gradient descent step.
_DAMPINGS = np.array([1e-9, 1e-3, 3e-2, 0.5, 8.0, 200.0])


def minimize_in_box(
    loss_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    derivatives_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    initial_points: np.ndarray,
    bounds: Sequence[tuple[float, float]],
    tolerance: float,
    max_steps: int = 30,
) -> np.ndarray:
    """Run Levenberg-Marquardt from each row of ``initial_points``, never increasing the loss.

    A problem converges once a step reduces its loss by ``tolerance`` or less. Both callbacks take
    the indices of the active problems as their first argument.

    Args:
        loss_fn: Maps points of shape (problems, candidates, parameters) to their losses.
        derivatives_fn: Maps one point per problem to its gradient and a positive semi-definite
            approximation of its Hessian.
    """
    lower, upper = np.array(bounds, float).T
    identity = np.eye(len(bounds))
    active = np.arange(len(initial_points))
    points = np.clip(initial_points, lower, upper)
    losses = loss_fn(active, points[:, None])[:, 0]
    for _ in range(max_steps):
        active_points = points[active]
        gradient, hessian = map(np.nan_to_num, derivatives_fn(active, active_points))
        is_free = np.where(gradient > 0, active_points > lower, active_points < upper)
        scale = is_free / np.sqrt(np.diagonal(hessian, axis1=1, axis2=2) + 1e-12)
        scaled_hessian = hessian * scale[:, :, None] * scale[:, None, :]
        damped_hessians = scaled_hessian[:, None] + _DAMPINGS[:, None, None] * identity
        steps = np.linalg.solve(damped_hessians, (gradient * scale)[:, None, :, None])[
            ..., 0
        ]
        candidates = np.clip(
            active_points[:, None] - steps * scale[:, None], lower, upper
        )

        reductions = np.nan_to_num(losses[active, None] - loss_fn(active, candidates))
        best_idx = reductions.argmax(axis=1)
        best_reduction = reductions.max(axis=1)
        improved = best_reduction > 0
        points[active[improved]] = candidates[improved, best_idx[improved]]
        losses[active[improved]] -= best_reduction[improved]
        active = active[best_reduction > tolerance]
        if not len(active):
            break
    return points
