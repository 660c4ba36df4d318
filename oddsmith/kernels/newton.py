"""Solver for the L1-regularized quadratic subproblem of a proximal Newton step."""

from __future__ import annotations

import numpy as np


def solve_l1_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic approximation around ``start`` plus L1 penalties.

    Uses feature-sign search (Lee et al., 2007): guess the signs, solve on the active set, then
    line search over the zero crossings and the full step.
    """
    # A tiny ridge term keeps the system nonsingular when there are duplicate features.
    hessian = hessian + np.diag(1e-11 * hessian.diagonal() + 1e-14)
    point, signs_stable = start.copy(), False
    for _ in range(4 * len(point)):
        smooth_grad = gradient + hessian @ (point - start)
        entering = (
            signs_stable
            & (point == 0)
            & (penalties > 0)
            & (np.abs(smooth_grad) > penalties + 1e-10)
        )
        if signs_stable and not entering.any():
            break
        signs = np.where(entering, -np.sign(smooth_grad), np.sign(point))
        active = (signs != 0) | (penalties == 0)
        while True:
            step = np.zeros_like(point)
            penalized_grad = smooth_grad + penalties * signs
            step[active] = -np.linalg.solve(
                hessian[np.ix_(active, active)], penalized_grad[active]
            )
            wrong_sign = entering & (step * signs < 0)
            if not wrong_sign.any():
                break
            active &= ~wrong_sign
        zero_crossings = np.flatnonzero((penalties > 0) & ((point + step) * signs < 0))
        step_sizes = np.append(-point[zero_crossings] / step[zero_crossings], 1.0)
        candidates = point + step_sizes[:, None] * step
        candidates[np.arange(len(zero_crossings)), zero_crossings] = 0
        smooth_delta = (
            step_sizes * (smooth_grad @ step)
            + step_sizes**2 * (step @ hessian @ step) / 2
        )
        point = candidates[np.argmin(smooth_delta + np.abs(candidates) @ penalties)]
        signs_stable = not len(zero_crossings)
    return point
