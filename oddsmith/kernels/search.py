"""The optimizer step between data passes: compute trial weights from the aggregated loss terms.

Uses proximal Newton steps on a working set of features (Friedman, Hastie and Tibshirani, 2010),
and usually reaches the minimum in five to ten passes, so zeros are exact and weights can be ranked.
The optimizer never reads examples, and its memory use depends only on the width of the layout.
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np

from oddsmith.kernels.loss import (
    EvaluationPoint,
    standard_deviations,
    unpack_loss_terms,
)
from oddsmith.kernels.newton import solve_l1_quadratic

MIN_WORKING = 160
MAX_WORKING = 1024
GAIN_TOLERANCE = 1e-7
# Iteration limit for experiments that compare models on an equal compute budget.
MAX_ITERATIONS = 100


class StoppingCriteria(NamedTuple):
    """A fit converges when the predicted decrease is below ``GAIN_TOLERANCE`` and all KKT violations
    are below ``slope``. Otherwise, after ``passes``, it raises if ``must_converge`` or else warns.
    """

    passes: int = 2000
    must_converge: bool = True
    slope: float = 1e-5


UNTIL_CONVERGED = StoppingCriteria()
FIXED_ITERATION_BUDGET = StoppingCriteria(MAX_ITERATIONS, must_converge=False)


class Optimizer:
    """Evaluate the loss terms at ``probe()`` and pass them to ``advance``, until ``finished``.

    Optimization runs on standardized features, with the intercept as the last coordinate.
    Constant features, and those outside the ``slots`` mask, are fixed at 0. It starts from the
    intercept-only model, or warm-starts from the raw-scale weights and intercept in ``start``.
    """

    def __init__(
        self,
        moments: np.ndarray,
        penalty: float,
        slots: np.ndarray | None = None,
        start: tuple[np.ndarray, float] | None = None,
        stop: StoppingCriteria = UNTIL_CONVERGED,
    ):
        if penalty < 0:
            raise ValueError(f"A penalty cannot be negative: {penalty}")
        self.count = moments[0, -1]
        self.mean = moments[1, :-1]
        positive_rate = moments[1, -1]
        std = standard_deviations(moments)
        self.varying = (std > 0) & (True if slots is None else slots)
        self.scale = np.append(np.where(self.varying, std, np.inf), 1.0)
        self.penalties = np.append(np.full(len(self.mean), float(penalty)), 0.0)

        weights, intercept = start or (0.0, np.log(positive_rate / (1 - positive_rate)))
        weights = np.where(self.varying, weights, 0.0)
        self.point = self.trial = np.append(
            weights * std, intercept + weights @ self.mean
        )
        self.working = self._choose_working(np.zeros(len(weights)))
        self.losses: list[float] = []
        self.promised = 0.0
        self.passes = 0
        self.converged = False
        self.max_passes, self.must_converge, self.max_slope = stop

    def finished(self) -> bool:
        if self.converged or self.passes < self.max_passes:
            return self.converged
        message = f"A fit did not converge in {self.passes} passes"
        if self.must_converge:
            raise RuntimeError(message)
        warnings.warn(message)
        return True

    def best(self) -> tuple[np.ndarray, float]:
        """Return the raw-scale weights and intercept with the lowest objective so far."""
        return self._unscaled(self.point)

    def probe(self) -> EvaluationPoint:
        return EvaluationPoint(
            *self._unscaled(self.trial), self.working, self.mean[self.working]
        )

    def advance(self, loss_terms: np.ndarray) -> None:
        """Accept or backtrack from the last ``probe()``, given its loss terms over all examples."""
        loss, gradient, hessian = unpack_loss_terms(
            loss_terms / self.count, self.probe()
        )
        objective = loss + self.penalties @ np.abs(self.trial)
        self.passes += 1
        if (
            self.losses
            and not objective <= self.losses[-1] - 1e-4 * self.promised + 1e-14
        ):
            self.trial = self.point + (self.trial - self.point) / 3
            self.promised /= 3
            return
        if not np.isfinite(loss_terms).all():
            raise OverflowError("Feature values are too large to fit a model on")
        self.point = self.trial
        self.losses.append(min([float(objective), *self.losses[-1:]]))

        gradient = (gradient - np.append(self.mean, 0) * gradient[-1]) / self.scale
        self.trial, self.promised = self._propose(gradient, hessian)
        # Violation of each weight's KKT optimality condition; negative if it is optimal at zero.
        violations = np.where(
            self.point == 0,
            np.abs(gradient) - self.penalties,
            np.abs(gradient + self.penalties * np.sign(self.point)),
        )
        self.converged = (
            self.promised < GAIN_TOLERANCE and violations.max() < self.max_slope
        )
        self.working = self._choose_working(violations[:-1])

    def _unscaled(self, point: np.ndarray) -> tuple[np.ndarray, float]:
        weights = (point / self.scale)[:-1]
        return weights, float(point[-1] - weights @ self.mean)

    def _propose(
        self, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the next trial point and its predicted decrease in the objective."""
        active = np.append(self.working, len(self.mean))
        hessian = hessian / np.outer(self.scale[active], self.scale[active])
        start = self.point[active]
        penalties = self.penalties[active]
        trial = self.point.copy()
        trial[active] = solve_l1_quadratic(hessian, gradient[active], start, penalties)
        step = trial[active] - start
        penalty_decrease = penalties @ (np.abs(start) - np.abs(trial[active]))
        return (
            trial,
            penalty_decrease - gradient[active] @ step - step @ hessian @ step / 2,
        )

    def _choose_working(self, violations: np.ndarray) -> np.ndarray:
        """Select the working set: the non-zero weights plus the largest KKT violators. If there are
        too many non-zero weights for one Hessian, rank by violation only so that none is starved.
        """
        nonzero = self.trial[:-1] != 0
        size = min(max(MIN_WORKING, 2 * nonzero.sum()), MAX_WORKING)
        if nonzero.sum() < 0.9 * size:
            violations = np.where(nonzero, np.inf, violations)
        candidates = np.flatnonzero(self.varying)
        return np.sort(
            candidates[np.argsort(-violations[candidates], kind="stable")[:size]]
        )
