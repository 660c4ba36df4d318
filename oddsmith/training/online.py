"""Online learning that updates a model batch by batch without revisiting earlier data.

The loss of earlier batches is approximated by a quadratic around the current weights, which serves
as the prior for the next batch (online Laplace approximation; Chapelle and Li, 2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.kernels.loss import EvaluationPoint, unpack_loss_terms
from oddsmith.kernels.search import MAX_ITERATIONS, MAX_WORKING
from oddsmith.kernels.views import all_rows
from oddsmith.model import Model
from oddsmith.operators.layout import Layout
from oddsmith.training.trainer import Trainer, trainer_for

# A weak zero-mean prior keeps weights finite while a level has been seen with only one class.
PRIOR_PRECISION = 0.1
# An update has converged once the next step is smaller than the weights' posterior uncertainty.
CONVERGENCE_TOLERANCE = 1.0


def require_online_width(layout: Layout) -> None:
    if layout.width > MAX_WORKING:
        raise ValueError(
            f"Online learning takes at most {MAX_WORKING} slots: {layout.width}"
        )


class Posterior(NamedTuple):
    """Coefficients (intercept last) and their precision matrix, the Hessian of the cumulative loss.

    Both apply to features centred on ``centres``, the first batch's means, so that values far from
    0 do not make the intercept ill-conditioned.
    """

    coefficients: np.ndarray
    precision: np.ndarray
    centres: np.ndarray
    examples_seen: int

    @classmethod
    def blank(cls, layout: Layout) -> Posterior:
        require_online_width(layout)
        size = layout.width + 1
        return cls(
            np.zeros(size), PRIOR_PRECISION * np.eye(size), np.zeros(layout.width), 0
        )

    def model(self, layout: Layout) -> Model:
        weights = self.coefficients[:-1]
        return Model(
            layout, weights, float(self.coefficients[-1] - weights @ self.centres)
        )


def _posterior_objective(
    prior: Posterior, candidate: np.ndarray, trainer: Trainer
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the combined batch and prior loss at ``candidate``, with its gradient and Hessian."""
    model = prior._replace(coefficients=candidate).model(trainer.layout)
    eval_point = EvaluationPoint(
        model.weights, model.intercept, np.arange(len(model.weights)), prior.centres
    )
    loss, gradient, hessian = unpack_loss_terms(
        trainer.terms({0: (all_rows, eval_point)})[0], eval_point
    )
    centred_gradient = gradient - np.append(prior.centres, 0) * gradient[-1]
    delta = candidate - prior.coefficients
    prior_gradient = prior.precision @ delta
    return (
        loss + prior_gradient @ delta / 2,
        centred_gradient + prior_gradient,
        hessian + prior.precision,
    )


def update_posterior(
    prior: Posterior, examples: DataFrame, layout: Layout
) -> Posterior:
    """Return the posterior after a batch of ``codes`` and ``label``, which may be single-class."""
    with trainer_for(examples, layout) as trainer:
        moments = trainer.moments({0: all_rows})
        if not moments:
            return prior
        counts, means, _ = moments[0]
        if not prior.examples_seen:
            prior = prior._replace(centres=means[:-1])
        coefficients, best_loss = prior.coefficients, np.inf
        step = np.zeros_like(coefficients)
        for _ in range(MAX_ITERATIONS):
            loss, gradient, hessian = _posterior_objective(
                prior, coefficients + step, trainer
            )
            if loss > best_loss:
                step /= 3
                continue
            coefficients, best_loss, precision = coefficients + step, loss, hessian
            step = -np.linalg.solve(hessian, gradient)
            if -step @ gradient < CONVERGENCE_TOLERANCE:
                break
    return Posterior(
        coefficients + step,
        precision,
        prior.centres,
        prior.examples_seen + int(counts[0]),
    )
