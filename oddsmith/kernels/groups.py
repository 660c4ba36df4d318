"""Local model fitting for groups small enough to be processed in a single task."""

from __future__ import annotations

import numpy as np

from oddsmith.kernels.expansion import LayoutArrays
from oddsmith.kernels.loss import Batch, batch_moments, compute_batch_loss_terms
from oddsmith.kernels.search import UNTIL_CONVERGED, Optimizer, StoppingCriteria


def to_sparse_fit(objective: float, weights: np.ndarray, intercept: float) -> tuple:
    """Return the objective, the intercept, and the indices and values of the nonzero weights."""
    nonzero_indices = np.flatnonzero(weights)
    return (
        objective,
        intercept,
        nonzero_indices.tolist(),
        weights[nonzero_indices].tolist(),
    )


def fit_group(
    batch: Batch,
    geometry: LayoutArrays,
    penalty: float,
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> tuple:
    optimizer = Optimizer(batch_moments(batch, geometry), penalty, stop=stop)
    while not optimizer.finished():
        optimizer.advance(compute_batch_loss_terms(batch, optimizer.probe(), geometry))
    return to_sparse_fit(optimizer.losses[-1], *optimizer.best())
