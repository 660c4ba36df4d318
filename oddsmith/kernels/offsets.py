"""Per-level weights (offsets) of a high-cardinality category, solved in the task with their rows.

Each row sets one indicator, so with the other weights fixed each level is a one-dimensional problem.
Solving these locally gives a profiled loss in the other weights only, so the size of the task's
result does not depend on the number of levels.
"""

from __future__ import annotations

import numpy as np

from oddsmith.kernels.expansion import LayoutArrays
from oddsmith.kernels.loss import (
    Batch,
    EvaluationPoint,
    iter_example_chunks,
    pack_loss_terms,
    compute_margins,
    sigmoid,
    compute_loss_derivatives,
    working_features,
)

# Curvature floor: if all offsets are non-zero, they absorb any intercept change and its step is unbounded.
MIN_CURVATURE_FRACTION = 0.01
# Approximating margins by their bin mean shifts a weight by about 1e-6 and the loss by its square.
BIN_WIDTH, LAST_BIN = 1 / 128, 50.0


def compute_offset_penalties(
    row_counts: np.ndarray, n_rows: int, penalty: float, is_fixed: np.ndarray
) -> np.ndarray:
    """Return each level's L1 penalty on the summed loss. It is infinite for levels fixed at zero."""
    std = np.sqrt(row_counts / n_rows * (n_rows - row_counts) / max(n_rows - 1, 1))
    return np.where(is_fixed, np.inf, penalty * n_rows * std)


def solve_offsets(batch: Batch, margin: np.ndarray) -> np.ndarray:
    """Return the optimal offset for each level, given each row's level index (``member``) and each
    level's L1 penalty (``cost``)."""
    level_idx = batch["member"]
    penalties = batch["cost"]
    sample_weight = batch["copies"]
    residual_sums = np.bincount(
        level_idx, sample_weight * (batch["label"] - sigmoid(margin))
    )
    active = np.abs(residual_sums) > penalties
    penalty_grad = np.copysign(np.where(active, penalties, 0), residual_sums)
    offsets = np.zeros(len(penalties))
    tolerance = 1e-11 * np.bincount(level_idx, sample_weight)
    for _ in range(100):
        prob = sigmoid(margin + offsets[level_idx])
        neg_grad = (
            np.bincount(level_idx, sample_weight * (batch["label"] - prob))
            - penalty_grad
        ) * active
        if (np.abs(neg_grad) < tolerance).all():
            break
        step = neg_grad / np.maximum(
            np.bincount(level_idx, sample_weight * prob * (1 - prob)), 1e-200
        )
        # Damp with log1p so that the Newton step on the log loss cannot overshoot.
        offsets += np.copysign(np.log1p(np.abs(step)), step)
    return offsets


def batch_margins(
    batch: Batch, point: EvaluationPoint, geometry: LayoutArrays
) -> np.ndarray:
    return np.concatenate(
        [
            compute_margins(chunk, point)
            for chunk in iter_example_chunks(batch, geometry)
        ]
    )


def aggregate_margin_bins(batch: Batch, margin: np.ndarray) -> dict[str, np.ndarray]:
    """Aggregate rows by margin bin, to solve the offset of a level that spans multiple batches."""
    bin_ids = np.rint(np.clip(margin, -LAST_BIN, LAST_BIN) / BIN_WIDTH).astype(np.int64)
    bins, inverse, row_counts = np.unique(
        bin_ids, return_inverse=True, return_counts=True
    )
    sums = {
        "labels": np.bincount(inverse, batch["label"]),
        "margins": np.bincount(inverse, margin),
    }
    return {"bin": bins, "rows": row_counts} | sums


def batch_offsets(
    batch: Batch, point: EvaluationPoint, geometry: LayoutArrays
) -> np.ndarray:
    """Return the batch's level offsets. A level split across batches has a precomputed ``offset``."""
    if batch.get("offset") is not None:
        return np.array([batch["offset"]])
    return solve_offsets(batch, batch_margins(batch, point, geometry))


def compute_profiled_loss_terms(
    batch: Batch, point: EvaluationPoint, geometry: LayoutArrays
) -> np.ndarray:
    """Compute the loss terms at the optimal offsets. The batch must be sorted by level."""
    offsets = batch_offsets(batch, point, geometry)
    cross_hessian = np.zeros((len(point.working) + 1, len(offsets)))
    terms, row_start = 0.0, 0
    for chunk in iter_example_chunks(batch, geometry):
        level_idx = batch["member"][row_start : row_start + len(chunk.label)]
        row_start += len(level_idx)
        margin = compute_margins(chunk, point) + offsets[level_idx]
        features = working_features(chunk, point, geometry)
        levels, starts = np.unique(level_idx, return_index=True)
        weighted = (
            features * compute_loss_derivatives(chunk.label, chunk.copies, margin)[1]
        )
        cross_hessian[:, levels] += np.add.reduceat(weighted, starts, axis=1)
        terms += pack_loss_terms(chunk, margin, features, geometry.width)

    # Schur complement: non-zero offsets adjust to the other weights, which reduces their curvature.
    active = (offsets != 0) & (cross_hessian[-1] > 0)
    schur_factor = cross_hessian[:, active] / np.sqrt(cross_hessian[-1, active])
    terms[-(len(cross_hessian) ** 2) :] -= (1 - MIN_CURVATURE_FRACTION) * (
        schur_factor @ schur_factor.T
    ).ravel()
    terms[0] += np.abs(offsets[active]) @ batch["cost"][active]
    return terms
