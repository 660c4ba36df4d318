"""Aggregates over labeled examples: feature moments, and the log loss with its derivatives.

Each task computes partial aggregates for its own rows, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np

from oddsmith.kernels.blocks import ChunkGroup
from oddsmith.kernels.expansion import LayoutArrays, expand, weighted_sum

# Cap on an example's working residual, the margin change it implies in one Newton step. Without the
# cap, a rare, poorly predicted level has almost no curvature and the step overshoots.
MAX_WORKING_RESIDUAL = 6.0
# Process each block about this many rows at a time to amortize NumPy call overhead.
CHUNK_GROUP_ROWS = 5_200

Batch = Mapping[str, np.ndarray]


class ExampleChunk(NamedTuple):
    """Expanded rows. Each represents ``copies`` examples, with positive fraction ``label``."""

    slots: np.ndarray
    values: np.ndarray
    label: np.ndarray
    copies: np.ndarray

    def sum_by_slot(self, terms: np.ndarray, width: int) -> np.ndarray:
        terms = np.broadcast_to(terms, self.slots.shape)
        return np.bincount(self.slots.ravel(), terms.ravel(), minlength=width)


class EvaluationPoint(NamedTuple):
    """Model parameters to evaluate, with the Hessian's ``working`` set of features and means."""

    weights: np.ndarray
    intercept: float
    working: np.ndarray
    centres: np.ndarray


def iter_example_chunks(batch: Batch, geometry: LayoutArrays) -> Iterator[ExampleChunk]:
    """Expand a batch of ``codes``, ``label`` and ``copies`` in chunks, skipping zero-copy rows."""
    nonzero_rows = np.flatnonzero(batch["copies"])
    for chunk in geometry.chunks(len(nonzero_rows)):
        row_indices = nonzero_rows[chunk]
        label, sample_weight = (
            batch[name][row_indices].astype(float) for name in ("label", "copies")
        )
        yield ExampleChunk(
            *expand(batch["codes"][row_indices], geometry), label, sample_weight
        )


def _compute_moments(examples: ExampleChunk, width: int) -> np.ndarray:
    count = examples.copies.sum()
    mean = examples.sum_by_slot(examples.values * examples.copies, width) / count
    deltas = examples.values - mean.take(examples.slots)
    implicit_zeros = count - examples.sum_by_slot(examples.copies, width)
    sum_squares = (
        examples.sum_by_slot(deltas * deltas * examples.copies, width)
        + implicit_zeros * mean**2
    )
    # Correct for rounding error in the first-pass mean so constant features get exactly 0 variance.
    error = (
        examples.sum_by_slot(deltas * examples.copies, width) - implicit_zeros * mean
    ) / count
    mean = mean + error
    sum_squares = np.maximum(sum_squares - count * error**2, 0)
    positive_rate = examples.label @ examples.copies / count
    return np.array(
        [
            np.full(width + 1, count),
            np.append(mean, positive_rate),
            np.append(sum_squares, 0),
        ]
    )


def merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of examples (Chan, Golub and LeVeque, 1979)."""
    count = one[0] + other[0]
    delta = other[1] - one[1]
    fraction = other[0] / count
    return np.array(
        [
            count,
            one[1] + delta * fraction,
            one[2] + other[2] + delta**2 * one[0] * fraction,
        ]
    )


def batch_moments(batch: Batch, geometry: LayoutArrays) -> np.ndarray:
    """Compute the count, mean and sum of squared deviations as three rows.

    There is one column per feature, followed by one for the label.
    """
    chunks = iter_example_chunks(batch, geometry)
    return reduce(
        merge_moments, (_compute_moments(chunk, geometry.width) for chunk in chunks)
    )


def standard_deviations(moments: np.ndarray) -> np.ndarray:
    return np.sqrt(moments[2, :-1] / max(moments[0, -1] - 1, 1))


def get_class_counts(moments: np.ndarray | None) -> tuple[int, int]:
    """Return the positive and negative example counts, or (0, 0) if ``moments`` is None."""
    count, positive_rate = (0, 0) if moments is None else moments[:2, -1]
    return int(np.rint(count * positive_rate)), int(
        np.rint(count * (1 - positive_rate))
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def compute_margins(examples: ExampleChunk, point: EvaluationPoint) -> np.ndarray:
    return (
        weighted_sum(examples.slots, examples.values, point.weights) + point.intercept
    )


def compute_loss_derivatives(
    label: np.ndarray, sample_weight: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's first and safeguarded second loss derivative with respect to margin."""
    probability = sigmoid(margin)
    error = probability - label
    curvature = np.maximum(
        probability * (1 - probability), np.abs(error) / MAX_WORKING_RESIDUAL
    )
    return error * sample_weight, curvature * sample_weight


def working_features(
    examples: ExampleChunk, point: EvaluationPoint, geometry: LayoutArrays
) -> np.ndarray:
    """Build a matrix with a row per centered working-set feature and a final intercept row."""
    block_indices = (
        np.searchsorted(geometry.first_slot, point.working, side="right") - 1
    )
    dense = np.ones((len(block_indices) + 1, len(examples.label)))
    is_set = examples.slots[block_indices] == point.working[:, None]
    np.multiply(examples.values[block_indices], is_set, out=dense[:-1])
    dense[:-1] -= point.centres[:, None]
    return dense


def pack_loss_terms(
    examples: ExampleChunk, margin: np.ndarray, features: np.ndarray, width: int
) -> np.ndarray:
    """Compute the total loss, gradient (intercept last) and Hessian, packed into one vector."""
    margin_grad, curvature = compute_loss_derivatives(
        examples.label, examples.copies, margin
    )
    loss = (np.logaddexp(0, margin) - examples.label * margin) @ examples.copies
    gradient = examples.sum_by_slot(examples.values * margin_grad, width)
    features *= np.sqrt(curvature)
    return np.concatenate(
        [[loss], gradient, [margin_grad.sum()], (features @ features.T).ravel()]
    )


def compute_batch_loss_terms(
    batch: Batch, point: EvaluationPoint, geometry: LayoutArrays
) -> np.ndarray:
    """Compute the sum of ``pack_loss_terms`` over a batch's chunks without expanding them."""
    terms = np.zeros(geometry.width + 2 + (len(point.working) + 1) ** 2)
    _, gradient, hessian = unpack_loss_terms(terms, point)
    nonzero_rows = np.flatnonzero(batch["copies"])
    chunks = geometry.chunks(len(nonzero_rows))
    for group_chunks in batched(chunks, CHUNK_GROUP_ROWS // chunks[0].stop + 1):
        row_indices = nonzero_rows[group_chunks[0].start : group_chunks[-1].stop]
        label, sample_weight = (
            batch[name][row_indices].astype(float) for name in ("label", "copies")
        )
        group = ChunkGroup(batch["codes"].take(row_indices, axis=0), geometry)
        margin = group.weighted_sum(point.weights) + point.intercept
        margin_grad, curvature = compute_loss_derivatives(label, sample_weight, margin)
        losses = np.logaddexp(0, margin) - label * margin
        for chunk, chunk_gradient in zip(group.chunks, group.sum_by_slot(margin_grad)):
            terms[0] += losses[chunk] @ sample_weight[chunk]
            gradient[:-1] += chunk_gradient
            gradient[-1] += margin_grad[chunk].sum()
        for chunk_hessian in group.products(
            point.working, point.centres, np.sqrt(curvature)
        ):
            hessian += chunk_hessian
    return terms


def unpack_loss_terms(
    terms: np.ndarray, point: EvaluationPoint
) -> tuple[float, np.ndarray, np.ndarray]:
    """Split a vector from ``pack_loss_terms`` into the loss, gradient and Hessian."""
    hessian_dim = len(point.working) + 1
    gradient_end = len(point.weights) + 2
    return (
        terms[0],
        terms[1:gradient_end],
        terms[gradient_end:].reshape(hessian_dim, hessian_dim),
    )
