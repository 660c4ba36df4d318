"""Partial dependence: predicted probabilities with each categorical attribute set to each level.

Blocks that do not involve the attribute contribute the same margin at every level. In the blocks
that do, levels differ only in their weights, so all levels are computed together.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from oddsmith.kernels.expansion import (
    CHUNK_ENTRIES,
    LayoutArrays,
    expand,
    compute_factors,
    compute_model_margins,
)
from oddsmith.kernels.loss import sigmoid

# A margin this large may include a sum that overflowed and was clipped.
MARGIN_OVERFLOW_THRESHOLD = 1e150


def _attribute_block_mask(
    geometry: LayoutArrays, attr_idx: int | np.ndarray
) -> np.ndarray:
    return (geometry.left == attr_idx) | (geometry.right == attr_idx)


def _baseline_margins(
    codes: np.ndarray, geometry: LayoutArrays, weights: np.ndarray, intercept: float
) -> dict[int, np.ndarray]:
    """For each categorical attribute, compute the margins with it set to its baseline level."""
    categorical_attrs = np.flatnonzero(~geometry.continuous)
    excludes_attr = ~_attribute_block_mask(geometry, categorical_attrs[:, None])
    numeric_mask = excludes_attr.all(axis=0)
    shared_margins = compute_model_margins(
        codes, geometry.only(numeric_mask), [(weights, intercept)]
    )
    margins = shared_margins.repeat(len(categorical_attrs), axis=0)
    categorical_layout = geometry.only(~numeric_mask)
    block_selector = excludes_attr[:, ~numeric_mask].astype(float)
    for chunk in categorical_layout.chunks(len(codes)):
        feature_indices, values = expand(codes[chunk], categorical_layout)
        values *= weights.take(feature_indices)
        margins[:, chunk] += block_selector @ values
    return dict(zip(categorical_attrs, margins))


def _level_weights(
    geometry: LayoutArrays, weights: np.ndarray, attr_idx: int, size: int
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Return the weights of a categorical attribute's blocks, with one column per level.

    ``slopes`` has one row per factor. ``interactions`` pairs each interacting categorical attribute
    with a weight table that has one row per level of that attribute. Baseline levels have weight 0.
    """
    slopes = np.zeros((len(geometry.continuous) + 1, size))
    interactions = []
    bounds = np.append(geometry.first_slot, geometry.width)
    for block in np.flatnonzero(_attribute_block_mask(geometry, attr_idx)):
        left = geometry.left[block]
        right = geometry.right[block]
        table = weights[bounds[block] : bounds[block + 1]].reshape(
            -1, geometry.stride[block]
        )
        other_idx, table = (right, table.T) if left == attr_idx else (left, table)
        if other_idx == attr_idx:
            # A level's interaction with itself is equivalent to its main effect.
            slopes[-1, 1:] += table.diagonal()
        elif other_idx == len(geometry.continuous) or geometry.continuous[other_idx]:
            slopes[other_idx, 1:] += table[0]
        else:
            padded = np.zeros((len(table) + 1, size))
            padded[1:, 1:] = table
            interactions.append((other_idx, padded))
    return slopes, interactions


def _overflow_safe_level_margins(
    codes: np.ndarray,
    geometry: LayoutArrays,
    weights: np.ndarray,
    intercept: float,
    attr_idx: int,
    size: int,
) -> np.ndarray:
    """Compute the margins at each level of an attribute using the slower, overflow-safe path."""
    block_mask, codes, margins = (
        _attribute_block_mask(geometry, attr_idx),
        codes.copy(),
        np.empty((size, len(codes))),
    )
    (base_margins,) = compute_model_margins(
        codes, geometry.only(~block_mask), [(weights, intercept)]
    )
    for level_idx in range(size):
        codes[:, attr_idx] = level_idx
        margins[level_idx] = compute_model_margins(
            codes, geometry.only(block_mask), [(weights, base_margins)]
        )
    return margins


def sum_probabilities_by_level(
    codes: np.ndarray,
    geometry: LayoutArrays,
    weights: np.ndarray,
    intercept: float,
    level_counts: Mapping[int, int],
) -> dict[int, np.ndarray]:
    """Sum the predicted probabilities of valid examples at each categorical attribute's levels.

    ``level_counts`` maps the index of every categorical attribute to its number of levels.
    """
    _, factors = compute_factors(codes, geometry)
    level_codes = {
        attr_idx: codes[:, attr_idx].astype(np.intp) for attr_idx in level_counts
    }
    sums = {attr_idx: np.zeros(size) for attr_idx, size in level_counts.items()}
    with np.errstate(over="ignore", invalid="ignore"):
        for attr_idx, baseline in _baseline_margins(
            codes, geometry, weights, intercept
        ).items():
            slopes, interactions = _level_weights(
                geometry, weights, attr_idx, level_counts[attr_idx]
            )
            chunk_size = max(CHUNK_ENTRIES // level_counts[attr_idx], 1)
            for start in range(0, len(codes), chunk_size):
                chunk = slice(start, start + chunk_size)
                margin_deltas = factors[:, chunk].T @ slopes
                for other_idx, table in interactions:
                    margin_deltas += table.take(level_codes[other_idx][chunk], axis=0)
                margins = np.add(baseline[chunk], margin_deltas.T, order="C")
                if (
                    overflow_mask := ~(np.abs(margins) < MARGIN_OVERFLOW_THRESHOLD).all(
                        axis=0
                    )
                ).any():
                    margins[:, overflow_mask] = _overflow_safe_level_margins(
                        codes[chunk][overflow_mask],
                        geometry,
                        weights,
                        intercept,
                        attr_idx,
                        level_counts[attr_idx],
                    )
                sums[attr_idx] += sigmoid(margins).sum(axis=1)
    return sums
