"""Expand per-attribute codes into one feature index (slot) and value per layout block."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Rows are expanded in chunks of about this many entries so that they fit in the CPU cache.
CHUNK_ENTRIES = 40_000
# With both factors scaled by this, no product of finite doubles overflows and 1 * 1 stays nonzero.
OVERFLOW_SCALE = 2.0**-520


class LayoutArrays(NamedTuple):
    """Array form of a layout. ``continuous`` is per attribute; the rest are per non-empty block."""

    continuous: np.ndarray
    left: np.ndarray
    right: np.ndarray
    stride: np.ndarray
    first_slot: np.ndarray
    width: int

    def only(self, block_mask: np.ndarray) -> LayoutArrays:
        """Restrict the layout to the selected blocks, preserving their feature indices."""
        return LayoutArrays(
            self.continuous, *(array[block_mask] for array in self[1:5]), self.width
        )

    def slots(self, block: int, positions: np.ndarray) -> np.ndarray:
        """Return each example's feature index in a block, given ``compute_factors`` positions."""
        left = positions[self.left[block]]
        right = positions[self.right[block]]
        return self.first_slot[block] + left * self.stride[block] + right

    def chunks(self, rows: int) -> list[slice]:
        # Per-feature sums cost O(width) for every chunk, so wide layouts use larger chunks.
        chunk_size = max(CHUNK_ENTRIES, self.width) // max(len(self.left), 1)
        return [
            slice(start, start + chunk_size)
            for start in range(0, max(rows, 1), chunk_size)
        ]


def codes_to_matrix(codes: pa.Array, geometry: LayoutArrays) -> np.ndarray:
    """Convert an Arrow column of codes to a matrix with one row per example. Nulls become NaN."""
    flat = codes.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(codes), len(geometry.continuous))


def batch_to_arrays(
    batch: pa.RecordBatch, geometry: LayoutArrays
) -> dict[str, np.ndarray]:
    """Convert a record batch to NumPy arrays keyed by column name, with ``codes`` as a matrix."""
    other_columns = {
        name: np.asarray(batch[name]) for name in batch.column_names if name != "codes"
    }
    return other_columns | {"codes": codes_to_matrix(batch["codes"], geometry)}


def valid_row_mask(codes: np.ndarray, geometry: LayoutArrays) -> np.ndarray:
    """Return a mask of the examples with no null numeric values and no unknown levels."""
    return (codes >= np.where(geometry.continuous, -np.inf, 0)).all(axis=1)


def compute_factors(
    codes: np.ndarray, geometry: LayoutArrays, unit: float = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each attribute's position within a block and its value factor, scaled by ``unit``.

    Both arrays have shape (attributes + 1, examples). The last row is the constant second factor
    of main-effect blocks.
    """
    factors = np.ones((codes.shape[1] + 1, len(codes)))
    factors[:-1] = codes.T
    categorical_attrs = np.flatnonzero(~geometry.continuous)
    positions = np.zeros(factors.shape, dtype=np.int64)
    positions[categorical_attrs] = np.maximum(factors[categorical_attrs] - 1, 0)
    factors[categorical_attrs] = factors[categorical_attrs] > 0
    factors *= unit
    return positions, factors


def expand(
    codes: np.ndarray, geometry: LayoutArrays, unit: float = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Expand codes into feature indices and values, each with shape (blocks, examples).

    Both factors of a value are scaled by ``unit``. A baseline level or a zero factor gives the
    value 0 and an arbitrary feature index within the block.
    """
    positions, factors = compute_factors(codes, geometry, unit)
    slots = positions[geometry.left]
    slots *= geometry.stride[:, None]
    slots += positions[geometry.right]
    slots += geometry.first_slot[:, None]
    values = factors[geometry.left]
    values *= factors[geometry.right]
    return slots, values


def map_codes(
    codes: pa.Array, geometry: LayoutArrays, convert: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Apply ``convert`` to an Arrow column of codes, one chunk of matrix rows at a time.

    The result is null for rows with a null numeric value or an unknown level.
    """
    matrix = codes_to_matrix(codes, geometry)
    results = pa.concat_arrays(
        [convert(matrix[chunk]) for chunk in geometry.chunks(len(matrix))]
    )
    is_valid = valid_row_mask(matrix, geometry)
    return (
        results
        if is_valid.all()
        else results.take(pa.array(np.arange(len(is_valid)), mask=~is_valid))
    )


def weighted_sum(
    slots: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each example's dot product with ``weights``, bit-identical for equal examples."""
    if slots.shape[1] == 1:
        # NumPy uses a different summation order for a single example than for several.
        return weighted_sum(slots.repeat(2, axis=1), values.repeat(2, axis=1), weights)[
            :1
        ]
    entry_weights = weights.take(slots)
    sums = np.einsum("be,be->e", entry_weights, values)
    if (nan_mask := np.isnan(sums)).any():
        # An interaction that overflows must contribute 0, not NaN, when its weight is 0.
        entry_weights = entry_weights[:, nan_mask]
        values = values[:, nan_mask]
        sums[nan_mask] = np.einsum(
            "be,be->e", entry_weights, np.where(entry_weights == 0, 0, values)
        )
    return sums


def compute_model_margins(
    codes: np.ndarray,
    geometry: LayoutArrays,
    models: Sequence[tuple[np.ndarray, float]],
) -> np.ndarray:
    """Compute margins with shape (models, examples) for a sequence of (weights, intercept) pairs.

    Examples whose interactions overflow are recomputed at a smaller scale to preserve magnitudes.
    """
    margins = np.empty((len(models), len(codes)))
    with np.errstate(over="ignore", invalid="ignore"):
        expanded = expand(codes, geometry)
        for margin, (weights, intercept) in zip(margins, models):
            sums = weighted_sum(*expanded, weights)
            if len(overflow_rows := np.flatnonzero(~np.isfinite(sums))):
                scaled_sums = weighted_sum(
                    *expand(codes[overflow_rows], geometry, OVERFLOW_SCALE), weights
                )
                sums[overflow_rows] = np.nan_to_num(
                    scaled_sums / OVERFLOW_SCALE / OVERFLOW_SCALE
                )
            margin[:] = sums + intercept
    return margins


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_lists(kept: np.ndarray, *matrices: np.ndarray) -> list[pa.ListArray]:
    """Convert each (entries, examples) matrix to per-example lists, masked by ``kept``."""
    offsets = pa.array(np.concatenate([[0], kept.sum(axis=0).cumsum()]), pa.int32())
    return [pa.ListArray.from_arrays(offsets, matrix.T[kept.T]) for matrix in matrices]
