"""Feature sums computed block by block directly from codes, without expanding the examples.

Terms are accumulated chunk by chunk, in the same order as for expanded rows. The order matters
because floating-point rounding determines how a weight is split between duplicate features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from oddsmith.kernels.expansion import LayoutArrays

# Features are computed in tiles of about this many entries so that they fit in the CPU cache.
TILE_ENTRIES = 12_000


class BlockEntries(NamedTuple):
    """One feature block for a set of examples, as a table indexed by chunk and category levels.

    ``cells`` holds each example's flat table index, and ``values`` the product of its numeric
    attributes (None if the block has none). Cells with no baseline level correspond to the block's
    feature indices, ``slots``.
    """

    slots: slice
    shape: tuple[int, ...]
    cells: np.ndarray
    values: np.ndarray | None

    def sum_by_slot(self, multipliers: np.ndarray) -> np.ndarray:
        table = np.bincount(self.cells, self._times(multipliers), math.prod(self.shape))
        return self._at_slots(table).reshape(self.shape[0], -1)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        if len(self.shape) == 1:
            return self._times(weights)
        table = np.zeros(math.prod(self.shape))
        feature_view = self._at_slots(table)
        feature_view[:] = weights.reshape(feature_view.shape[1:])
        return self._times(table.take(self.cells))

    def _times(self, multipliers: np.ndarray) -> np.ndarray:
        return multipliers if self.values is None else self.values * multipliers

    def _at_slots(self, table: np.ndarray) -> np.ndarray:
        return table.reshape(self.shape)[:, *[slice(1, None)] * (len(self.shape) - 1)]


class ChunkGroup:
    """A group of example ``chunks``, sized so that one block at a time fits in the CPU cache."""

    def __init__(self, codes: np.ndarray, geometry: LayoutArrays):
        self.geometry = geometry
        self.chunks = geometry.chunks(len(codes))
        self.columns = np.ones((codes.shape[1] + 1, len(codes)))
        self.columns[:-1] = codes.T
        self.blocks = list(self._blocks(np.arange(len(codes)) // self.chunks[0].stop))

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's dot product with ``weights``, skipping zero-weight blocks."""
        sums = np.zeros(self.columns.shape[1])
        for block in self.blocks:
            if (block_weights := weights[block.slots]).any():
                sums += block.weighted(block_weights)
        return sums

    def sum_by_slot(self, multipliers: np.ndarray) -> np.ndarray:
        """Sum feature values times per-example ``multipliers``, with shape (chunks, features)."""
        sums = np.empty((len(self.chunks), self.geometry.width))
        for block in self.blocks:
            sums[:, block.slots] = block.sum_by_slot(multipliers)
        return sums

    def products(
        self, feature_indices: np.ndarray, means: np.ndarray, scales: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each chunk's Gram matrix of the given centered features plus a final intercept.

        Each example's features are multiplied by its scale. Every feature is the product of two
        base features, which are computed once and reused.
        """
        geometry = self.geometry
        num_columns = len(self.columns)
        block_indices = (
            np.searchsorted(geometry.first_slot, feature_indices, side="right") - 1
        )
        factor_positions = np.divmod(
            feature_indices - geometry.first_slot[block_indices],
            geometry.stride[block_indices],
        )
        factor_keys = np.full((2, len(feature_indices) + 1), num_columns - 1)
        factor_keys[:, :-1] = np.multiply(factor_positions, num_columns) + (
            geometry.left[block_indices],
            geometry.right[block_indices],
        )
        unique_keys, inverse_indices = np.unique(
            factor_keys.ravel(), return_inverse=True
        )
        positions, attr_indices = np.divmod(unique_keys, num_columns)
        # Use one large buffer, which the allocator reuses for the next chunk group. Many smaller
        # ones would be released to the OS and then faulted back in page by page.
        buffer = np.empty((len(unique_keys) + len(feature_indices) + 1, len(scales)))
        base_features = buffer[: len(unique_keys)]
        scratch = buffer[len(unique_keys) :].ravel()
        self.columns.take(attr_indices, axis=0, out=base_features, mode="clip")
        for i in np.flatnonzero(np.append(~geometry.continuous, False)[attr_indices]):
            base_features[i] = base_features[i] == positions[i] + 1
        left, right = inverse_indices.reshape(2, -1)
        means = np.append(means, 0)[:, None]
        tile_size = TILE_ENTRIES // max(len(scales[self.chunks[0]]), 1) + 1
        for chunk in self.chunks:
            chunk_features = base_features[:, chunk].copy()
            chunk_scales = scales[chunk]
            dense = scratch[: len(left) * len(chunk_scales)].reshape(len(left), -1)
            for tile in (
                slice(start, start + tile_size)
                for start in range(0, len(left), tile_size)
            ):
                values = chunk_features.take(left[tile], axis=0)
                values *= chunk_features.take(right[tile], axis=0)
                values -= means[tile]
                np.multiply(values, chunk_scales, out=dense[tile])
            yield dense @ dense.T

    def _blocks(self, chunk_ids: np.ndarray) -> Iterator[BlockEntries]:
        geometry, columns = self.geometry, self.columns
        level_codes = {
            i: columns[i].astype(np.intp) for i in np.flatnonzero(~geometry.continuous)
        }
        numeric_values = {i: columns[i] for i in np.flatnonzero(geometry.continuous)}
        widths = np.diff(geometry.first_slot, append=geometry.width)
        block_specs = (
            geometry.left,
            geometry.right,
            geometry.stride,
            geometry.first_slot,
            widths,
        )
        cell_cache = {(): chunk_ids}
        for left, right, stride, offset, width in np.transpose(block_specs).tolist():
            shape = (len(self.chunks),)
            categorical_attrs = ()
            values = None
            for attr_idx, num_features in ((left, width // stride), (right, stride)):
                if attr_idx in level_codes:
                    shape = (*shape, num_features + 1)
                    categorical_attrs = (*categorical_attrs, attr_idx)
                    if categorical_attrs not in cell_cache:
                        cell_cache[categorical_attrs] = (
                            cell_cache[categorical_attrs[:-1]] * shape[-1]
                            + level_codes[attr_idx]
                        )
                elif attr_idx in numeric_values:
                    values = (
                        numeric_values[attr_idx]
                        if values is None
                        else values * numeric_values[attr_idx]
                    )
            yield BlockEntries(
                slice(offset, offset + width),
                shape,
                cell_cache[categorical_attrs],
                values,
            )
