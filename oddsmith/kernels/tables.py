"""Compute the log loss and its gradient using lookup tables that each cover many blocks.

Blocks that multiply the same numeric attributes sum their weights into a table with one cell per
level combination. Each example then costs one lookup per table instead of one per block. The tables
depend only on the layout, so this holds whichever level combinations occur in the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from oddsmith.kernels.expansion import LayoutArrays
from oddsmith.kernels.loss import Batch, batch_moments

# Size limit for a table shared by several blocks, so that it fits in the CPU cache.
MAX_TABLE_CELLS = 8_192

# A columnar batch: one code array per attribute, the labels, and the sample weights of each fit.
CompactBatch = tuple[list[np.ndarray], np.ndarray, dict[str, np.ndarray]]


def _downcast(values: np.ndarray) -> np.ndarray:
    """Losslessly cast to the smallest of uint8, uint16 and int32, or return the input unchanged."""
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.uint8, np.uint16, np.int32))
        return next(
            (candidate for candidate in candidates if (candidate == values).all()),
            values,
        )


def compact_batch(batch: Batch, flags: Iterable[str]) -> CompactBatch:
    sample_weights = {flag: _downcast(batch["copies"] * batch[flag]) for flag in flags}
    return (
        [*map(_downcast, batch["codes"].T.copy())],
        _downcast(batch["label"]),
        sample_weights,
    )


def moments_by_fit(
    batch: CompactBatch, geometry: LayoutArrays
) -> dict[str, np.ndarray]:
    """Compute ``batch_moments`` for each fit with rows in the batch, reusing them for identical rows."""
    columns, label, sample_weights = batch
    rows = {"codes": np.array(columns, dtype=float).T, "label": label}
    moments = {}
    for flag, sample_weight in sample_weights.items():
        if matches := [
            other
            for other in moments
            if np.array_equal(sample_weights[other], sample_weight)
        ]:
            moments[flag] = moments[matches[0]]
        elif sample_weight.any():
            moments[flag] = batch_moments(rows | {"copies": sample_weight}, geometry)
    return moments


class BlockTable(NamedTuple):
    """Lookup table for ``blocks`` that multiply ``numbers``; ``levels`` holds category cardinalities."""

    numbers: tuple[int, ...]
    levels: dict[int, int]
    blocks: list[int]

    @property
    def shape(self) -> tuple[int, ...]:
        return tuple(self.levels.values())

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    def cells(self, columns: list[np.ndarray]) -> np.ndarray:
        cells = np.zeros(len(columns[0]), np.min_scalar_type(self.size))
        for attr, cardinality in self.levels.items():
            cells *= cardinality
            cells += columns[attr].astype(cells.dtype)
        return cells.astype(np.intp)

    def slots(self, geometry: LayoutArrays) -> Iterator[np.ndarray]:
        """Yield each block's slot indices along its own axes. Baselines map to the layout width."""
        grids = dict(zip(self.levels, np.indices(self.shape, sparse=True)))
        for block in self.blocks:
            left, right = (
                grids.get(attrs[block], 1) - 1
                for attrs in (geometry.left, geometry.right)
            )
            slots = geometry.first_slot[block] + left * geometry.stride[block] + right
            slots = np.where((left < 0) | (right < 0), geometry.width, slots)
            yield np.array(slots, ndmin=len(grids))


def build_block_tables(geometry: LayoutArrays) -> list[BlockTable]:
    """Greedily assign each block to the table needing the fewest new categories, or to a new one."""
    is_numeric = dict(enumerate(geometry.continuous))
    widths = np.diff(geometry.first_slot, append=geometry.width)
    block_specs = np.transpose(
        [geometry.left, geometry.right, geometry.stride, widths]
    ).tolist()
    tables: list[BlockTable] = []
    for block, (left, right, stride, width) in enumerate(block_specs):
        factors = [(left, width // stride), (right, stride)][
            : 1 + (right in is_numeric)
        ]
        numerics = tuple(sorted(attr for attr, _ in factors if is_numeric[attr]))
        levels = {
            attr: n_slots + 1 for attr, n_slots in factors if not is_numeric[attr]
        }
        candidates = [
            table
            for table in tables
            if table.numbers == numerics
            and math.prod((table.levels | levels).values()) <= MAX_TABLE_CELLS
        ]
        if not candidates:
            tables.append(BlockTable(numerics, {}, []))
        table = min(
            candidates or tables[-1:],
            key=lambda table: len(levels.keys() - table.levels),
        )
        table.levels.update(levels)
        table.blocks.append(block)
    return tables


class _TableEntries(NamedTuple):
    """The batch ``rows`` that contribute to a table, with their ``cells`` and optional ``values``."""

    rows: np.ndarray | slice
    cells: np.ndarray
    values: np.ndarray | None

    def times(self, multipliers: np.ndarray) -> np.ndarray:
        return multipliers if self.values is None else self.values * multipliers


class _Design:
    """A layout split into categorical lookup ``tables`` and purely numeric ``products``."""

    def __init__(self, geometry: LayoutArrays):
        all_tables = build_block_tables(geometry)
        self.width = geometry.width
        self.tables = [table for table in all_tables if table.levels]
        self.slots = [list(table.slots(geometry)) for table in self.tables]
        self.numbers = np.flatnonzero(geometry.continuous)
        self.products = {
            geometry.first_slot[block]: table.numbers
            for table in all_tables
            for block in table.blocks
            if not table.levels
        }

    def features(
        self, columns: list[np.ndarray]
    ) -> tuple[list[_TableEntries], np.ndarray]:
        """Return a batch's entries for each table, and a matrix with one row per numeric product."""
        factors = {(): (slice(None), None)}
        numeric_columns = {attr: columns[attr].astype(float) for attr in self.numbers}
        for attr, values in numeric_columns.items():
            is_sparse = 2 * np.count_nonzero(columns[attr]) < len(values)
            rows = np.flatnonzero(columns[attr] != 0) if is_sparse else slice(None)
            factors[(attr,)] = rows, values[rows]
        cells, entries = {}, []
        for table in self.tables:
            if (categoricals := tuple(table.levels)) not in cells:
                cells[categoricals] = table.cells(columns)
            rows, values = factors[table.numbers]
            entries.append(_TableEntries(rows, cells[categoricals][rows], values))
        products = np.empty((len(self.products), len(columns[0])))
        for product, (first, *rest) in zip(products, self.products.values()):
            np.multiply(
                numeric_columns[first],
                numeric_columns[rest[0]] if rest else 1,
                out=product,
            )
        return entries, products


class _LossAccumulator:
    """Holds one model's per-cell weights and accumulates its loss and gradient."""

    def __init__(self, line: np.ndarray, design: _Design):
        self.design, self.intercept = design, line[-1]
        self.product_weights = line[list(design.products)]
        weights = np.append(line[:-1], 0)
        self.weights = []
        for table, slots in zip(design.tables, design.slots):
            self.weights.append(
                sum(weights[block_slots] for block_slots in slots).reshape(table.size)
            )
        self.slopes = [np.zeros(table.size) for table in design.tables]
        self.loss = self.slope = self.product_slopes = 0.0

    def add(
        self,
        entries: list[_TableEntries],
        products: np.ndarray,
        label: np.ndarray,
        sample_weight: np.ndarray,
    ) -> None:
        margin = self.product_weights @ products + self.intercept
        for weights, entry in zip(self.weights, entries):
            margin[entry.rows] += entry.times(weights.take(entry.cells, mode="wrap"))
        odds = np.exp(-np.abs(margin))
        self.loss += (
            np.log1p(odds) - np.minimum(margin, 0) + (1 - label) * margin
        ) @ sample_weight
        margin_grad = sample_weight * (
            np.maximum(odds, margin > 0) / (1 + odds) - label
        )
        self.slope += margin_grad.sum()
        self.product_slopes += products @ margin_grad
        for cell_grads, entry in zip(self.slopes, entries):
            cell_grads += np.bincount(
                entry.cells, entry.times(margin_grad[entry.rows]), len(cell_grads)
            )

    def total(self) -> np.ndarray:
        design = self.design
        gradient = np.zeros(design.width + 1)
        gradient[list(design.products)] = self.product_slopes
        for table, slots, cell_grads in zip(design.tables, design.slots, self.slopes):
            for block_slots in slots:
                sum_axes = tuple(
                    axis for axis, size in enumerate(block_slots.shape) if size == 1
                )
                gradient[block_slots] = cell_grads.reshape(table.shape).sum(
                    sum_axes, keepdims=True
                )
        return np.concatenate([[self.loss], gradient[:-1], [self.slope]])


def compute_loss_terms_by_model(
    batches: Iterable[CompactBatch],
    coefs_by_model: Mapping[str, np.ndarray],
    geometry: LayoutArrays,
) -> dict[str, np.ndarray]:
    """Return each model's summed loss followed by its gradient. The intercept is the last coefficient."""
    design = _Design(geometry)
    accumulators = {
        flag: _LossAccumulator(coefs, design) for flag, coefs in coefs_by_model.items()
    }
    for columns, label, sample_weights in batches:
        examples = *design.features(columns), label.astype(float)
        for flag, acc in accumulators.items():
            acc.add(*examples, sample_weights[flag].astype(float))
    return {flag: acc.total() for flag, acc in accumulators.items()}
