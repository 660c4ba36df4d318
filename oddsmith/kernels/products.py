"""Sums of pairwise slot products, computed without enumerating each example's active slot pairs.

A block pair involves at most four attributes. The categorical ones determine which two slots an
example sets, and the numeric ones determine the product of the two values. Numeric products are
therefore aggregated by level combination first, and only the aggregates are mapped to slot pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from oddsmith.kernels.expansion import LayoutArrays, compute_factors

# Maximum number of sums by full level combination (64 MB) cached for reuse across block pairs.
MAX_BUFFERED_SUMS = 8_000_000

# Block pairs, keyed by the numeric attributes they multiply.
BlockPairsByNumerics = dict[tuple[int, ...], list[tuple[int, int]]]


def rebatch_matrices(
    matrices: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate matrices into batches of at least ``min_rows`` rows; the last may be smaller."""
    pending, n_rows = [], 0
    for matrix in matrices:
        pending.append(matrix)
        if (n_rows := n_rows + len(matrix)) >= min_rows:
            batch = np.concatenate(pending)
            pending = []
            n_rows = 0
            yield batch
    if n_rows:
        yield np.concatenate(pending)


def _group_block_pairs(
    geometry: LayoutArrays,
) -> dict[tuple[int, ...], BlockPairsByNumerics]:
    """Group all block pairs by their categorical attributes, then by their numeric attributes."""
    categoricals = set(np.flatnonzero(~geometry.continuous).tolist())
    numerics = set(np.flatnonzero(geometry.continuous).tolist())
    block_attrs = list(zip(geometry.left.tolist(), geometry.right.tolist()))
    groups = defaultdict(lambda: defaultdict(list))
    for a, b in combinations(range(len(block_attrs)), 2):
        attrs = sorted(block_attrs[a] + block_attrs[b])
        by_numerics = groups[tuple(sorted(categoricals.intersection(attrs)))]
        by_numerics[tuple(attr for attr in attrs if attr in numerics)].append((a, b))
    return groups


def _index_level_combinations(
    level_columns: Iterable[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's level combination id (below ``n_rows``) and one representative row per id."""
    group_ids = np.zeros(n_rows, dtype=np.int64)
    n_groups = 1
    for levels in level_columns:
        cardinality = int(levels.max()) + 1
        group_ids = group_ids * cardinality + levels.astype(np.int64)
        n_groups = n_groups * cardinality
        if n_groups > n_rows:
            unique_ids, group_ids = np.unique(group_ids, return_inverse=True)
            n_groups = len(unique_ids)
    representatives = np.full(n_groups, -1)
    representatives[group_ids] = np.arange(n_rows)
    return group_ids, representatives[representatives >= 0]


def compute_pair_sums(
    codes: np.ndarray, geometry: LayoutArrays
) -> Iterator[pa.RecordBatch]:
    """Yield one row per co-occurring slot pair ``a`` < ``b``, with the number of examples that set
    both (``x_count``) and the sum of the products of the two values (``x_sum``)."""
    columns = codes.T.copy()
    # Treat unknown levels as the baseline, which sets no slot.
    np.maximum(columns, 0, out=columns, where=~geometry.continuous[:, None])
    has_zeros = ~columns.all(axis=1)
    group_ids, group_rows = _index_level_combinations(
        columns[~geometry.continuous], len(codes)
    )
    levels, (positions, _) = columns[:, group_rows], compute_factors(
        codes[group_rows], geometry
    )

    @lru_cache(MAX_BUFFERED_SUMS // len(group_rows))
    def sum_by_group(numerics: tuple[int, ...], count_nonzero: bool) -> np.ndarray:
        """Sum the product of ``numerics``, or count its non-zeros, by full level combination."""
        factors = [
            columns[attr] != 0 if count_nonzero else columns[attr] for attr in numerics
        ]
        products = reduce(np.multiply, factors) if factors else None
        return np.bincount(group_ids, products)[group_ids[group_rows]]

    for categoricals, by_numerics in _group_block_pairs(geometry).items():
        key_levels = levels[list(categoricals)]
        cells, representatives = _index_level_combinations(key_levels, len(group_rows))
        representatives = representatives[key_levels[:, representatives].all(axis=0)]
        cell_positions, active_cells = (
            positions[:, representatives],
            cells[representatives],
        )
        counts, parts = {}, []
        for numerics, block_pairs in by_numerics.items():
            attrs_with_zeros = tuple(
                sorted({attr for attr in numerics if has_zeros[attr]})
            )
            if attrs_with_zeros not in counts:
                counts[attrs_with_zeros] = np.bincount(
                    cells, sum_by_group(attrs_with_zeros, True)
                )[active_cells]
            sums = np.bincount(cells, sum_by_group(numerics, False))[active_cells]
            for block_pair in block_pairs:
                slots = [geometry.slots(block, cell_positions) for block in block_pair]
                parts.append((*slots, counts[attrs_with_zeros].astype(np.int64), sums))
        pair_sums = dict(
            zip(("a", "b", "x_count", "x_sum"), map(np.concatenate, zip(*parts)))
        )
        yield pa.record_batch(pair_sums).filter(pair_sums["x_count"] > 0)
