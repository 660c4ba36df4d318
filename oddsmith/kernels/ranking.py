"""Count concordant positive-negative pairs in a sorted run of scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def count_pairs_by_group(
    counts: pa.RecordBatch, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> pa.RecordBatch:
    """Aggregate counts, which must be sorted by group and ``score``, to one row per group.

    Each row holds the minimum score, the totals of ``sum_cols``, and ``_wins``: the number of pairs
    of ``positives`` and ``negatives`` in which the positive scores higher. Ties count as half.
    """
    is_group_start = np.arange(len(counts)) == 0
    for name in group_cols:
        group_ids = (
            counts[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        is_group_start[1:] |= group_ids[1:] != group_ids[:-1]
    group_starts = np.flatnonzero(is_group_start)
    positives, negatives = (
        counts[name].to_numpy() for name in ("positives", "negatives")
    )
    preceding_negatives = negatives.cumsum() - negatives
    negatives_below = (
        preceding_negatives
        - preceding_negatives[group_starts][is_group_start.cumsum() - 1]
    )
    measures = {name: counts[name].to_numpy() for name in sum_cols}
    measures["_wins"] = positives * (negatives_below + negatives / 2)
    keys = {name: counts[name].take(group_starts) for name in (*group_cols, "score")}
    return pa.record_batch(
        keys | {name: np.add.reduceat(a, group_starts) for name, a in measures.items()}
    )
