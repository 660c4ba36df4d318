"""Test pairwise feature product sums against a dense reference implementation."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from oddsmith.frames import create_df_from_columns
from oddsmith.kernels.products import compute_pair_sums, rebatch_matrices
from oddsmith.training import correlation
from tests.test_kernels import (
    LEVEL_COUNTS,
    SEEDS,
    make_crossed_examples,
    deterministic_settings,
)


def expected_shared_products(x: np.ndarray) -> list[tuple]:
    is_nonzero = (x != 0) * 1.0
    counts = np.triu(is_nonzero.T @ is_nonzero, 1)
    sums = x.T @ x
    return [(a, b, counts[a, b], sums[a, b]) for a, b in np.argwhere(counts)]


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS, st.integers(2, 60))
def test_pair_sums_match_dense_products(level_counts, seed, num_rows):
    layout, batch, x = make_crossed_examples(level_counts, seed, num_rows)
    result_batches = compute_pair_sums(batch["codes"], layout.geometry)
    actual = [
        tuple(row.values())
        for result_batch in result_batches
        for row in result_batch.to_pylist()
    ]
    assert sorted(actual) == expected_shared_products(x)


def test_rebatching_preserves_all_rows():
    batches = rebatch_matrices(np.arange(10).reshape(5, 2), 3)
    assert [list(batch) for batch in batches] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_partition_emits_each_pair_once_across_batches(spark):
    layout, batch, x = make_crossed_examples([0, 3, 4, 0], 1, 25_000)
    examples_df = create_df_from_columns(
        spark, [batch["codes"].tolist()], "codes array<double>"
    )
    actual = correlation._pairwise_product_sums(
        examples_df.coalesce(1), layout
    ).collect()
    assert sorted(actual) == expected_shared_products(x)
