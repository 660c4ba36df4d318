"""Property-based tests for the executor-side numerical kernels, over arbitrary feature layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmith.kernels import loss
from oddsmith.kernels.blocks import ChunkGroup
from oddsmith.kernels.expansion import expand, weighted_sum
from oddsmith.kernels.groups import fit_group
from oddsmith.kernels.loss import (
    batch_moments,
    compute_batch_loss_terms,
    standard_deviations,
    merge_moments,
)
from oddsmith.kernels.search import Optimizer, StoppingCriteria
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.sources.descriptor import Field
from tests import dense

# Level count per attribute, where 0 means numeric. The first attribute is always numeric.
LEVEL_COUNTS = st.lists(st.integers(0, 4), max_size=4).map(lambda counts: [0, *counts])
SEEDS = st.integers(0, 10**6)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


def make_crossed_examples(level_counts: list[int], seed: int, num_rows: int):
    """Return a crossed layout, a random batch for it, and the batch's dense feature matrix."""
    rng = np.random.default_rng(seed)
    fields = [Field(str(i), count == 0) for i, count in enumerate(level_counts)]
    levels = {str(i): "abcd"[:count] for i, count in enumerate(level_counts) if count}
    columns = [
        rng.integers(0 if count else -2, count or 3, num_rows) for count in level_counts
    ]
    blocks = [
        np.eye(count)[codes, 1:] if count else codes[:, None] * 1.0
        for codes, count in zip(columns, level_counts)
    ]
    batch = {
        "codes": np.array(columns, dtype=float).T,
        "label": np.append([0, 1], rng.random(num_rows - 2) < 0.4 + columns[0][2:] / 6),
        "copies": np.ones(num_rows),
    }
    return (
        Layout(fields, LevelDictionary.of(levels)).crossed(),
        batch,
        dense.with_crosses(blocks),
    )


def run_search(batch, layout, penalty):
    optimizer = Optimizer(batch_moments(batch, layout.geometry), penalty)
    while not optimizer.finished():
        optimizer.advance(
            compute_batch_loss_terms(batch, optimizer.probe(), layout.geometry)
        )
    return optimizer


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS)
def test_expansion_equals_outer_products(level_counts, seed):
    layout, batch, expected = make_crossed_examples(level_counts, seed, 12)
    slots, values = expand(batch["codes"], layout.geometry)
    actual = np.zeros((12, layout.width))
    actual[np.arange(12), slots] = values
    assert (actual == expected).all() and (np.diff(slots, axis=0) > 0).all()


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS, st.integers(1, 9))
def test_margin_is_independent_of_other_rows_in_batch(level_counts, seed, num_rows):
    layout, batch, _ = make_crossed_examples(level_counts, seed, 40)
    weights = np.random.default_rng(seed).normal(size=layout.width)
    full_margins = weighted_sum(*expand(batch["codes"], layout.geometry), weights)
    subset_margins = weighted_sum(
        *expand(batch["codes"][:num_rows], layout.geometry), weights
    )
    assert list(subset_margins) == list(full_margins[:num_rows])


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS, st.integers(1, 29))
def test_moments_are_independent_of_partitioning(level_counts, seed, split_idx):
    layout, batch, x = make_crossed_examples(level_counts, seed, 30)
    head_mask = np.arange(30) < split_idx
    partials = [
        batch_moments(batch | {"copies": mask}, layout.geometry)
        for mask in (head_mask, ~head_mask)
    ]
    merged = merge_moments(*partials)
    assert merged[1, :-1] == pytest.approx(x.mean(axis=0))
    assert standard_deviations(merged) == pytest.approx(x.std(axis=0, ddof=1))


@deterministic_settings
@given(st.floats(1e-9, 1e19), st.integers(1, 100_000))
def test_constant_feature_has_exactly_zero_stddev(value, num_rows):
    geometry = Layout([Field("x", True)], LevelDictionary.of({})).geometry
    copies = np.arange(num_rows) % 3 + 1
    batch = {
        "codes": np.full((num_rows, 1), value),
        "label": np.zeros(num_rows),
        "copies": copies,
    }
    assert standard_deviations(batch_moments(batch, geometry)) == 0


@deterministic_settings
@given(
    LEVEL_COUNTS, SEEDS, st.integers(3, 200), st.sampled_from([0, 1e-7, 1e-3, 1e-2, 1])
)
def test_fit_satisfies_optimality_conditions(level_counts, seed, num_rows, penalty):
    layout, batch, x = make_crossed_examples(level_counts, seed, num_rows)
    weights, intercept = run_search(batch, layout, penalty).best()
    nonzero_slots = np.flatnonzero(weights)
    stddev = x.std(axis=0, ddof=1)
    residual = dense.sigmoid(x @ weights + intercept) - batch["label"]
    gradient = (
        (x - x.mean(axis=0)).T
        @ residual
        / num_rows
        / np.where(stddev > 0, stddev, np.inf)
    )
    assert abs(residual.mean()) < 1e-5 and np.abs(gradient).max() < penalty + 1e-5
    assert gradient[nonzero_slots] == pytest.approx(
        -penalty * np.sign(weights[nonzero_slots]), abs=1e-5
    )


def test_unconverged_fit_raises_or_warns():
    layout, batch, _ = make_crossed_examples([0, 3, 4], 1, 200)
    with pytest.raises(RuntimeError, match="did not converge in 2 passes"):
        fit_group(batch, layout.geometry, 1e-3, StoppingCriteria(2))
    with pytest.warns(UserWarning, match="did not converge in 2 passes"):
        fit_group(
            batch, layout.geometry, 1e-3, StoppingCriteria(2, must_converge=False)
        )


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS, st.sampled_from([3, 50, 7000]))
def test_sparse_model_loss_terms_match_dense_reference(level_counts, seed, num_rows):
    layout, batch, x = make_crossed_examples(level_counts, seed, num_rows)
    rng = np.random.default_rng(seed)
    copies = np.arange(num_rows) % 3
    weights = rng.normal(size=layout.width) * (rng.random(layout.width) < 0.2)
    working_set = np.flatnonzero(rng.random(layout.width) < 0.5)
    point = loss.EvaluationPoint(
        weights, 0.3, working_set, x[:, working_set].mean(axis=0)
    )
    actual = compute_batch_loss_terms(
        batch | {"copies": copies}, point, layout.geometry
    )

    margin = x @ weights + 0.3
    ones = np.ones(num_rows)
    prob = dense.sigmoid(margin)
    residual = prob - batch["label"]
    curvature = (
        np.maximum(prob * (1 - prob), np.abs(residual) / loss.MAX_WORKING_RESIDUAL)
        * copies
    )
    centred = np.c_[x[:, working_set] - point.centres, ones]
    total_loss, gradient, hessian = loss.unpack_loss_terms(actual, point)
    assert total_loss == pytest.approx(
        (np.logaddexp(0, margin) - batch["label"] * margin) @ copies
    )
    assert np.allclose(gradient, (residual * copies) @ np.c_[x, ones])
    assert np.allclose(hessian, centred.T * curvature @ centred)


def test_margins_skip_zero_weight_blocks():
    layout, batch, x = make_crossed_examples([0, 3, 4, 0], 1, 2000)
    weights = np.eye(layout.width)[layout.blocks[1].first_slot]
    chunk_group = ChunkGroup(batch["codes"], layout.geometry)
    invalid_blocks = [
        block._replace(cells="unread", values="unread") for block in chunk_group.blocks
    ]
    chunk_group.blocks = [invalid_blocks[0], chunk_group.blocks[1], *invalid_blocks[2:]]
    assert (chunk_group.weighted_sum(weights) == x @ weights).all()


@deterministic_settings
@given(LEVEL_COUNTS, SEEDS, st.sampled_from([2, 50, 9000]))
def test_loss_terms_match_expanded_rows_exactly(level_counts, seed, num_rows):
    layout, batch, _ = make_crossed_examples(level_counts * 2, seed, num_rows)
    rng = np.random.default_rng(seed)
    geometry = layout.geometry
    batch["codes"][:, geometry.continuous] *= rng.random((num_rows, 1))
    batch["copies"] = np.arange(num_rows) % 3
    weights = rng.normal(size=layout.width) * (rng.random(layout.width) < 0.2)
    working_set = np.flatnonzero(rng.random(layout.width) < 0.2)
    point = loss.EvaluationPoint(
        weights, 0.3, working_set, rng.random(len(working_set))
    )
    expected = 0.0
    for chunk in loss.iter_example_chunks(batch, geometry):
        features = loss.working_features(chunk, point, geometry)
        expected += loss.pack_loss_terms(
            chunk, loss.compute_margins(chunk, point), features, layout.width
        )
    assert (compute_batch_loss_terms(batch, point, geometry) == expected).all()
