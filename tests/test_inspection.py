"""Test marginal effects and feature correlations against dense reference implementations."""

import numpy as np
import pytest

from oddsmith import census
from oddsmith.kernels import effects, expansion
from oddsmith.model import Model
from oddsmith.operators.encoding import encode_valid_rows
from oddsmith.operators.explanation import compute_level_effects
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.plans import features, inspection
from oddsmith.sources.descriptor import Field
from tests import dense


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_marginal_effects_match_counterfactual_predictions(spark, data_dir):
    model = census.load_latest_model(spark, data_dir)
    people = dense.read_people(data_dir)
    levels = model.layout.dictionary.leading
    known_mask = np.all(
        [people[name].isin(col_levels) for name, col_levels in levels.items()], axis=0
    )
    valid_rows = people[known_mask].dropna(subset=census.NUMERIC_COLUMNS)
    actual = {
        row[:2]: row for row in inspection.marginal_effects(spark, data_dir).collect()
    }
    assert set(actual) == {
        (name, level) for name, col_levels in levels.items() for level in col_levels
    }
    for name, col_levels in levels.items():
        x = dense.design(
            valid_rows.assign(**{name: col_levels[-1]}),
            levels,
            crossed=bool(model.layout.pairs),
        )
        mean, row = (
            dense.sigmoid(x @ model.weights + model.intercept).mean(),
            actual[name, col_levels[-1]],
        )
        assert row.level_records == (valid_rows[name] == col_levels[-1]).sum()
        assert row.mean_probability == pytest.approx(mean)
        assert row.effect == pytest.approx(
            mean - actual[name, col_levels[0]].mean_probability
        )


def make_random_model(
    level_counts: dict[str, int], pairs: list[str] | None = None
) -> Model:
    """Build a model with random weights, some zero, for numeric x, the categoricals and numeric y."""
    attributes = [
        Field("x", True),
        *(Field(name, False) for name in level_counts),
        Field("y", True),
    ]
    levels = {
        name: ["?", *(f"L{i}" for i in range(1, count))]
        for name, count in level_counts.items()
    }
    layout = Layout(attributes, LevelDictionary.of(levels)).crossed(pairs)
    rng = np.random.default_rng(3)
    return Model(
        layout, rng.normal(size=layout.width) * (rng.random(layout.width) < 0.8), -0.4
    )


@pytest.mark.parametrize(
    "pairs", [None, [], ["aa", "da", "ad", "ad", "ya", "xx", "bc"]]
)
@pytest.mark.parametrize(
    "numbers",
    [[0, -1.5, 0.25, 2], [0, 1, 1e10, -1e200, 1e308, -1e308, np.inf]],
    ids=["ordinary", "overflowing"],
)
def test_batched_level_scoring_matches_per_level_scoring(monkeypatch, pairs, numbers):
    monkeypatch.setattr(effects, "CHUNK_ENTRIES", 100)
    model = make_random_model({"a": 5, "b": 1, "c": 2, "d": 3}, pairs)
    rng = np.random.default_rng(4)
    geometry = model.layout.geometry
    level_counts = {1: 5, 2: 1, 3: 2, 4: 3}
    codes = rng.choice(numbers, (201, 6))
    codes[:, 1:5] = rng.integers(list(level_counts.values()), size=(201, 4))
    actual = effects.sum_probabilities_by_level(
        codes, geometry, model.weights, model.intercept, level_counts
    )
    for col_idx, num_levels in level_counts.items():
        uses_col = (geometry.left == col_idx) | (geometry.right == col_idx)
        modified_codes = codes.copy()
        base_margins = expansion.compute_model_margins(
            codes, geometry.only(~uses_col), [(model.weights, model.intercept)]
        )
        for level_idx in range(num_levels):
            modified_codes[:, col_idx] = level_idx
            margins = expansion.compute_model_margins(
                modified_codes,
                geometry.only(uses_col),
                [(model.weights, base_margins[0])],
            )
            assert actual[col_idx][level_idx] == pytest.approx(
                dense.sigmoid(margins).sum(), rel=1e-12
            )


def test_expand_call_count_is_independent_of_level_count(spark, monkeypatch):
    original_expand = expansion.expand
    call_count = spark.sparkContext.accumulator(0)

    def expand_spy(*args):
        call_count.add(1)
        return original_expand(*args)

    def count_expand_calls(num_levels: int) -> int:
        calls_before = call_count.value
        examples_df = spark.sql("SELECT array(0.5D, 1D, 2D) AS codes")
        assert (
            len(
                compute_level_effects(
                    examples_df, make_random_model({"a": num_levels})
                ).collect()
            )
            == num_levels
        )
        return call_count.value - calls_before

    monkeypatch.setattr(expansion, "expand", expand_spy)
    monkeypatch.setattr(effects, "expand", expand_spy)
    assert count_expand_calls(40) == count_expand_calls(2) > 0


def test_effects_include_duplicates_and_null_levels_but_skip_invalid_rows(spark):
    model = make_random_model({"a": 2})
    schema = "x double, a string, y double"
    valid_rows = [(1.0, None, 2.0), (1.0, None, 2.0), (0.0, "L1", -1.0)]
    invalid_rows = [(None, "L1", 1.0), (1.0, "", 1.0)]

    def collect_effects(rows: list[tuple]) -> list[tuple]:
        examples_df = encode_valid_rows(
            spark.createDataFrame(rows, schema), model.layout
        )
        return [
            row[2:]
            for row in sorted(compute_level_effects(examples_df, model).collect())
        ]

    x = np.array([[1.0], [1.0], [0.0]])
    y = np.array([[2.0], [2.0], [-1.0]])
    designs = [
        dense.with_crosses([x, np.full((3, 1), level_idx), y]) for level_idx in (0, 1)
    ]
    base_mean, level_mean = (
        dense.sigmoid(design @ model.weights + model.intercept).mean()
        for design in designs
    )
    expected = [(2, base_mean, 0), (1, level_mean, level_mean - base_mean)]
    assert collect_effects(valid_rows + invalid_rows) == [
        pytest.approx(row) for row in expected
    ]
    assert collect_effects(invalid_rows) == collect_effects([]) == [(0, None, None)] * 2


def test_finds_all_highly_correlated_feature_pairs(spark, data_dir):
    people = dense.read_people(data_dir)
    x = dense.design(dense.complete_rows(people, "train"), people, crossed=True)
    non_constant = np.flatnonzero(x.min(axis=0) < x.max(axis=0))
    corr = np.triu(np.corrcoef(x[:, non_constant].T), 1)
    expected = {
        (non_constant[a], non_constant[b]): corr[a, b]
        for a, b in np.argwhere(abs(corr) >= 0.95)
    }
    rows = features.correlated_features(spark, data_dir).collect()
    assert {row[:2]: row.correlation for row in rows} == pytest.approx(expected)
    assert all(row.shared_rows == x[:, list(row[:2])].all(axis=1).sum() for row in rows)
