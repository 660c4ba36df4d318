"""Test that fitted models minimise their training objective and perform well on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from oddsmith import census
from oddsmith.plans import fitting
from oddsmith.sources.models import load_model, read_latest_header
from oddsmith.sources.steps import StepLog
from oddsmith.sources.tables import table_path
from tests import dense


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_feature_idx(df) -> pd.DataFrame:
    return df.toPandas().set_index("feature_idx").sort_index()


def load_training_set(data_dir, crossed):
    people = dense.read_people(data_dir)
    train = dense.complete_rows(people, "train")
    return dense.design(train, people, crossed), train.label


def test_fit_logistic_converges_to_minimum_loss(spark, data_dir):
    x, y = load_training_set(data_dir, crossed=False)
    coefficients = collect_by_feature_idx(fitting.fit_logistic(spark, data_dir))
    weights = coefficients.weight.loc[0:].to_numpy()
    assert coefficients.feature.loc[-1] == "(intercept)"
    final_loss = dense.objective(x, y, weights, coefficients.weight.loc[-1], 1e-7)
    assert final_loss < dense.min_log_loss(x, y) + 1e-5
    assert not weights[x.min(axis=0) == x.max(axis=0)].any()


def test_loss_decreases_from_intercept_only_model_to_minimum(spark, small_dir):
    x, y = load_training_set(small_dir, crossed=False)
    history = fitting.loss_history(spark, small_dir).toPandas()
    assert list(history.iteration) == list(range(len(history)))
    assert history.loss.is_monotonic_decreasing
    assert history.loss.iloc[0] == pytest.approx(dense.min_log_loss(x[:, :0], y))
    assert 0 <= history.loss.iloc[-1] - dense.min_log_loss(x, y) < 1e-5


def test_explain_outcome_returns_ranked_sparse_optimal_weights(spark, data_dir):
    x, y = load_training_set(data_dir, crossed=True)
    ranked = collect_by_feature_idx(fitting.explain_outcome(spark, data_dir))
    intercept = dense.optimal_intercept(x, y, ranked.weight)
    assert dense.duality_gap(x, y, ranked.weight, intercept, 0.01) < 5e-4
    assert (ranked.weight == 0).mean() > 0.5
    sorted_by_weight = ranked.sort_values("weight", ascending=False, kind="stable")
    assert list(sorted_by_weight.weight_rank) == list(range(1, len(ranked) + 1))


def test_refit_uses_only_selected_features_without_shrinkage(spark, medium_dir):
    x, y = load_training_set(medium_dir, crossed=True)
    result = collect_by_feature_idx(fitting.select_and_refit(spark, medium_dir))
    features = result.loc[0:]
    intercept = result.loc[-1]
    assert dense.duality_gap(x, y, features.l1_weight, intercept.l1_weight, 0.01) < 5e-4
    assert intercept.selected and (features.selected == (features.l1_weight != 0)).all()
    assert not features.refit_weight[~features.selected].any()
    loss = dense.objective(x, y, features.refit_weight, intercept.refit_weight, 0)
    assert loss < dense.min_log_loss(x[:, features.selected], y) + 1e-5


def test_reloaded_model_scores_match_original(spark, medium_dir, tmp_path):
    scored = fitting.model_roundtrip(spark, medium_dir, str(tmp_path)).toPandas()
    test = dense.complete_rows(dense.read_people(medium_dir), "test")
    assert sorted(scored.record_id) == sorted(test.record_id)
    assert np.abs(scored.probability - scored.probability_before).max() <= 1e-12
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert dense.reference_roc_auc(scored.probability, scored.label) > 0.7


def test_fit_per_district_converges_for_each_district(spark, data_dir, tmp_path):
    people = dense.read_people(data_dir)
    summary = fitting.fit_per_district(spark, data_dir, str(tmp_path)).toPandas()
    summary = summary.set_index("district")
    saved_weights = pd.read_parquet(tmp_path / "weights")
    districts = dense.complete_rows(people, "train").groupby("district")
    assert sorted(summary.index) == sorted(districts.groups)
    for name, rows in districts:
        stats = summary.loc[name]
        coefficients = saved_weights[saved_weights.district == name].set_index(
            "feature_idx"
        )
        assert (stats.records, stats.positives) == (len(rows), rows.label.sum())
        if rows.label.nunique() == 1:
            assert (
                coefficients.empty
                and np.isnan(stats.objective)
                and np.isnan(stats.nonzero_weights)
            )
            continue
        x = dense.design(rows, people)
        model = (
            coefficients.weight.reindex(range(x.shape[1]), fill_value=0),
            coefficients.weight.loc[-1],
        )
        assert stats.nonzero_weights == np.count_nonzero(model[0])
        assert stats.objective == pytest.approx(
            dense.objective(x, rows.label, *model, 0.01)
        )
        assert dense.duality_gap(x, rows.label, *model, 0.01) < 1e-3


def test_one_hot_employer_features_maintain_auc(spark, medium_dir):
    people = dense.read_people(medium_dir)
    scored = fitting.fit_wide_employer(spark, medium_dir).toPandas()
    columns = [*census.ATTRIBUTE_NAMES, *census.GROUP_COLUMNS]
    assert set(scored.width) == {
        dense.design(people.head(0), people, False, columns).shape[1]
    }
    assert sorted(scored.record_id) == sorted(
        dense.complete_rows(people, "test").record_id
    )
    assert dense.reference_roc_auc(scored.probability, scored.label) > 0.77


def test_one_vs_rest_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    scored = fitting.one_vs_rest_occupation(spark, medium_dir, str(tmp_path)).toPandas()
    accuracy = (scored.predicted == scored.actual).mean()
    assert accuracy > scored.actual.value_counts(normalize=True).max() + 0.04
    assert "?" not in {*scored.actual, *scored.predicted}
    assert pd.read_parquet(tmp_path / "precision").precision[0] == pytest.approx(
        accuracy
    )


def test_interrupted_refit_resumes_from_checkpoint_and_saves_new_model(
    spark, small_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_save_arrays = StepLog.save_arrays

    def interrupt_at_fourth_pass(log, step, **arrays):
        if step == "pass-000003":
            raise InterruptedError
        original_save_arrays(log, step, **arrays)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StepLog, "save_arrays", interrupt_at_fourth_pass)
        fitting.refit_saved_model(spark, small_dir, output_dir)
    result = collect_by_feature_idx(
        fitting.refit_saved_model(spark, small_dir, output_dir)
    )

    (run_dir,) = map(str, tmp_path.glob("from-model-*-penalty-0.01"))
    progress = StepLog(spark, f"{run_dir}/progress")
    weights_before, weights_after = (
        progress.load_arrays(f"pass-00000{i}")["weights"] for i in (2, 3)
    )
    assert weights_before.any() and weights_after == pytest.approx(weights_before)

    old_model = census.load_latest_model(spark, small_dir)
    new_model_path = StepLog(spark, run_dir).finished()["model"]
    assert (
        read_latest_header(spark, new_model_path).model_id
        == read_latest_header(spark, small_dir).model_id + 1
    )
    assert list(result.old_weight) == [old_model.intercept, *old_model.weights]
    assert list(result.new_weight.loc[0:]) == list(
        load_model(spark, new_model_path).weights
    )

    levels = pd.read_parquet(table_path(small_dir, "saved_levels"))
    levels = (
        levels[levels.model_id == levels.model_id.max()]
        .groupby("col_name")["level"]
        .agg(list)
    )
    rows = dense.usable_submissions(
        dense.read_people(small_dir, "intake_records"), levels
    )
    x = dense.design(rows, levels, crossed=True)
    new_weights = result.new_weight
    assert (
        dense.duality_gap(x, rows.label, new_weights.loc[0:], new_weights.loc[-1], 0.01)
        < 5e-4
    )
