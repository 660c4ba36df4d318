import numpy as np
import pytest

from oddsmith.plans import tuning
from oddsmith.sources.models import load_model
from oddsmith.sources.steps import StepLog
from tests import dense


def test_resumed_sweep_fits_only_missing_penalties(
    spark, medium_dir, tmp_path, monkeypatch
):
    steps = StepLog(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(tuning, "SWEEP_PENALTIES", (1e-2,))
        tuning.reg_sweep(spark, medium_dir, steps.folder)
    sweep = (
        tuning.reg_sweep(spark, medium_dir, steps.folder)
        .toPandas()
        .set_index("penalty")
    )
    assert len(list(tmp_path.glob("penalty-*"))) == len(sweep) == 6
    assert sweep.nonzero_weights.idxmin() == 1e-2
    assert sweep.auc.min() > 0.7 and sweep.auc[1e-2] > 0.8

    people = dense.read_people(medium_dir)
    test = dense.complete_rows(people, "test")
    row = sweep.loc[1e-4]
    model = load_model(spark, steps.finished()["penalty-0.0001"] + "/model")
    margin = dense.design(test, people, crossed=True) @ model.weights + model.intercept
    assert (row.train_rows, row.test_rows) == (
        len(dense.complete_rows(people, "train")),
        len(test),
    )
    assert row.tp == ((margin > 0) & (test.label == 1)).sum()
    assert row.auc == pytest.approx(
        dense.reference_roc_auc(margin, test.label), abs=1e-6
    )


def test_resumed_sweep_rejects_different_input(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tuning, "SWEEP_PENALTIES", (1.0,))
    tuning.reg_sweep(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        tuning.reg_sweep(spark, medium_dir, str(tmp_path))


def test_cross_validation_selects_highest_mean_auc(spark, medium_dir):
    folds = tuning.cross_validate_penalty(spark, medium_dir).toPandas()
    by_penalty = folds.groupby("penalty")
    total_rows = len(dense.complete_rows(dense.read_people(medium_dir), "train"))
    assert set(by_penalty.held_out_rows.sum()) == set(folds.total_rows) == {total_rows}
    assert (folds.groupby("fold").held_out_rows.nunique() == 1).all()
    assert np.allclose(folds.mean_auc, by_penalty.auc.transform("mean"))
    assert list(folds[folds.chosen].penalty) == [by_penalty.auc.mean().idxmax()] * 3
    assert folds.mean_auc.max() > 0.8


def test_feature_crosses_improve_objective_and_auc(spark, medium_dir):
    result = tuning.compare_crossing(spark, medium_dir).toPandas().set_index("layout")
    assert result.objective["crossed"] < result.objective["plain"]
    assert result.auc["crossed"] > result.auc["plain"] > 0.8
    assert (
        result.width["crossed"]
        > result.width["plain"]
        > result.nonzero_weights["plain"]
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_cross_gains_match_row_level_reference_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    people = dense.read_people(data_dir)
    train = people[people.subset == "train"].dropna(subset="income")
    gains = tuning.screen_crosses(spark, data_dir).collect()
    assert len(gains) == 28
    for row in gains:
        cells = train.groupby([row.col_a, row.col_b])
        positive_rate = cells.label.transform("mean")
        additive_design = dense.design(train, train, columns=[row.col_a, row.col_b])
        assert row.cells == cells.ngroups
        assert row.crossed_loss == pytest.approx(
            -np.log(abs(1 - train.label - positive_rate)).mean()
        )
        min_loss = dense.min_log_loss(additive_design, train.label)
        assert row.additive_loss == pytest.approx(min_loss, abs=1e-5)
        assert (
            row.gain == pytest.approx(row.additive_loss - row.crossed_loss)
            and row.gain > -1e-9
        )


def test_learning_curve_uses_exact_sample_sizes_and_auc_improves(spark, medium_dir):
    curve = (
        tuning.learning_curve(spark, medium_dir).toPandas().set_index("sample_percent")
    )
    people = dense.read_people(medium_dir)
    assert list(curve.train_rows) == list(
        len(dense.complete_rows(people, "train")) * curve.index // 100
    )
    assert set(curve.test_rows) == {len(dense.complete_rows(people, "test"))}
    assert curve.auc[100] > max(curve.auc[10], 0.8)


def test_full_fit_features_have_higher_selection_frequency(spark, medium_dir):
    result = tuning.weight_stability(spark, medium_dir, halves=6).toPandas()
    assert sorted(result.feature_idx) == list(range(len(result)))
    assert np.allclose(result.selection_share, result.selected / 6)
    assert (result.positive <= result.selected).all() and result.selected.max() == 6
    assert not result[result.selected == 0][["mean_weight", "weight_deviation"]].any(
        axis=None
    )
    selection_rates = result.groupby(result.weight != 0).selection_share.mean()
    assert selection_rates[True] > 0.4 and selection_rates[False] < 0.05
