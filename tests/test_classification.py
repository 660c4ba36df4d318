"""Test the classification experiments that read raw text input."""

import numpy as np
import pandas as pd
import pytest

from oddsmith.plans import classification, loading_sql
from oddsmith.sources.models import load_model
from oddsmith.sources.tables import line_table_paths
from oddsmith.training import estimator
from tests import dense
from tests.compare import run_sql


@pytest.fixture(scope="module")
def lines(medium_dir) -> pd.DataFrame:
    typed_rows = (
        run_sql(loading_sql.TYPED_ROWS, medium_dir).to_pandas().sort_values("line_id")
    )
    return typed_rows.assign(
        label=(typed_rows.income == sorted(set(typed_rows.income))[1]) * 1
    )


def run_classification(spark, data_dir: str, output_dir) -> pd.DataFrame:
    result = classification.classify_files(
        spark, *line_table_paths(data_dir), str(output_dir)
    )
    return result.toPandas().sort_values("row_id", ignore_index=True)


@pytest.fixture(scope="module")
def classified(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classified")
    return run_classification(spark, medium_dir, output_dir), output_dir


def test_predictions_are_independent_of_partition_size(
    spark, medium_dir, classified, tmp_path, monkeypatch
):
    monkeypatch.setattr(estimator, "PARTITION_ENTRIES", 200_000)
    partitioned, (baseline, _) = (
        run_classification(spark, medium_dir, tmp_path),
        classified,
    )
    assert partitioned.prediction.equals(baseline.prediction)
    assert np.allclose(partitioned.probability, baseline.probability, rtol=0, atol=1e-6)


def test_classify_files_outputs_match_saved_model(spark, medium_dir, lines, classified):
    (scored, output_dir), test = classified, lines[lines.subset == "test"]
    assert list(scored.row_id) == list(range(len(test)))
    assert list(scored.label) == list(test.label)

    model = load_model(spark, str(output_dir / "model"))
    margin = dense.design(test, lines, crossed=True) @ model.weights + model.intercept
    assert np.allclose(scored.probability, dense.sigmoid(margin))

    metrics = pd.read_parquet(output_dir / "metrics").iloc[0]
    assert metrics.auc == pytest.approx(
        dense.reference_roc_auc(scored.probability, scored.label)
    )
    assert metrics.auc_prediction == pytest.approx(
        dense.reference_roc_auc(scored.prediction, scored.label)
    )
    assert metrics.accuracy == pytest.approx((scored.prediction == scored.label).mean())
    assert metrics.auc > 0.7
    assert list(pd.read_parquet(output_dir / "weights").weight) == sorted(
        model.weights, reverse=True
    )
    losses = pd.read_parquet(output_dir / "losses").sort_values("iteration").loss
    assert losses.is_monotonic_decreasing and len(losses) <= 101
    train = lines[lines.subset == "train"]
    x = dense.design(train, lines, crossed=True)
    final_loss = dense.objective(x, train.label, model.weights, model.intercept, 1e-7)
    assert final_loss == pytest.approx(losses.iloc[-1], abs=1e-9)
    quarantined = pd.read_parquet(output_dir / "lines" / "shelf=quarantine")
    assert len(quarantined) == run_sql(loading_sql.INVALID_LINES, medium_dir).num_rows


def test_classify_files_balanced_has_equal_class_counts(
    spark, medium_dir, lines, tmp_path
):
    result = classification.classify_files_balanced(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    majority_counts = lines.groupby(["subset", "label"]).size().groupby("subset").max()
    assert list(result.penalty) == [1e-2, 1e-5, 1e-7]
    assert set(result.train_rows) == {2 * majority_counts["train"]}
    assert {*(result.tp + result.fn), *(result.fp + result.tn)} == {
        majority_counts["test"]
    }
    assert result.accuracy.min() > 0.65
    counts = pd.read_parquet(tmp_path / "class_counts").set_index("subset")
    assert dict(counts.balanced_class_rows) == dict(majority_counts)
    assert dict(counts.positives) == dict(lines.groupby("subset").label.sum())


def test_holdout_uses_80_20_split(spark, medium_dir, lines):
    (row,) = classification.classify_holdout(spark, medium_dir).collect()
    assert (
        row.total_rows
        == row.train_rows + row.test_rows
        == (lines.subset == "train").sum()
    )
    assert abs(row.train_rows - 0.8 * row.total_rows) < 2 * row.total_rows**0.5
    assert row.recall == row.tp / (row.tp + row.fn) and row.precision == row.tp / (
        row.tp + row.fp
    )
    assert row.auc > 0.77


def test_balanced_holdout_has_equal_class_counts(spark, medium_dir):
    result = classification.classify_holdout_balanced(spark, medium_dir).toPandas()
    assert list(result.penalty) == [1e-2, 1e-4, 1e-6]
    assert (result.tp + result.fn == result.test_rows / 2).all()
    assert (result.fp + result.tn == result.test_rows / 2).all()
    assert result.accuracy.min() > 0.68


def test_scaler_and_standardized_weights_reproduce_test_accuracy(
    spark, medium_dir, lines, tmp_path
):
    result = classification.classify_standardized(spark, medium_dir, str(tmp_path))
    coefficients = result.toPandas().set_index("feature_idx").sort_index()
    features = coefficients.loc[0:]
    intercept = coefficients.loc[-1]
    train, test = (lines[lines.subset == subset] for subset in ("train", "test"))
    x = dense.design(train, lines, crossed=True)
    assert np.allclose(features["mean"], x.mean(axis=0), rtol=1e-9, atol=0)
    assert np.allclose(features.deviation, x.std(axis=0, ddof=1), rtol=1e-9, atol=0)
    assert not features.weight[features.deviation == 0].any() and np.isnan(
        intercept.deviation
    )

    centred = dense.design(test, lines, crossed=True) - features["mean"].to_numpy()
    margin = (
        centred @ (features.weight / features.deviation).fillna(0).to_numpy()
        + intercept.weight
    )
    metrics = pd.read_parquet(tmp_path / "metrics").iloc[0]
    assert metrics.accuracy == pytest.approx(((margin > 0) == test.label).mean())
    assert dense.reference_roc_auc(margin, test.label) > 0.7


def test_tuning_refits_penalty_with_best_holdout_auc(
    spark, medium_dir, lines, tmp_path
):
    paths = line_table_paths(medium_dir)
    result = classification.tune_files(
        spark, *paths, str(tmp_path), (1.0, 0.02, 0.1)
    ).toPandas()
    holdout, test = (result[result.stage == stage] for stage in ("holdout", "test"))
    aucs = {
        p: dense.reference_roc_auc(group.probability, group.label)
        for p, group in holdout.groupby("penalty")
    }
    assert set(test.penalty) == {max(aucs, key=aucs.get)} == {0.02}
    holdout_metrics = pd.read_parquet(tmp_path / "holdout_metrics").set_index("penalty")
    assert dict(holdout_metrics.auc) == pytest.approx(aucs)
    assert holdout.line_id.nunique() == pytest.approx(
        (lines.subset == "train").sum() / 5, rel=0.1
    )
    assert sorted(test.line_id) == list(lines[lines.subset == "test"].line_id)
    assert dense.reference_roc_auc(test.probability, test.label) > 0.8
    assert load_model(spark, str(tmp_path / "model")).penalty == 0.02


def test_fit_chosen_pairs_converges_to_minimum_loss(spark, medium_dir, lines, tmp_path):
    result = classification.fit_chosen_pairs(
        spark, *line_table_paths(medium_dir), str(tmp_path)
    )
    coefficients = result.toPandas().set_index("feature_idx").sort_index()
    train = lines[lines.subset == "train"]
    blocks = [dense.design(train, lines)]
    for pair in classification.CENSUS_PAIRS:
        first, second = (
            dense.design(train, lines, columns=[name]) for name in pair.split(":")
        )
        blocks.append((first[:, :, None] * second[:, None, :]).reshape(len(train), -1))
    x = np.hstack(blocks)
    features = coefficients.loc[0:]
    assert list(features.nonzero_rows) == list((x != 0).sum(axis=0))
    assert list(features.weight_rank) == list(
        features.weight.rank(method="first", ascending=False)
    )
    final_loss = dense.objective(
        x, train.label, features.weight, coefficients.weight[-1], 1e-7
    )
    assert final_loss < dense.min_log_loss(x, train.label) + 1e-4
    assert sorted(pd.read_parquet(tmp_path / "example").feature_idx) == list(
        np.flatnonzero(x[1])
    )
