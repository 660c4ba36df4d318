"""Test jobs on small synthetic inputs against hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith import census
from oddsmith.plans import evaluation, features
from oddsmith.sources.tables import SCHEMAS, table_path

DEFAULT_CENSUS_RECORD = dict.fromkeys(census.NUMERIC_COLUMNS, 1) | dict.fromkeys(
    census.CATEGORICAL_COLUMNS, "a"
)


@pytest.fixture
def run_on(spark, tmp_path):
    def run(job, table: str, rows: list[dict]) -> list:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        keyed_rows = [{schema.names[0]: i} | row for i, row in enumerate(rows)]
        pq.write_table(
            pa.Table.from_pylist(keyed_rows, schema), table_path(str(tmp_path), table)
        )
        return sorted(job(spark, str(tmp_path)).collect())

    return run


def test_scalar_cross_keeps_records_with_null_numeric_values(run_on):
    records = [
        DEFAULT_CENSUS_RECORD | {"age": 30, "fnlwgt": 2, "capital_gain": 0, "sex": "b"},
        DEFAULT_CENSUS_RECORD | {"age": None, "fnlwgt": 5, "capital_gain": 7},
    ]
    columns = (
        "age___fnlwgt",
        "fnlwgt___capital_gain",
        "age___sex",
        "fnlwgt___sex",
        "race___sex",
    )
    rows = run_on(features.scalar_cross, "census_records", records)
    products = [[row[column] for column in columns] for row in rows]
    assert products == [[60, 0, 30, 2, 0], [None, 35, None, 0, 0]]


def test_standardize_uses_only_training_statistics(run_on):
    ages = [("train", 10), ("train", 20), ("train", 30), ("train", None), ("test", 45)]
    records = [
        DEFAULT_CENSUS_RECORD | {"subset": subset, "age": age} for subset, age in ages
    ]
    rows = run_on(features.standardize, "census_records", records)
    assert [row.age for row in rows] == [-1, 0, 1, None, 2.5]
    assert {row.fnlwgt for row in rows} == {0}


def test_best_threshold_breaks_ties_by_higher_threshold(run_on):
    scores = [(0.9, 1), (0.7, 0), (0.6, 1), (0.2, 0), (float("nan"), 1), (0.8, None)]
    log = [{"run_name": "r", "score": score, "label": label} for score, label in scores]
    assert run_on(evaluation.best_threshold, "score_log", log) == [
        ("r", 0.9, 1, 1, 0, 2, 0.75)
    ]


def test_compare_runs_uses_latest_prediction_per_shared_record(run_on):
    columns = ("run_name", "record_id", "label", "prediction")
    run_a_rows = [
        ("a", 1, 1, 0),
        ("a", 1, 1, 1),
        ("a", 2, 0, 0),
        ("a", 3, 1, 0),
        ("a", 4, 1, 1),
    ]
    run_b_rows = [("b", 1, 1, 1), ("b", 2, 0, 1), ("b", 3, 1, 0)]
    log = [dict(zip(columns, row), scored_at=0) for row in run_a_rows + run_b_rows]
    assert run_on(evaluation.compare_runs, "score_log", log) == [
        ("a", "b", 3, 1, 1, 0, 1, 1)
    ]


def test_per_class_precision_and_recall(run_on):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("a", "c")]
    checks = [
        {"coder": "k", "predicted": pred, "actual": actual} for pred, actual in pairs
    ]
    rows = run_on(evaluation.per_class_metrics, "coding_checks", checks)
    assert [(row[1], row.precision, row.recall) for row in rows] == [
        ("a", 1 / 3, 1),
        ("b", 1, 1 / 2),
        ("c", None, 0),
    ]


def test_calibrated_scores_match_observed_positive_rates(run_on):
    shifted = [(0.5, 1), *[(0.5, 0)] * 3, (0.75, 1), (0.75, 0), (0.75, None), (1.5, 1)]
    runs = {
        "shifted": shifted,
        "separable": [(0.2, 0), (1.0, 1)],
        "unlabelled": [(0.3, None)],
    }
    log = [
        {"run_name": run, "score": s, "label": y}
        for run, pairs in runs.items()
        for s, y in pairs
    ]
    rows = run_on(
        evaluation.recalibrate_scores, "score_log", [*log, log[0] | {"score_id": 0}]
    )
    expected = [0.25] * 4 + [0.5] * 3 + [None] * 4
    assert [row.calibrated_score for row in rows] == pytest.approx(expected)
    assert rows[0][2:5] == pytest.approx((6, 1.0, -1.0986123))
    assert [row[2:5] for row in rows[-2:]] == [(2, None, None), (0, None, None)]
