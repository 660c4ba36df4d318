"""Test the number of input scans and tasks in large fits that use Spark's estimator."""

import pytest
from pyspark.sql import functions as F

from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.sources.descriptor import Field
from oddsmith.training import estimator
from oddsmith.training.fits import FitSpec, fit_models

NUM_ROWS = 600
LAYOUT = Layout([Field("size", True)], LevelDictionary.of({}))


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def large(spark, cores, monkeypatch):
    """Return training examples, with the partition size lowered so they fill several partitions per core."""
    monkeypatch.setattr(estimator, "PARTITION_ENTRIES", max(NUM_ROWS // (3 * cores), 1))
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id", "array(double(id % 7)) AS codes", "int(id % 7 + id % 5 > 6) AS label"
    )


def test_large_fits_do_not_recompute_input_per_fit(spark, large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    folds = [FitSpec(1.0, F.col("id") % 3 != fold) for fold in range(3)]
    fit_models(
        large.mapInArrow(count_rows, large.schema),
        LAYOUT,
        folds,
        estimator.spark_estimator,
    )
    assert rows_scanned.value == 2 * NUM_ROWS


@pytest.fixture
def tasks(monkeypatch) -> list[int]:
    """Return a list that records the number of tasks per iteration for each fit."""
    task_counts = []
    original_fit = estimator.LogisticRegression.fit

    def fit_and_record_tasks(self, vectors_df):
        task_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(self, vectors_df)

    monkeypatch.setattr(estimator.LogisticRegression, "fit", fit_and_record_tasks)
    return task_counts


def test_large_sweep_uses_one_task_per_core_per_iteration(large, cores, tasks):
    fit_models(large, LAYOUT, [FitSpec(1.0), FitSpec(2.0)], estimator.spark_estimator)
    assert tasks == [cores, cores]


def test_large_oversampled_fit_counts_all_copies_with_one_task_per_core(
    large, cores, tasks
):
    balanced_df = large.withColumn("copies", F.expr("1 + 2 * label"))
    (model,) = fit_models(
        balanced_df, LAYOUT, [FitSpec(0.1)], estimator.spark_estimator
    )
    (expected,) = fit_models(balanced_df, LAYOUT, [FitSpec(0.1)])
    assert (
        model.weights == pytest.approx(expected.weights, abs=1e-3)
        and model.nonzero_weights
    )
    assert tasks == [cores]


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, 1), (10**5, 4), (10**6, 12), (10**8, 336)]
)
def test_partition_count_stays_low_and_respects_size_limit(rows, expected):
    entries = 105 * rows
    assert estimator.partition_count(entries, 12) == expected
    assert entries / expected <= estimator.MAX_PARTITION_ENTRIES
