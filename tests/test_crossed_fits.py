"""Test that crossed-feature fits on encoded rows match Spark's estimator on expanded vectors."""

import pickle
import uuid

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_columns
from oddsmith.kernels import tables
from oddsmith.kernels.expansion import expand
from oddsmith.operators.encoding import feature_vector
from oddsmith.operators.layout import Layout, all_attribute_pairs
from oddsmith.operators.levels import LevelDictionary
from oddsmith.sources.descriptor import Field
from oddsmith.training import crossed, estimator, optimiser
from oddsmith.training.fits import FitSpec, fit_models

# Stop before convergence, so that models match only if the optimiser takes identical steps.
ITERATIONS = 8


def make_layout(cardinalities: list[int | None], pairs=None) -> Layout:
    """Build a layout with a categorical field for each cardinality and a numeric field for each None."""
    fields = [
        Field(f"a{i}", cardinality is None)
        for i, cardinality in enumerate(cardinalities)
    ]
    levels = {
        f"a{i}": map(str, range(cardinality))
        for i, cardinality in enumerate(cardinalities)
        if cardinality
    }
    return Layout(
        fields,
        LevelDictionary.of(levels),
        pairs or all_attribute_pairs(len(cardinalities)),
    )


def make_batch(cardinalities: list[int | None], num_rows: int) -> dict[str, np.ndarray]:
    """Generate a batch whose numeric columns cycle through signed floats, sparse values and large integers."""
    rng = np.random.default_rng(5)
    numeric_columns = [
        rng.normal(size=num_rows),
        rng.integers(1, 900, num_rows) * (rng.random(num_rows) < 0.2),
        rng.integers(-70_000, 70_000, num_rows),
    ]
    columns = [
        rng.integers(0, n, num_rows) if n else numeric_columns[i % 3]
        for i, n in enumerate(cardinalities)
    ]
    return {
        "codes": np.array(columns, dtype=float).T,
        "label": (numeric_columns[0] + rng.normal(size=num_rows) > 0.5).astype(
            np.int32
        ),
        "copies": rng.integers(1, 4, num_rows).astype(float),
        "chosen": rng.random(num_rows) < 0.7,
    }


FIELD_CARDINALITIES = [None, None, None, 5, 3, 1]
LAYOUT = make_layout(FIELD_CARDINALITIES)


@pytest.fixture
def examples(spark, monkeypatch):
    monkeypatch.setattr(optimiser, "MAX_ITERATIONS", ITERATIONS)
    monkeypatch.setattr(estimator, "PARTITION_ENTRIES", 20)
    columns = [
        values.tolist() for values in make_batch(FIELD_CARDINALITIES, 500).values()
    ]
    schema = "codes array<double>, label int, copies double, chosen boolean"
    return create_df_from_columns(spark, columns, schema)


@pytest.mark.parametrize(
    ("sizes", "pairs"),
    [
        ([None, None, None, 9, 16, 7, 15, 2, 1, 42], None),
        ([None, None, None], None),
        ([16, 16], None),
        ([70_000, 3, None], None),
        (
            [None, None, 4, 6],
            [(3, 2), (2, 3), (2, 2), (0, 0), (1, 0), (0, 1), (3, 1), (3, 1)],
        ),
    ],
)
def test_table_kernel_matches_loss_and_gradient_of_expanded_rows(sizes, pairs):
    geometry = make_layout(sizes, pairs).geometry
    batch = make_batch(sizes, 300)
    coefficients = np.random.default_rng(1).normal(scale=1e-4, size=geometry.width + 1)
    indices, values = expand(batch["codes"], geometry)
    margin = (coefficients[indices] * values).sum(axis=0) + coefficients[-1]
    label = batch["label"]
    sample_weights = 2 * batch["copies"] * batch["chosen"]
    residuals = sample_weights * (np.exp(-np.logaddexp(0, -margin)) - label)
    gradient = np.bincount(
        indices.ravel(), (values * residuals).ravel(), geometry.width
    )
    expected = [
        (np.logaddexp(0, margin) - label * margin) @ sample_weights,
        *gradient,
        residuals.sum(),
    ]
    batches = [tables.compact_batch(batch, ["chosen"])] * 2
    actual = tables.compute_loss_terms_by_model(
        batches, {"chosen": coefficients}, geometry
    )["chosen"]
    assert np.allclose(actual, expected, rtol=1e-10, atol=1e-10)


def test_crossed_fits_match_spark_estimator_without_expanding_vectors(
    examples, monkeypatch
):
    unweighted_df = examples.drop("copies")
    vectors_df = unweighted_df.withColumn("features", feature_vector(LAYOUT))
    monkeypatch.setattr(
        estimator, "feature_vector", lambda _: pytest.fail("Rows were expanded")
    )
    specs = [
        FitSpec(0.0, F.lit(True)),
        FitSpec(1e-7, F.lit(True)),
        FitSpec(0.02, F.col("chosen")),
    ]
    for spec, model in zip(
        specs, fit_models(unweighted_df, LAYOUT, specs, estimator.spark_estimator)
    ):
        reference = LogisticRegression(
            regParam=spec.penalty, elasticNetParam=1.0, maxIter=ITERATIONS
        )
        expected = reference.fit(vectors_df.filter(spec.rows))
        assert model.losses == pytest.approx(
            expected.summary.objectiveHistory, rel=1e-10
        )
        assert np.allclose(
            model.weights, expected.coefficients.toArray(), rtol=1e-8, atol=0
        )
        assert model.intercept == pytest.approx(expected.intercept, rel=1e-8)


def test_failed_pass_aborts_all_fits_with_original_error(spark):
    def fail_evaluation(_):
        raise OSError("The pass failed")

    problems = {name: optimiser.Problem(np.ones(3), 0.1) for name in "ab"}
    with pytest.raises(OSError, match="The pass failed"):
        optimiser.minimise_in_lockstep(
            spark, problems, fail_evaluation, lambda *_: None
        )


def count_tasks_per_stage(examples, penalties: list[float]) -> list[int]:
    """Fit one model per penalty and return the number of completed tasks in each Spark stage."""
    sc = examples.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fit_models(
            examples, LAYOUT, list(map(FitSpec, penalties)), estimator.spark_estimator
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage.numCompletedTasks for stage in stages if stage]


def test_oversampled_fits_share_tasks_across_penalties(examples):
    penalties = [1e-2, 1e-5, 1e-7]
    max_single_fit_tasks = max(
        sum(count_tasks_per_stage(examples, [penalty])) for penalty in penalties
    )
    assert (
        0 < sum(count_tasks_per_stage(examples, penalties)) < 1.1 * max_single_fit_tasks
    )


def test_large_crossed_fit_uses_one_task_per_core(examples, monkeypatch):
    monkeypatch.setattr(estimator, "MAX_PARTITION_ENTRIES", 100)
    cores = examples.sparkSession.sparkContext.defaultParallelism
    assert max(count_tasks_per_stage(examples, [1e-7])) == cores


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, 1), (10**6, 12), (8 * 10**7, 12), (10**9, 156)]
)
def test_code_partition_count_exceeds_cores_only_above_size_limit(rows, expected):
    assert estimator.code_partition_count(rows, make_layout([3] * 14), 12) == expected
    assert 14 * rows / expected <= estimator.MAX_PARTITION_CODES


@pytest.mark.parametrize("partitions", [6, 12, 36])
def test_reduce_by_key_collects_one_sum_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    original_collect = RDD.collect
    payload_sizes = []
    gradient = np.arange(3_000.0)

    def collect_and_record_size(self):
        rows = original_collect(self)
        payload_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    # One partition is empty, and only one has rows for the "rare" fit.
    partial_sums = [{"rare": np.ones(1), "common": gradient}]
    partial_sums += [{"common": i * gradient} for i in range(2, partitions)]
    total = crossed._reduce_by_key(
        spark.sparkContext.parallelize(partial_sums, partitions), np.add
    )
    assert np.array_equal(total["common"], sum(range(partitions)) * gradient)
    assert total["rare"].tolist() == [1]
    assert sum(payload_sizes) // gradient.nbytes == 1


@pytest.mark.parametrize("partitions", [1, 4, 5, 8, 12, 24])
def test_reduce_by_key_matches_tree_reduce_rounding_exactly(spark, partitions):
    gradients = np.random.default_rng(2).normal(size=(2 * partitions, 200))
    gradients_rdd = spark.sparkContext.parallelize(list(gradients), partitions)
    total = crossed._reduce_by_key(
        gradients_rdd.map(lambda gradient: {"fit": gradient}), np.add
    )
    assert np.array_equal(total["fit"], gradients_rdd.treeReduce(np.add))
