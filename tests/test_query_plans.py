"""Test the physical plan properties that jobs need in order to scale to large tables."""

import pytest

from oddsmith import census
from oddsmith.operators.scoring import score
from oddsmith.plans import evaluation, features, loading, profiling, resampling
from oddsmith.sources import folders


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_is_a_single_projection(spark, small_dir, plan_of):
    records_df = census.read_records(spark, small_dir)
    model = census.load_latest_model(spark, small_dir)
    plan = plan_of(score(census.filter_subset(records_df, "test"), model, "record_id"))
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan and "employer_id" not in plan
    assert "EqualTo(subset,test)" in plan


@pytest.mark.parametrize(
    "job", [resampling.sample_exact, resampling.train_test_split, features.standardize]
)
def test_sampling_and_scaling_do_not_shuffle(spark, small_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, small_dir))


@pytest.mark.parametrize(
    "job", [loading.row_ids, evaluation.area_under_roc, evaluation.compare_runs]
)
def test_ranking_avoids_single_partition_and_cross_join(
    spark, medium_dir, plan_of, job
):
    plan = plan_of(job(spark, medium_dir))
    assert not any(
        node in plan for node in ("SinglePartition", "NestedLoop", "Cartesian")
    )


def test_exact_auc_shuffles_scores_twice(spark, small_dir, plan_of):
    plan_tree = plan_of(evaluation.area_under_roc(spark, small_dir)).split("\n\n")[0]
    runs_plan, scores_plan = plan_tree.split("MapInArrow")
    assert (scores_plan.count("Exchange"), runs_plan.count("Exchange")) == (2, 1)


def test_metrics_by_level_joins_compacted_records_to_aggregated_scores(
    unmerged, small_dir, plan_of
):
    plan = plan_of(evaluation.metrics_by_level(unmerged, small_dir))
    shuffles = [node for node in plan.split("\n\n")[1:] if ") Exchange" in node]
    (records_shuffle,) = [node for node in shuffles if "occupation" in node]
    assert (
        "_places" in records_shuffle and len(shuffles) == 4 and "Broadcast" not in plan
    )
    # Scores are aggregated before the shuffle, so a frequently scored record does not cause skew.
    assert not any("prediction" in node for node in shuffles)


def test_lines_are_split_once_even_when_filtered(spark, small_dir, plan_of):
    assert plan_of(loading.cast_continuous(spark, small_dir)).count("split(") == 1


def test_level_coverage_reuses_exchange_for_baselines(spark, small_dir, plan_of):
    result_df = profiling.level_coverage(spark, small_dir)
    result_df.collect()
    assert "ReusedExchange" in plan_of(result_df)


def test_staged_files_are_under_checkpoint_dir(spark):
    staged_df = folders.stage(spark.range(3), "probe")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
