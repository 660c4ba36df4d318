"""Compare each job that has a SQL equivalent with its reference query, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddsmith.plans import (
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    serving,
    serving_sql,
    text_examples,
    text_examples_sql,
)
from oddsmith.sources.tables import line_table_paths
from oddsmith.streaming import jobs as streams
from oddsmith.streaming import jobs_sql as streams_sql
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    loading.scan_lines: loading_sql.NON_BLANK_LINES,
    loading.union_all: loading_sql.STACKED_LINES,
    loading.strip_terminator: loading_sql.LINES_WITHOUT_TERMINATOR,
    loading.split_fields: loading_sql.NUMBERED_FIELDS,
    loading.row_ids: loading_sql.NUMBERED_LINES,
    loading.cast_continuous: loading_sql.CONTINUOUS_FIELDS,
    loading.load_described: loading_sql.TYPED_ROWS,
    loading.validate_lines: loading_sql.INVALID_LINES,
    text_examples.active_features: text_examples_sql.ACTIVE_FEATURES,
    profiling.category_levels: profiling_sql.CATEGORY_LEVELS,
    profiling.level_coverage: profiling_sql.LEVEL_COVERAGE,
    profiling.layout_width: profiling_sql.BLOCK_WIDTHS,
    profiling.label_records: profiling_sql.LABELLED_RECORDS,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.level_log_odds: profiling_sql.LEVEL_LOG_ODDS,
    features.feature_catalog: features_sql.FEATURE_CATALOG,
    features.dummy_encode: features_sql.DUMMY_CODES,
    features.cross_pair: features_sql.SELECTED_CROSSES,
    features.cross_all_pairs: features_sql.CROSSED_VECTORS,
    features.scalar_cross: features_sql.SCALAR_CROSSES,
    features.cross_wide_pair: features_sql.EMPLOYER_OCCUPATION_SLOTS,
    features.assemble_examples: features_sql.DENSE_EXAMPLES,
    features.feature_statistics: features_sql.FEATURE_STATISTICS,
    features.standardize: features_sql.SCALED_NUMBERS,
    features.standardize_vectors: features_sql.SCALED_VECTORS,
    serving.predict: serving_sql.RECORD_PREDICTIONS,
    serving.score_files: serving_sql.LINE_PREDICTIONS,
    serving.upsert_latest_scores: serving_sql.LATEST_SCORES,
    serving.unseen_levels: serving_sql.UNSEEN_LEVELS,
    inspection.evaluate_saved_models: inspection_sql.SAVED_MODEL_METRICS,
    inspection.rank_weights: inspection_sql.RANKED_WEIGHTS,
    inspection.rank_weights_scaled: inspection_sql.RANKED_EFFECTS,
    inspection.explain_predictions: inspection_sql.TOP_REASONS,
    inspection.attribute_ablation: inspection_sql.ABLATED_ATTRIBUTES,
    evaluation.binary_metrics: evaluation_sql.RUN_METRICS,
    evaluation.correct_by_class: evaluation_sql.CORRECT_BY_CLASS,
    evaluation.filter_class: evaluation_sql.MISCLASSIFIED_ROWS,
    evaluation.area_under_roc: evaluation_sql.ROC_AUCS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_BINS,
    evaluation.metrics_by_level: evaluation_sql.LEVEL_METRICS,
    evaluation.auc_by_employer: evaluation_sql.EMPLOYER_AUCS,
    evaluation.compare_runs: evaluation_sql.RUN_AGREEMENT,
    evaluation.multiclass_precision: evaluation_sql.CODER_PRECISION,
    evaluation.per_class_metrics: evaluation_sql.CLASS_METRICS,
    corpus.word_count: corpus_sql.WORD_COUNTS,
    streams.stream_load_lines: streams_sql.TYPED_TRAIN_ROWS,
    streams.stream_predict: streams_sql.SUBMISSION_PREDICTIONS,
    streams.stream_levels: streams_sql.SUBMITTED_LEVELS,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
    streams.stream_word_count: corpus_sql.WORD_COUNTS,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' comparisons in a thread pool, since each mostly waits on Spark."""

    def compare(job) -> None:
        assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        jobs = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
        yield {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_prepared_examples_match_reference_sql(spark, data_dir, tmp_path):
    prepared_df = text_examples.prepare_examples(
        spark, *line_table_paths(data_dir), str(tmp_path)
    )
    assert_matches_sql(prepared_df, text_examples_sql.PREPARED_EXAMPLES, data_dir)
