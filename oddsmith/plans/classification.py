"""End-to-end experiments on raw text: load, encode, optionally split and balance, fit, evaluate.

Each writes invalid lines and their rejection reason to ``lines/shelf=quarantine`` under its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_columns, create_df_from_rows
from oddsmith.functions.draws import side
from oddsmith.functions.literals import array_literal
from oddsmith.model import Model, loss_table
from oddsmith.operators.catalog import INTERCEPT_IDX, INTERCEPT_NAME, with_feature_names
from oddsmith.operators.explanation import ranked_weights
from oddsmith.operators.layout import Layout
from oddsmith.operators.metrics import assess
from oddsmith.operators.sampling import (
    oversample_minority,
    count_classes,
    require_both_classes,
)
from oddsmith.operators.scoring import score_encoded, score_variants
from oddsmith.plans.text_examples import (
    ALL_PAIRS,
    cross_layout,
    load_examples,
    numbered,
    get_example_features,
    with_stable_ids,
)
from oddsmith.session import run_concurrently
from oddsmith.sources.folders import resolve_output_folder, stage, store, store_report
from oddsmith.sources.models import save_model
from oddsmith.sources.tables import line_table_paths
from oddsmith.training.assessment import (
    EVALUATION_SCHEMA,
    CONFUSION_SCHEMA,
    EvaluationMetrics,
    assess_models,
)
from oddsmith.training.estimator import spark_estimator
from oddsmith.training.fits import (
    LIGHT_PENALTY,
    FitSpec,
    Solver,
    bounded_newton,
    fit_model,
    fit_models,
)
from oddsmith.training.statistics import slot_statistics

# Default regularization penalties compared by each experiment.
TUNING_PENALTIES = (0.0, 1e-2, 1e-4, 1e-6)
BALANCED_FILE_PENALTIES = (1e-2, 1e-5, 1e-7)
BALANCED_HOLDOUT_PENALTIES = (1e-2, 1e-4, 1e-6)
# Default feature crosses for ``fit_chosen_pairs``.
CENSUS_PAIRS = (
    "workclass:occupation",
    "occupation:marital_status",
    "age:occupation",
    "workclass:hours_per_week",
)

_TRAIN_FILTER = "subset = 'train'"
_HOLDOUT_FILTER = "subset != 'train'"


def _save_and_evaluate(examples: DataFrame, model: Model, output: str) -> DataFrame:
    """Write the ``model``, its named ``weights`` and its ``losses``, plus the ``predictions`` and
    ``metrics`` for the given test examples. Returns the predictions."""
    spark = examples.sparkSession

    def predict_and_evaluate() -> DataFrame:
        predictions_df = store(
            score_encoded(examples, model).drop("status"), f"{output}/predictions"
        )
        metrics_df = assess(
            predictions_df.withColumnRenamed("probability", "score"), ["subset"]
        )
        store_report(metrics_df.select(*EvaluationMetrics._fields), f"{output}/metrics")
        return predictions_df.drop("subset")

    write_jobs = [
        lambda: save_model(spark, model, f"{output}/model"),
        lambda: store(
            ranked_weights(spark, model).orderBy("weight_rank"), f"{output}/weights"
        ),
        lambda: store_report(loss_table(spark, model), f"{output}/losses"),
    ]
    return run_concurrently(spark, [predict_and_evaluate, *write_jobs])[0]


def classify_files(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    penalty: float = LIGHT_PENALTY,
    positive: str | None = None,
    oversample: bool = False,
    pairs: Sequence[str] = ALL_PAIRS,
) -> DataFrame:
    """Fit a classifier with feature crosses on ``train`` and return its predictions for ``test``.

    Writes the ``model`` with its category levels, the ``predictions``, the test ``metrics``, the
    named ``weights`` from largest to smallest, and the per-iteration ``losses``. The ``positive``
    class defaults to the second label in sorted order. ``oversample`` balances the training
    classes. ``pairs`` restricts the feature crosses, each given as ``first:second``.
    """
    examples, base_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    layout = cross_layout(base_layout, pairs)
    train_df = examples.filter(_TRAIN_FILTER)
    if oversample:
        train_df, _ = oversample_minority(
            with_stable_ids(train_df), "line_id", by="subset"
        )
    fit_job = partial(fit_model, train_df, layout, penalty, spark_estimator)
    model, test_df = run_concurrently(
        spark, [fit_job, partial(numbered, examples.filter(_HOLDOUT_FILTER))]
    )
    return _save_and_evaluate(test_df, model, output)


def fit_chosen_pairs(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    pairs: Sequence[str] = CENSUS_PAIRS,
    penalty: float = LIGHT_PENALTY,
    positive: str | None = None,
    subset: str = "train",
    row_id: int = 1,
) -> DataFrame:
    """Cross only the given feature ``pairs``, fit to convergence, and rank the named weights.

    Each weight includes the number of training rows in which its feature is non-zero. Writes the
    same outputs as ``classify_files``, plus the named non-zero features of one ``example``.
    """
    examples, base_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    layout = cross_layout(base_layout, pairs)
    train_df = examples.filter(_TRAIN_FILTER)
    jobs = [
        lambda: fit_model(train_df, layout, penalty),
        lambda: slot_statistics(train_df, layout),
        lambda: store_report(
            get_example_features(examples, layout, subset, row_id), f"{output}/example"
        ),
    ]
    model, feature_stats, _ = run_concurrently(spark, jobs)
    _save_and_evaluate(numbered(examples.filter(_HOLDOUT_FILTER)), model, output)
    weights_df = spark.read.parquet(f"{output}/weights").join(
        feature_stats.table(spark), "feature_idx"
    )
    intercept_df = create_df_from_rows(
        spark,
        [(INTERCEPT_IDX, INTERCEPT_NAME, None, model.intercept, None)],
        "feature_idx long, feature string, nonzero_rows long, weight double, weight_rank long",
    )
    return weights_df.select(intercept_df.columns).union(intercept_df)


def tune_files(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    penalties: Sequence[float] = TUNING_PENALTIES,
    positive: str | None = None,
    pairs: Sequence[str] = ALL_PAIRS,
) -> DataFrame:
    """Tune the penalty on a 20% holdout of ``train``, refit on all of it, and score ``test``.

    Selects the penalty with the highest ROC AUC, preferring the larger penalty on ties. Returns the
    predictions of both stages; for a text file, ``line_id`` is the zero-based index among valid
    lines. Writes ``holdout_metrics`` for each penalty, and the same outputs as ``classify_files``
    for the refitted model.
    """
    examples, base_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    layout = cross_layout(base_layout, pairs)
    examples = with_stable_ids(examples)
    full_train_df = examples.filter(_TRAIN_FILTER).withColumn("subset", side("line_id"))
    holdout_df = full_train_df.filter(_HOLDOUT_FILTER)
    require_both_classes(*count_classes(holdout_df, []).first(), "The holdout")

    fit_specs = [FitSpec(float(penalty)) for penalty in dict.fromkeys(penalties)]
    models = fit_models(
        full_train_df.filter(_TRAIN_FILTER), layout, fit_specs, spark_estimator
    )
    variant_penalty = F.get(
        array_literal([spec.penalty for spec in fit_specs], "array<double>"), "variant"
    )
    trials_df = stage(
        score_variants(holdout_df, models).withColumn("penalty", variant_penalty),
        "trials",
    )
    metrics_df = assess(
        trials_df.withColumnRenamed("probability", "score"), ["penalty"]
    )
    metrics_df = store(
        metrics_df.select("penalty", *EvaluationMetrics._fields),
        f"{output}/holdout_metrics",
    )
    _, best_penalty = max(metrics_df.select("auc", "penalty").collect())

    model = fit_model(full_train_df, layout, best_penalty, spark_estimator)
    test_predictions_df = _save_and_evaluate(
        examples.filter(_HOLDOUT_FILTER), model, output
    )
    columns = ("line_id", "label", "probability", "prediction")
    return trials_df.select(F.lit("holdout").alias("stage"), "penalty", *columns).union(
        test_predictions_df.select(F.lit("test"), F.lit(best_penalty), *columns)
    )


def _split(
    spark: SparkSession, descriptor: str, data: str, output: str, positive: str | None
) -> tuple[DataFrame, Layout]:
    """Load one file and split its examples into ``train`` and ``holdout`` subsets."""
    examples, layout = load_examples(spark, descriptor, output, positive, data=data)
    return with_stable_ids(examples).withColumn("subset", side("line_id")), layout


def _compare_balanced_fits(
    examples: DataFrame,
    layout: Layout,
    eval_subset: str,
    penalties: Sequence[float],
    solver: Solver,
    output: str,
) -> DataFrame:
    """Oversample each subset independently, then fit and evaluate one model per penalty.

    Copies are stored as row weights, so they add no rows and cannot leak across the split.
    """
    balanced_df, counts_df = oversample_minority(examples, "line_id", by="subset")
    store_report(counts_df, f"{output}/class_counts")
    counts_by_subset = {row.subset: row for row in counts_df.collect()}
    for subset in {"train", eval_subset}.difference(counts_by_subset):
        require_both_classes(0, 0, f"The subset {subset!r}")
    total_rows = sum(row.positives + row.negatives for row in counts_by_subset.values())

    models = fit_models(
        balanced_df.filter(_TRAIN_FILTER), layout, list(map(FitSpec, penalties)), solver
    )
    results = assess_models(balanced_df.filter(_HOLDOUT_FILTER), models, areas=False)
    train_rows = 2 * counts_by_subset["train"].balanced_class_rows
    return create_df_from_rows(
        examples.sparkSession,
        [
            (p, total_rows, train_rows, r.rows, *r.confusion)
            for p, r in zip(penalties, results)
        ],
        "penalty double, total_rows bigint, train_rows bigint, test_rows bigint, "
        + CONFUSION_SCHEMA,
    )


def balanced_experiment(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    penalties: Sequence[float] = BALANCED_FILE_PENALTIES,
    positive: str | None = None,
    pairs: Sequence[str] = ALL_PAIRS,
) -> DataFrame:
    """Oversample train and test, and compare penalties for a classifier with feature crosses.

    Writes the ``class_counts`` before and after balancing.
    """
    examples, base_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    results_df = _compare_balanced_fits(
        with_stable_ids(examples),
        cross_layout(base_layout, pairs),
        "test",
        penalties,
        spark_estimator,
        output,
    )
    return results_df.drop("total_rows")


def holdout_experiment(
    spark: SparkSession,
    descriptor: str,
    data: str,
    output: str,
    penalty: float = 0.0,
    positive: str | None = None,
) -> DataFrame:
    """Split one file 80/20, fit without feature crosses, and evaluate on the holdout."""
    examples, layout = _split(spark, descriptor, data, output, positive)
    model = fit_model(examples.filter(_TRAIN_FILTER), layout, penalty, bounded_newton)
    evaluate_holdout = partial(assess_models, examples.filter(_HOLDOUT_FILTER), [model])
    total_rows, (result,) = run_concurrently(spark, [examples.count, evaluate_holdout])
    return create_df_from_rows(
        spark,
        [
            (
                total_rows,
                total_rows - result.rows,
                result.rows,
                *result.confusion,
                result.auc,
            )
        ],
        f"total_rows bigint, train_rows bigint, test_rows bigint, {CONFUSION_SCHEMA}, auc double",
    )


def balanced_holdout_experiment(
    spark: SparkSession,
    descriptor: str,
    data: str,
    output: str,
    penalties: Sequence[float] = BALANCED_HOLDOUT_PENALTIES,
    positive: str | None = None,
) -> DataFrame:
    """Split one file 80/20, then oversample each subset and compare several penalties."""
    examples, layout = _split(spark, descriptor, data, output, positive)
    return _compare_balanced_fits(
        examples, layout, "holdout", penalties, bounded_newton, output
    )


def standardized_experiment(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    penalty: float = LIGHT_PENALTY,
    positive: str | None = None,
) -> DataFrame:
    """Fit on standardized crossed features, and return scaler statistics and standardized weights.

    Test examples are scaled with the training statistics, and their ``metrics`` are written.
    """
    examples, base_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    layout = base_layout.crossed()
    train_df = examples.filter(_TRAIN_FILTER)
    # The solver standardizes features internally, but reports its weights on the original scale.
    fit_job = partial(fit_model, train_df, layout, penalty, spark_estimator)
    raw_model, scaler = run_concurrently(
        spark, [fit_job, partial(slot_statistics, train_df, layout)]
    )
    scaled_model = scaler.for_scaled_values(raw_model)
    results = assess_models(
        examples.filter(_HOLDOUT_FILTER), [scaler.for_raw_values(scaled_model)]
    )
    store_report(
        create_df_from_rows(spark, results, EVALUATION_SCHEMA), f"{output}/metrics"
    )
    columns = [
        np.arange(INTERCEPT_IDX, layout.width),
        [None, *scaler.mean],
        [None, *scaler.deviation],
        np.append(scaled_model.intercept, scaled_model.weights),
    ]
    schema = "feature_idx bigint, mean double, deviation double, weight double"
    return with_feature_names(create_df_from_columns(spark, columns, schema), layout)


def classify_files_balanced(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``balanced_experiment`` on the line tables in ``data_dir``."""
    output = resolve_output_folder(spark, output, "balanced")
    return balanced_experiment(spark, *line_table_paths(data_dir), output)


def classify_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``holdout_experiment`` on the training lines in ``data_dir``."""
    descriptor, train, _ = line_table_paths(data_dir)
    return holdout_experiment(
        spark, descriptor, train, resolve_output_folder(spark, output, "holdout")
    )


def classify_holdout_balanced(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``balanced_holdout_experiment`` on the training lines in ``data_dir``."""
    descriptor, train, _ = line_table_paths(data_dir)
    output = resolve_output_folder(spark, output, "balanced-holdout")
    return balanced_holdout_experiment(spark, descriptor, train, output)


def classify_standardized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``standardized_experiment`` on the line tables in ``data_dir``."""
    output = resolve_output_folder(spark, output, "standardized")
    return standardized_experiment(spark, *line_table_paths(data_dir), output)
