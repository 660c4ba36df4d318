"""Model selection: tune the regularization penalty, feature layout and training set size."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import create_df_from_rows
from oddsmith.functions.draws import assign_fold
from oddsmith.model import Model
from oddsmith.operators.catalog import with_feature_names
from oddsmith.operators.layout import Layout
from oddsmith.operators.sampling import exact_sample_conditions
from oddsmith.session import run_concurrently
from oddsmith.sources.folders import resolve_output_folder, store_report
from oddsmith.sources.models import save_model
from oddsmith.sources.steps import StepLog
from oddsmith.training.assessment import CONFUSION_SCHEMA, assess_models
from oddsmith.training.estimator import spark_estimator
from oddsmith.training.fits import (
    LIGHT_PENALTY,
    SPARSE_PENALTY,
    FitSpec,
    bounded_newton,
    fit_model,
    fit_models,
)
from oddsmith.training.screening import compute_cross_gains
from oddsmith.training.stability import selection_stability

# Penalty grids for the regularization sweep and cross-validation.
SWEEP_PENALTIES = (0.0, 1e-2, 1e-4, 1e-5, 1e-6, 1e-7)
CV_PENALTIES = (1e-2, 1e-4, 1e-6)
SAMPLE_PERCENTS = (10, 25, 50, 100)

_SWEEP_SCHEMA = (
    "penalty double, train_rows bigint, test_rows bigint, nonzero_weights bigint, "
    f"{CONFUSION_SCHEMA}, auc double"
)


def _sweep_step_name(penalty: float) -> str:
    return f"penalty-{penalty:g}"


def reg_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the crossed classifier at six penalties and compare their test metrics.

    Each penalty's ``model`` and ``metrics`` are written as soon as its fit completes. A rerun with
    the same ``output`` fits only the remaining penalties, and fails if the input has changed.
    """
    step_log = StepLog(spark, resolve_output_folder(spark, output, "sweep"))
    records = census.read_records(spark, data_dir)
    step_log.require_same_input(records)
    completed = step_log.finished()
    pending_fits = [
        FitSpec(penalty)
        for penalty in SWEEP_PENALTIES
        if _sweep_step_name(penalty) not in completed
    ]
    if pending_fits:
        layout = census.plain_layout(records).crossed()
        train_count = census.drop_incomplete_records(
            census.filter_subset(records, "train")
        ).count()
        test_df = census.examples(records, layout, "test")

        def evaluate_and_save(model: Model) -> None:
            (result,) = assess_models(test_df, [model])
            counts = (train_count, result.rows, model.nonzero_weights)
            metrics = [(model.penalty, *counts, *result.confusion, result.auc)]
            with step_log.attempt(_sweep_step_name(model.penalty)) as folder:
                save_model(spark, model, f"{folder}/model")
                store_report(
                    create_df_from_rows(spark, metrics, _SWEEP_SCHEMA),
                    f"{folder}/metrics",
                )

        train_df = census.examples(records, layout, "train")
        fit_models(
            train_df, layout, pending_fits, spark_estimator, on_fitted=evaluate_and_save
        )
    completed = step_log.finished()
    paths = [
        f"{completed[_sweep_step_name(penalty)]}/metrics" for penalty in SWEEP_PENALTIES
    ]
    return spark.read.schema(_SWEEP_SCHEMA).parquet(*paths)


def cross_validate_penalty(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Select the crossed classifier's penalty by mean ROC AUC over folds of the training set."""
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    train_df = census.examples(
        records, layout, "train", assign_fold("record_id", folds).alias("fold")
    )
    trials = list(product(CV_PENALTIES, range(folds)))
    fit_specs = [
        FitSpec(penalty, F.col("fold") != held_out) for penalty, held_out in trials
    ]
    is_held_out = F.col("variant") % folds == F.col("fold")
    models = fit_models(train_df, layout, fit_specs, spark_estimator)
    results = dict(zip(trials, assess_models(train_df, models, is_held_out)))

    mean_auc = {}
    for penalty in CV_PENALTIES:
        fold_aucs = [
            r.auc for (p, _), r in results.items() if p == penalty and r.auc is not None
        ]
        mean_auc[penalty] = sum(fold_aucs) / len(fold_aucs) if fold_aucs else None
    best_penalty = max(
        CV_PENALTIES, key=lambda penalty: (mean_auc[penalty] or 0, penalty)
    )
    total_rows = sum(results[best_penalty, held_out].rows for held_out in range(folds))
    return create_df_from_rows(
        spark,
        [
            (
                penalty,
                held_out,
                total_rows,
                result.rows,
                result.auc,
                mean_auc[penalty],
                penalty == best_penalty,
            )
            for (penalty, held_out), result in results.items()
        ],
        "penalty double, fold int, total_rows bigint, held_out_rows bigint, auc double, "
        "mean_auc double, chosen boolean",
    )


def compare_crossing(
    spark: SparkSession, data_dir: str, penalty: float = SPARSE_PENALTY
) -> DataFrame:
    """Fit models with and without pairwise feature crosses and compare their test metrics."""
    records = census.read_records(spark, data_dir)
    plain_layout = census.plain_layout(records)
    train_df, test_df = (
        census.examples(records, plain_layout, subset) for subset in ("train", "test")
    )

    def run_trial(name: str, layout: Layout) -> tuple:
        model = fit_model(train_df, layout, penalty)
        (result,) = assess_models(test_df, [model])
        fit_stats = (layout.width, model.losses[-1], model.nonzero_weights)
        return (name, *fit_stats, result.accuracy, result.auc)

    trials = [
        lambda: run_trial("plain", plain_layout),
        lambda: run_trial("crossed", plain_layout.crossed()),
    ]
    return create_df_from_rows(
        spark,
        run_concurrently(spark, trials),
        "layout string, width bigint, objective double, nonzero_weights bigint, "
        "accuracy double, auc double",
    )


def screen_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training-set gain of each pairwise categorical cross, for feature selection."""
    train_df = census.drop_null_income(
        census.filter_subset(census.read_records(spark, data_dir), "train")
    )
    return compute_cross_gains(
        train_df.select(*census.CATEGORICAL_COLUMNS, census.income_label()),
        census.CATEGORICAL_COLUMNS,
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on increasingly large exact-size samples to estimate how much training data is needed."""
    records = census.read_records(spark, data_dir)
    train_df, test_df = (
        census.drop_incomplete_records(census.filter_subset(records, name))
        for name in ("train", "test")
    )
    layout, train_count, test_count = run_concurrently(
        spark, [lambda: census.plain_layout(records), train_df.count, test_df.count]
    )
    sample_sizes = {
        percent: train_count * percent // 100 for percent in SAMPLE_PERCENTS
    }
    sample_filters = dict(
        zip(
            sample_sizes,
            exact_sample_conditions(
                train_df, "record_id", list(sample_sizes.values()), train_count
            ),
        )
    )
    positive_rates = train_df.agg(
        *(
            F.avg(F.when(cond, census.income_label()))
            for cond in sample_filters.values()
        )
    ).first()
    two_class_percents = [
        percent
        for percent, rate in zip(sample_filters, positive_rates)
        if rate not in (None, 0, 1)
    ]

    auc_by_percent = {}
    if two_class_percents:
        fit_specs = [
            FitSpec(LIGHT_PENALTY, sample_filters[percent])
            for percent in two_class_percents
        ]
        examples = census.examples(records, layout, "train", "record_id")
        models = fit_models(examples, layout, fit_specs, bounded_newton)
        results = assess_models(census.examples(records, layout, "test"), models)
        auc_by_percent = {
            percent: result.auc for percent, result in zip(two_class_percents, results)
        }
    return create_df_from_rows(
        spark,
        [
            (percent, size, test_count, auc_by_percent.get(percent))
            for percent, size in sample_sizes.items()
        ],
        "sample_percent int, train_rows bigint, test_rows bigint, auc double",
    )


def weight_stability(
    spark: SparkSession,
    data_dir: str,
    halves: int = 20,
    penalty: float = SPARSE_PENALTY,
) -> DataFrame:
    """Measure feature selection stability of the sparse crossed classifier.

    Refits on random halves of the training set to find which features are consistently selected.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    train_df = census.examples(records, layout, "train", "record_id")
    stability_df = selection_stability(train_df, layout, "record_id", penalty, halves)
    return with_feature_names(stability_df, layout)
