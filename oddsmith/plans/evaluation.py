"""Evaluation of logged predictions. Duplicate rows are kept so that oversampled copies count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.functions.confusion import CONFUSION_CELLS, confusion_counts, ratios
from oddsmith.operators import metrics, roc, sketches
from oddsmith.operators.joins import lookup
from oddsmith.operators.levels import (
    compact_levels,
    get_frequent_levels,
    restore_levels,
    unpivot_levels,
)
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.folders import stage
from oddsmith.sources.tables import read_table
from oddsmith.training.calibration import recalibrate

TOP_PERCENTS = (1, 5, 10, 25, 50)
_RUN_KEYS = ["run_name"]


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, recall, accuracy and precision for each run."""
    grouped_by_run = _read_score_log(spark, data_dir).groupBy(_RUN_KEYS)
    counts_df = grouped_by_run.agg(F.count("*").alias("n"), *confusion_counts())
    count_exprs = [
        "n - tp - fn - fp - tn AS skipped",
        "tp + fn AS positives",
        "fp + tn AS negatives",
    ]
    return counts_df.select(
        *_RUN_KEYS, *map(F.expr, count_exprs), *CONFUSION_CELLS, *ratios()
    )


def correct_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's positives, negatives, true positives and true negatives."""
    return binary_metrics(spark, data_dir).select(
        *_RUN_KEYS, "positives", "negatives", "tp", "tn"
    )


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's false positives and false negatives, joined to their source records."""
    error_kind = F.expr(
        "IF(label = 1, 'false_negative', 'false_positive') AS error_kind"
    )
    misclassified_df = metrics.filter_valid_predictions(
        _read_score_log(spark, data_dir)
    ).filter("label != prediction")
    error_counts_df = misclassified_df.groupBy(
        "score_id", *_RUN_KEYS, error_kind, "record_id"
    ).agg(F.count("*").alias("copies"))
    record_cols = ["record_id", "age", "occupation", "employer_id"]
    records_df = census.read_records(spark, data_dir).select(record_cols)
    joined_df = lookup(
        error_counts_df,
        records_df,
        ["record_id"],
        records_df.count(),
        like=misclassified_df,
    )
    return joined_df.select(
        "score_id", *_RUN_KEYS, "error_kind", "copies", *record_cols
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, both for its scores and for its 0/1 predictions."""
    return metrics.assess(_read_score_log(spark, data_dir), _RUN_KEYS).selectExpr(
        *_RUN_KEYS, "positives", "negatives", "auc AS auc_score", "auc_prediction"
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.002, for logs too large to sort in full."""
    return sketches.estimate_roc_auc(_read_score_log(spark, data_dir), _RUN_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall curves, with one point per distinct score."""
    return roc.roc_pr_curve_points(_read_score_log(spark, data_dir), _RUN_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best threshold by balanced accuracy, avoiding a refit on oversampled data."""
    return roc.find_best_threshold(_read_score_log(spark, data_dir), _RUN_KEYS)


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoffs at which each run would flag given percentages of its examples."""
    return sketches.estimate_cutoffs(
        _read_score_log(spark, data_dir), _RUN_KEYS, TOP_PERCENTS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the probability calibration of each run's scores, which oversampling distorts."""
    return metrics.calibration_bins(_read_score_log(spark, data_dir), _RUN_KEYS)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each run's scores against its labels to correct the shift from oversampling.

    Rows are deduplicated first so that oversampled copies do not bias the fit.
    """
    scores_df = (
        _read_score_log(spark, data_dir)
        .select("score_id", *_RUN_KEYS, "score", "label")
        .distinct()
    )
    return recalibrate(stage(scores_df, "scores"), *_RUN_KEYS).drop("score", "label")


def metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each run's metrics by every categorical level, to find where it underperforms."""
    records_df = census.read_records(spark, data_dir)
    frequent_levels = get_frequent_levels(records_df, census.CATEGORICAL_COLUMNS)
    # Pre-aggregate so that a record joins at most one row per run, however often it was scored.
    record_counts_df = (
        metrics.filter_valid_predictions(_read_score_log(spark, data_dir))
        .groupBy(*_RUN_KEYS, "record_id")
        .agg(*confusion_counts())
        # An explicit partition count stops AQE from coalescing these narrow rows into fewer tasks.
        .repartition(get_shuffle_partitions(spark), "record_id")
        .join(compact_levels(records_df, frequent_levels), "record_id")
    )
    return (
        unpivot_levels(
            restore_levels(record_counts_df, frequent_levels),
            census.CATEGORICAL_COLUMNS,
            *_RUN_KEYS,
            *CONFUSION_CELLS,
        )
        .groupBy(*_RUN_KEYS, "col_name", "level")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .select("*", *ratios())
    )


def auc_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC within each employer."""
    scores_df = roc.filter_valid_scores(_read_score_log(spark, data_dir)).filter(
        "record_id IS NOT NULL"
    )
    employers_df = census.read_records(spark, data_dir).select(
        "record_id", "employer_id"
    )
    score_counts_df = scores_df.groupBy(
        *_RUN_KEYS, "record_id", "score", "label"
    ).count()
    joined_df = lookup(
        score_counts_df,
        employers_df,
        ["record_id"],
        employers_df.count(),
        like=scores_df,
    )
    return roc.compute_roc_auc(
        joined_df.filter("employer_id IS NOT NULL"),
        [*_RUN_KEYS, "employer_id"],
        "count",
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the records both scored, using each run's latest prediction."""
    latest_df = (
        metrics.filter_valid_predictions(_read_score_log(spark, data_dir))
        .filter("record_id IS NOT NULL")
        .groupBy(*_RUN_KEYS, "record_id")
        .agg(
            F.max(F.struct("scored_at", "score_id", "prediction", "label")).alias(
                "latest"
            )
        )
        .select(*_RUN_KEYS, "record_id", "latest.*")
    )
    return metrics.pairwise_agreement(latest_df, run="run_name", item="record_id")


def multiclass_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupation coder's overall precision across all classes."""
    return metrics.overall_precision(
        read_table(spark, data_dir, "coding_checks"), ["coder"]
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupation coder's per-class metrics and most frequent misclassification."""
    return metrics.class_metrics(
        read_table(spark, data_dir, "coding_checks"), ["coder"]
    )
