"""Evaluation metrics for binary and multiclass classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.confusion import balanced_accuracy, confusion_counts, ratios
from oddsmith.operators.roc import compute_roc_auc


def filter_valid_predictions(rows: DataFrame) -> DataFrame:
    """Keep rows whose label and prediction are each 0 or 1."""
    return rows.filter("label IN (0, 1) AND prediction IN (0, 1)")


def confusion_metrics(
    rows: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the confusion matrix counts, recall, accuracy and precision for each group."""
    return rows.groupBy(*by).agg(*confusion_counts(copies)).select("*", *ratios())


def assess(
    scored: DataFrame, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute confusion metrics and the ROC AUC of both scores and hard predictions in one scan."""
    auc_df = compute_roc_auc(scored, by, copies, confusion_counts(copies))
    return auc_df.select("*", *ratios(), balanced_accuracy().alias("auc_prediction"))


def calibration_bins(
    scored: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and positive rate in equal-width score bins from 0 to 1."""
    bin_idx = F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    return (
        scored.filter("score BETWEEN 0 AND 1 AND label IN (0, 1)")
        .groupBy(*by, bin_idx.alias("band"))
        .agg(
            F.count("*").alias("examples"),
            F.sum("label").alias("positives"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("positive_rate"),
        )
    )


def overall_precision(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the micro-averaged precision of ``predicted`` against ``actual``, which equals accuracy.

    Rows with a null in either column are excluded and counted as ``skipped``.
    """
    is_correct = F.col("predicted") == F.col("actual")
    return rows.groupBy(*by).agg(
        F.count(is_correct).alias("checked"),
        F.count_if(is_correct.isNull()).alias("skipped"),
        F.count_if(is_correct).alias("correct"),
        F.try_divide(F.count_if(is_correct), F.count(is_correct)).alias("precision"),
    )


def class_metrics(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each class's recall, precision and most common misclassification (``mistaken_for``)."""
    confusion_df = (
        rows.dropna(subset=["predicted", "actual"])
        .groupBy(*by, "actual", "predicted")
        .count()
    )
    # Each confusion matrix cell contributes to both its actual class and its predicted class.
    stacked_df = confusion_df.selectExpr(
        "*", "stack(2, actual, TRUE, predicted, FALSE) AS (class_name, is_actual)"
    )
    misclassification_sql = (
        "IF(is_actual AND predicted != actual, struct(-count, predicted), NULL)"
    )
    return (
        stacked_df.groupBy(*by, "class_name")
        .agg(
            F.expr("sum(IF(is_actual, count, 0)) AS actual_rows"),
            F.expr("sum(IF(is_actual, 0, count)) AS predicted_rows"),
            F.expr("sum(IF(is_actual AND predicted = actual, count, 0)) AS correct"),
            F.expr(f"min({misclassification_sql}).predicted AS commonest_mistake"),
        )
        .selectExpr(
            "* EXCEPT (commonest_mistake)",
            "try_divide(correct, actual_rows) AS recall",
            "try_divide(correct, predicted_rows) AS precision",
            "commonest_mistake AS mistaken_for",
        )
    )


def pairwise_agreement(predictions_df: DataFrame, run: str, item: str) -> DataFrame:
    """Compare each pair of runs on the items that both scored. Expects one row per run and item.

    Items are first aggregated by their pattern of predictions across all runs. Run pairs are then
    generated only for the distinct patterns, whose count depends on the number of runs rather than
    the number of items.
    """
    run_prediction = F.struct(
        F.col(run).alias("run"), "prediction", F.expr("prediction = label AS hit")
    )
    patterns_df = (
        predictions_df.groupBy(item)
        .agg(F.sort_array(F.collect_list(run_prediction)).alias("pattern"))
        .filter(F.size("pattern") > 1)
        .groupBy("pattern")
        .count()
    )
    conditions = {
        "shared": "TRUE",
        "both_right": "a.hit AND b.hit",
        "only_a_right": "a.hit AND NOT b.hit",
        "only_b_right": "b.hit AND NOT a.hit",
        "both_wrong": "NOT a.hit AND NOT b.hit",
        "disagreements": "a.prediction != b.prediction",
    }
    return (
        patterns_df.selectExpr("*", "posexplode(pattern) AS (at, a)")
        .selectExpr("count", "a", "explode(slice(pattern, at + 2, size(pattern))) AS b")
        .groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"))
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
