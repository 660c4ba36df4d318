"""Exact ROC AUC, curves and thresholds for groups of any size, from ``score`` and ``label``.

Tied scores are aggregated before sorting, and no group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.confusion import balanced_accuracy, weighted_count_if
from oddsmith.functions.numbers import is_finite
from oddsmith.kernels.ranking import count_pairs_by_group
from oddsmith.operators.ordering import running_totals
from oddsmith.sources.folders import stage


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the rows with a finite score and a label of 0 or 1."""
    return scores_df.filter(is_finite(F.col("score")) & F.col("label").isin(0, 1))


def _score_counts(
    scores_df: DataFrame,
    by: Sequence[str],
    weight_col: str | None = None,
    more: Sequence[Column] = (),
) -> DataFrame:
    has_finite_score = is_finite(F.col("score"))
    return scores_df.groupBy(*by, "score").agg(
        weighted_count_if(has_finite_score & (F.col("label") == 1), weight_col).alias(
            "positives"
        ),
        weighted_count_if(has_finite_score & (F.col("label") == 0), weight_col).alias(
            "negatives"
        ),
        *more,
    )


def compute_roc_auc(
    scores_df: DataFrame,
    by: Sequence[str],
    weight_col: str | None = None,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group, using only finite scores.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null unless both classes are present. ``more`` holds additional count
    aggregations to compute in the same scan.
    """
    counts_df = _score_counts(scores_df, by, weight_col, more)
    sum_cols = [name for name in counts_df.columns if name not in (*by, "score")]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (count_pairs_by_group(batch, by, sum_cols) for batch in batches)

    # Count pairs locally within each sorted batch of scores, then count the pairs across batches.
    batch_counts_df = (
        counts_df.repartitionByRange(*by, "score")
        .sortWithinPartitions(*by, "score")
        .mapInArrow(
            count_pairs, f"{counts_df.schema.toNullable().toDDL()}, _wins double"
        )
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    auc_expr = "try_divide(sum(_wins + positives * _below), double(sum(positives)) * sum(negatives))"
    return (
        batch_counts_df.withColumn(
            "_below",
            F.zeroifnull(F.sum("negatives").over(preceding_window)).cast("double"),
        )
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.expr(auc_expr).alias("auc"),
        )
    )


def threshold_counts(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts at each distinct score, predicting 1 if ``score >= threshold``."""
    counts_df = stage(_score_counts(filter_valid_scores(scores_df), by), "score-counts")
    sum_exprs = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return running_totals(counts_df, 0 - F.col("score"), sum_exprs, by).selectExpr(
        *by,
        "score AS threshold",
        "tp",
        "tp_total - tp AS fn",
        "fp",
        "fp_total - fp AS tn",
    )


def roc_pr_curve_points(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return threshold_counts(scores_df, by).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "try_divide(tp, tp + fp) AS precision",
    )


def find_best_threshold(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes balanced accuracy for each group with both classes.

    Ties go to the highest threshold.
    """
    # Balanced accuracy times 2 * positives * negatives is an integer, so ties compare exactly.
    objective = F.expr(
        "CAST(tp AS decimal(18)) * (fp + tn) + CAST(tn AS decimal(18)) * (tp + fn)"
    )
    best_row = F.max(
        F.struct(objective.alias("merit"), "threshold", "tp", "fn", "fp", "tn")
    )
    return (
        threshold_counts(scores_df, by)
        .groupBy(*by)
        .agg(best_row.alias("best"))
        .select(*by, "best.*")
        .drop("merit")
        .withColumn("balanced_accuracy", balanced_accuracy())
        .filter(F.col("balanced_accuracy").isNotNull())
    )
