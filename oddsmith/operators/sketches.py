"""Approximate aggregations using fixed-size sketches, in one scan without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column, array_literal
from oddsmith.functions.numbers import is_finite
from oddsmith.functions.text import UNKNOWN_LEVEL, to_category_level
from oddsmith.operators.roc import filter_valid_scores, compute_roc_auc

# Number of intermediate merge groups, so that no single task merges the sketches of all splits.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def estimate_level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's cardinality (``approx_levels``) and count its ``unknown_rows``.

    The estimate has a standard error under 1%.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    partial_aggs, final_aggs = [], []
    for i, name in enumerate(columns):
        # Non-string columns need no cast: it would not change their cardinality, and they cannot
        # contain a literal "?".
        value = to_category_level(column(name)) if name in string_cols else column(name)
        is_unknown = value == UNKNOWN_LEVEL if name in string_cols else value.isNull()
        # Hash first so that the sketch counts nulls and empty strings instead of skipping them.
        partial_aggs.append(F.hll_sketch_agg(F.xxhash64(value), 14).alias(f"sketch{i}"))
        partial_aggs.append(F.count_if(is_unknown).alias(f"unknown{i}"))
        final_aggs.append(
            F.struct(
                F.lit(name).alias("col_name"),
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch{i})) AS approx_levels"
                ),
                F.expr(f"zeroifnull(sum(unknown{i})) AS unknown_rows"),
            )
        )
    totals_df = (
        df.groupBy(_merge_group())
        .agg(*partial_aggs)
        .agg(F.array(*final_aggs).alias("columns"))
    )
    return totals_df.select(F.inline("columns"))


def estimate_roc_auc(
    scores_df: DataFrame, by: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Compute each group's class counts and ``approx_auc``, accurate to ``2 / num_quantiles``.

    Each class is summarized by evenly spaced quantiles of its scores. The quantile error is a rank
    error, so tied or tightly clustered scores do not increase it.
    """
    probabilities = array_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    quantiles_df = (
        filter_valid_scores(scores_df)
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("score", probabilities, 5 * num_quantiles).alias(
                "scores"
            ),
        )
        .select(*by, "label", "rows", F.posexplode("scores").alias("point", "score"))
    )
    class_count_aggs = [
        F.expr(f"sum(IF(label = {label} AND point = 0, rows, 0)) AS rows{label}")
        for label in (0, 1)
    ]
    return compute_roc_auc(quantiles_df, by, more=class_count_aggs).selectExpr(
        *by, "rows1 AS positives", "rows0 AS negatives", "auc AS approx_auc"
    )


def estimate_cutoffs(
    scores_df: DataFrame,
    by: Sequence[str],
    top_percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the score cutoff for each ``top_percent`` of a group's finite scores.

    Each ``cutoff`` is an observed score, with a rank error of at most ``examples / accuracy``.
    """
    probabilities = [1 - percent / 100 for percent in top_percents]
    return (
        scores_df.filter(is_finite(F.col("score")))
        .groupBy(*by)
        .agg(
            F.count("*").alias("examples"),
            F.percentile_approx("score", probabilities, accuracy).alias("cutoffs"),
        )
        .select(*by, "examples", F.posexplode("cutoffs").alias("at", "cutoff"))
        .withColumn(
            "top_percent", F.get(array_literal(list(top_percents), "array<int>"), "at")
        )
        .select(*by, "top_percent", "examples", "cutoff")
    )


def estimate_frequent_items(
    df: DataFrame, item_col: str, min_support: float
) -> DataFrame:
    """Find the items whose relative frequency is at least ``min_support``.

    Returns ``item_col``, its count ``estimate`` and the exact ``total`` of non-null items. There
    are no false negatives, no item below ``min_support / 2`` is reported, and every estimate is
    within ``total * min_support / 2`` of the true count.
    """
    # The sketch error is at most 2.7 / max_items_tracked of the total, here under min_support / 4.
    max_items_tracked = math.ceil(12 / min_support)
    sketches_df = df.groupBy(_merge_group()).agg(
        F.call_function(
            "approx_top_k_accumulate", column(item_col), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count(column(item_col)).alias("rows"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(2 / min_support)})"
    # Group by a constant: without a grouping key, Spark fails on an empty partition because it has
    # no sketches to combine.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top").alias(item_col, "estimate"), "total")
        .filter(
            column(item_col).isNotNull()
            & (F.col("estimate") >= 0.75 * min_support * F.col("total"))
        )
    )
