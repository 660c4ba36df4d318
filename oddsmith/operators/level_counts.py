"""Count-based statistics for categorical levels: log odds and train/test coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.levels import unpivot_levels, with_baseline


def log_odds_by_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit an unregularised univariate logistic model of ``label`` on each column, in closed form.

    A level's ``log_odds`` is null if it has only one class. Its ``weight`` is its log odds minus
    the baseline's.
    """
    counts_df = (
        unpivot_levels(df, columns, "label")
        .groupBy("col_name", "level")
        .agg(F.count("*").alias("records"), F.sum("label").alias("positives"))
        .withColumn(
            "log_odds", F.expr("ln(try_divide(positives, records - positives))")
        )
    )
    weight = F.col("log_odds") - F.col("baseline.log_odds")
    return with_baseline(counts_df).withColumn("weight", weight).drop("baseline")


def coverage_by_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each level's rows in the train and test ``subset``, and flag the baseline level."""
    counts_df = (
        unpivot_levels(df.filter("subset IN ('train', 'test')"), columns, "subset")
        .groupBy("col_name", "level")
        .agg(
            F.expr("count_if(subset = 'train') AS train_rows"),
            F.expr("count_if(subset = 'test') AS test_rows"),
        )
    )
    return with_baseline(counts_df).selectExpr(
        *counts_df.columns,
        "CASE WHEN test_rows = 0 THEN 'train_only' WHEN train_rows = 0 THEN 'test_only' "
        "ELSE 'both' END AS coverage",
        "level = baseline.level AS is_baseline",
    )
