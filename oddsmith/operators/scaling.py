"""Standardize scalar and array columns using their mean and sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.functions.numbers import deviation, is_finite, standardize
from oddsmith.operators.joins import lookup
from oddsmith.sources.folders import materialize_summary


def standardize_columns(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Standardize ``columns`` of ``df`` using statistics computed on ``reference_df``."""
    values = {name: column(name).cast("double") for name in columns}
    stats = reference_df.agg(
        *(F.struct(F.avg(v), deviation(v)) for v in values.values())
    ).first()
    return df.withColumns(
        {
            name: standardize(value, F.lit(mean), F.lit(stddev))
            for (name, value), (mean, stddev) in zip(values.items(), stats)
        }
    )


def standardize_array_column(
    df: DataFrame, array_col: str, *keep_cols: str
) -> DataFrame:
    """Explode an array column and standardize its elements by position.

    Returns ``keep_cols``, ``feature_idx`` and ``scaled``. Arrays may differ in length. Non-finite
    elements are excluded from the statistics and produce null.
    """
    element = F.col("element").cast("double")
    elements_df = df.select(
        *keep_cols, F.posexplode(array_col).alias("feature_idx", "element")
    )
    elements_df = elements_df.withColumn("element", F.when(is_finite(element), element))
    stats_df, num_features = materialize_summary(
        elements_df.groupBy("feature_idx").agg(
            F.avg(element).alias("mean"), deviation(element).alias("deviation")
        ),
        "scaler",
    )
    return lookup(elements_df, stats_df, ["feature_idx"], num_features).select(
        *keep_cols,
        "feature_idx",
        standardize(element, F.col("mean"), F.col("deviation")).alias("scaled"),
    )
