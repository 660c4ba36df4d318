"""Per-feature support, mean and standard deviation, and scaling that preserves sparsity."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_columns
from oddsmith.model import Model, validate_model_width
from oddsmith.operators.encoding import explode_nonzero_entries
from oddsmith.operators.layout import Layout
from oddsmith.session import run_concurrently


class SlotStatistics(NamedTuple):
    """Per-feature statistics over ``rows`` examples.

    The mean and sample standard deviation include zeros. Values are standardised to
    ``(value - mean) / deviation``, or to 0 if the deviation is 0. The transform is linear, so it is
    applied once to a model's weights instead of to every row.
    """

    rows: int
    nonzero_rows: np.ndarray
    nonzero_positives: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature. Mean and deviation are null if there are no examples."""
        width = len(self.mean)
        moments = [self.mean, self.deviation] if self.rows else [[None] * width] * 2
        return create_df_from_columns(
            spark,
            [np.arange(width), self.nonzero_rows, self.nonzero_positives, *moments],
            "feature_idx bigint, nonzero_rows bigint, nonzero_positives bigint, "
            "mean double, deviation double",
        )

    def for_scaled_values(self, model: Model) -> Model:
        """Convert a model on raw values into one with the same margins on standardised values."""
        intercept = model.intercept + float(model.weights @ self.mean)
        return replace(
            model, weights=model.weights * self.deviation, intercept=intercept
        )

    def for_raw_values(self, scaled_model: Model) -> Model:
        """Return a model on raw values equivalent to standardising and applying ``scaled_model``."""
        weights = scaled_model.weights / np.where(
            self.deviation > 0, self.deviation, np.inf
        )
        intercept = scaled_model.intercept - float(weights @ self.mean)
        return replace(scaled_model, weights=weights, intercept=intercept)


def _round_significant(values: np.ndarray) -> np.ndarray:
    """Round to about 12 significant digits, so equal values tie regardless of summation order."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.rint(np.ldexp(mantissa, 42)), exponent - 42)


def slot_statistics(examples: DataFrame, layout: Layout) -> SlotStatistics:
    """Compute feature statistics from ``codes`` and ``label`` in one aggregation of non-zeros."""
    validate_model_width(layout)
    variance_sql = (
        "IF(min(feature_value) < max(feature_value), var_pop(feature_value), 0)"
    )
    agg_exprs = ["count(*)", "sum(label)", "avg(feature_value)", variance_sql]
    entries_df = explode_nonzero_entries(examples.select("label", "codes"), layout)
    stats_df = entries_df.groupBy("feature_idx").agg(*map(F.expr, agg_exprs))
    num_rows, stats_table = run_concurrently(
        examples.sparkSession, [examples.count, stats_df.toArrow]
    )
    feature_idxs, *stat_columns = (column.to_numpy() for column in stats_table.columns)
    dense_stats = np.zeros((len(agg_exprs), layout.width))
    dense_stats[:, feature_idxs] = stat_columns
    nonzero_rows, _, nonzero_mean, nonzero_variance = dense_stats
    density = nonzero_rows / max(num_rows, 1)
    # Treat the zeros as a second group and add the between-group sum of squares.
    sum_squares = (
        nonzero_rows * nonzero_variance
        + (num_rows - nonzero_rows) * density * nonzero_mean**2
    )
    deviation = _round_significant(np.sqrt(sum_squares / max(num_rows - 1, 1)))
    return SlotStatistics(
        num_rows, *dense_stats[:2].astype(np.int64), density * nonzero_mean, deviation
    )
