"""Numeric column expressions for logistic margins and standardization."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for +/-infinity and NaN (which Spark sorts above infinity); null for null."""
    return (value > -math.inf) & (value < math.inf)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the label, numerically stable for any margin."""
    wrong_class_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def deviation(value: Column) -> Column:
    """Aggregate the sample standard deviation; exactly 0 for fewer than two distinct values."""
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).otherwise(0.0)


def standardize(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score. Returns 0 if ``stddev`` is 0, and null for a null value."""
    return F.when(stddev > 0, (value - mean) / stddev).when(value.isNotNull(), 0.0)
