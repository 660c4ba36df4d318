"""Confusion matrix counts and derived metrics for a binary classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (label, prediction) of each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}


def weighted_count_if(condition: Column, weight_col: str | None = None) -> Column:
    """Count the rows that match the condition, weighted by ``weight_col`` if given."""
    if weight_col is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight_col))), F.lit(0))


def confusion_counts(weight_col: str | None = None) -> list[Column]:
    """Return ``tp``, ``fn``, ``fp`` and ``tn`` aggregates over ``label`` and ``prediction``."""
    return [
        weighted_count_if(
            F.expr(f"label = {label} AND prediction = {prediction}"), weight_col
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def ratios() -> list[Column]:
    """Compute ``recall``, ``accuracy`` and ``precision`` from the counts; null where undefined."""
    return [
        F.expr("try_divide(tp, tp + fn) AS recall"),
        F.expr("try_divide(tp + tn, tp + fn + fp + tn) AS accuracy"),
        F.expr("try_divide(tp, tp + fp) AS precision"),
    ]


def balanced_accuracy() -> Column:
    """Average the true positive and true negative rates, giving the ROC AUC of 0/1 predictions."""
    return F.expr("(try_divide(tp, tp + fn) + try_divide(tn, fp + tn)) / 2")
