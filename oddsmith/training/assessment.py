"""Evaluate newly fitted models on held-out examples."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from oddsmith.model import Model
from oddsmith.operators.metrics import assess, confusion_metrics
from oddsmith.operators.scoring import score_variants

CONFUSION_SCHEMA = "tp bigint, fn bigint, fp bigint, tn bigint, recall double, accuracy double, precision double"
EVALUATION_SCHEMA = f"{CONFUSION_SCHEMA}, auc double, auc_prediction double"


class EvaluationMetrics(NamedTuple):
    """Binary classification metrics for one model.

    ``auc`` is the ROC AUC of the probabilities; ``auc_prediction`` is that of the predicted labels.
    """

    tp: int = 0
    fn: int = 0
    fp: int = 0
    tn: int = 0
    recall: float | None = None
    accuracy: float | None = None
    precision: float | None = None
    auc: float | None = None
    auc_prediction: float | None = None

    @property
    def rows(self) -> int:
        return self.tp + self.fn + self.fp + self.tn

    @property
    def confusion(self) -> tuple:
        """The metric values for the columns in ``CONFUSION_SCHEMA``."""
        return self[:7]


def assess_models(
    examples: DataFrame,
    models: Sequence[Model],
    only: Column | None = None,
    areas: bool = True,
) -> list[EvaluationMetrics]:
    """Evaluate models that share a layout in one scan, weighting rows by ``copies`` if present.

    ``only`` is an optional filter on the example columns and the model's ``variant`` index.
    Set ``areas=False`` to skip ROC AUC and avoid sorting the scores.
    """
    scored = score_variants(examples, models).withColumnRenamed("probability", "score")
    weight_col = "copies" if "copies" in examples.columns else None
    compute_metrics = assess if areas else confusion_metrics
    results = compute_metrics(
        scored if only is None else scored.filter(only), ["variant"], weight_col
    )
    metric_cols = [
        name for name in EvaluationMetrics._fields if name in results.columns
    ]
    metrics_by_variant = {
        row[0]: row[1:] for row in results.select("variant", *metric_cols).collect()
    }
    return [
        EvaluationMetrics(*metrics_by_variant.get(variant, ()))
        for variant in range(len(models))
    ]
