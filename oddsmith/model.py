"""A fitted logistic classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.frames import create_df_from_columns
from oddsmith.operators.catalog import INTERCEPT_IDX
from oddsmith.operators.layout import Layout

# Weights are sent to every task, so they are limited to 128 MiB.
MAX_WIDTH = 1 << 24


def validate_model_width(layout: Layout) -> None:
    if layout.width > MAX_WIDTH:
        raise ValueError(
            f"The layout has {layout.width} slots and a model holds at most {MAX_WIDTH}. "
            "Cross fewer pairs, or fit the widest category with training.wide.fit_wide"
        )


@dataclass(frozen=True, eq=False)
class Model:
    """One weight per ``layout`` slot on the original feature scale, plus the loss history."""

    layout: Layout
    weights: np.ndarray
    intercept: float
    penalty: float = 0.0
    threshold: float = 0.5
    losses: Sequence[float] = ()

    @property
    def nonzero_weights(self) -> int:
        return int(np.count_nonzero(self.weights))


def coefficient_table(spark: SparkSession, **models: Model) -> DataFrame:
    """Return ``feature_idx`` and one coefficient column per model.

    All models must share the same layout. Index -1 is the intercept.
    """
    columns = [np.append(model.intercept, model.weights) for model in models.values()]
    schema = ", ".join(["feature_idx bigint", *(f"{name} double" for name in models)])
    return create_df_from_columns(
        spark, [np.arange(len(columns[0])) + INTERCEPT_IDX, *columns], schema
    )


def weight_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return the ``feature_idx`` and ``weight`` of every feature slot."""
    indices = np.arange(len(model.weights))
    return create_df_from_columns(
        spark, [indices, model.weights], "feature_idx bigint, weight double"
    )


def loss_table(spark: SparkSession, model: Model) -> DataFrame:
    iterations = list(range(len(model.losses)))
    return create_df_from_columns(
        spark, [iterations, list(model.losses)], "iteration int, loss double"
    )
