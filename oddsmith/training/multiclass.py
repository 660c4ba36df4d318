"""One-vs-rest multiclass classification, with one binary model per class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import array_literal
from oddsmith.functions.numbers import sigmoid
from oddsmith.kernels.expansion import weighted_sum
from oddsmith.kernels.search import FIXED_ITERATION_BUDGET
from oddsmith.kernels.views import against_rest
from oddsmith.model import MAX_WIDTH, Model
from oddsmith.operators.encoding import encode, column_from_expansion
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.training.trainer import TrainingTask, trainer_for


@dataclass(frozen=True)
class OneVsRestModel:
    """Class labels sorted by code point, with the binary model for each."""

    classes: Sequence[str]
    models: Sequence[Model]

    def predict(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols``, the ``predicted`` class and its model's ``probability``.

        The most probable class is predicted, with ties resolved to the first class.
        """
        layout = self.models[0].layout
        coefficients = [(model.weights, model.intercept) for model in self.models]

        def select_top_class(feature_idxs: np.ndarray, values: np.ndarray) -> pa.Array:
            margins = np.array(
                [weighted_sum(feature_idxs, values, w) + b for w, b in coefficients]
            )
            return pa.StructArray.from_arrays(
                [margins.argmax(0), margins.max(0)], ["at", "margin"]
            )

        top_class = column_from_expansion(
            layout, select_top_class, "at bigint, margin double"
        )
        classes = array_literal(list(self.classes), "array<string>")
        return (
            encode(df, layout, *passthrough_cols)
            .withColumn("codes", top_class)
            .withColumn("predicted", F.get(classes, F.col("codes.at").cast("int")))
            .withColumn("probability", sigmoid(F.col("codes.margin")))
            .drop("codes")
        )


def fit_one_vs_rest(
    train_df: DataFrame, layout: Layout, label_col: str, penalty: float
) -> OneVsRestModel:
    """Fit a binary model for each level of ``label_col``, sharing passes over ``train_df``."""
    dictionary = LevelDictionary.discover(train_df, [label_col])
    num_classes = dictionary.sizes[label_col]
    if num_classes < 2 or num_classes * (layout.width + 1) > MAX_WIDTH:
        raise ValueError(
            f"{label_col} has too few or too many classes to fit: {num_classes}"
        )
    train_df, class_idx = dictionary.index(train_df, label_col)
    tasks = {
        i: TrainingTask(penalty, partial(against_rest, i), stop=FIXED_ITERATION_BUDGET)
        for i in range(num_classes)
    }
    with trainer_for(
        encode(train_df, layout, class_idx.alias("label")), layout
    ) as trainer:
        models = dict(trainer.fit_all(tasks))
    classes = sorted(
        row.level for row in dictionary.table(train_df.sparkSession).collect()
    )
    return OneVsRestModel(classes, [models[i] for i in range(num_classes)])
