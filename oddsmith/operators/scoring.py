"""Model scoring, implemented as a projection that needs no join on weights and no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.numbers import sigmoid
from oddsmith.kernels.expansion import matrix_to_list_array, compute_model_margins
from oddsmith.model import Model
from oddsmith.operators.encoding import (
    build_codes_column,
    encode,
    column_from_codes,
    status,
)


def compute_margin(model: Model, codes_col: str = "codes") -> Column:
    """Compute the intercept plus the weighted feature sum, or null if the row cannot be scored."""
    geometry = model.layout.geometry
    model_params = [(model.weights, model.intercept)]

    def compute_batch_margins(matrix: np.ndarray) -> pa.Array:
        return pa.array(compute_model_margins(matrix, geometry, model_params)[0])

    return column_from_codes(model.layout, compute_batch_margins, "double", codes_col)


def add_predictions(df: DataFrame, threshold: Column | float) -> DataFrame:
    """Add ``probability`` from ``margin``, and ``prediction``, which is 1 above the threshold."""
    probability_df = df.withColumn("probability", sigmoid(F.col("margin")))
    return probability_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def score_encoded(encoded_df: DataFrame, model: Model) -> DataFrame:
    """Replace ``codes`` with ``status``, ``probability`` and ``prediction``.

    The last two are null unless the status is ``scored``.
    """
    margins_df = encoded_df.withColumns(
        {"status": status(model.layout), "margin": compute_margin(model)}
    )
    return add_predictions(margins_df, model.threshold).drop("codes", "margin")


def score(df: DataFrame, model: Model, *keep_cols: Column | str) -> DataFrame:
    """Encode and score a batch or streaming DataFrame of raw rows.

    Returns ``keep_cols``, ``status``, ``probability`` and ``prediction``.
    """
    return score_encoded(encode(df, model.layout, *keep_cols), model)


def score_variants(examples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score valid examples with several models that share a layout and threshold.

    Features are expanded only once. Replaces ``codes`` with ``variant`` (the index into
    ``models``), ``probability`` and ``prediction``.
    """
    geometry = models[0].layout.geometry
    model_params = [(model.weights, model.intercept) for model in models]

    def compute_batch_margins(matrix: np.ndarray) -> pa.Array:
        return matrix_to_list_array(
            compute_model_margins(matrix, geometry, model_params).T
        )

    margins = column_from_codes(
        models[0].layout, compute_batch_margins, "array<double>"
    )
    margins_df = examples.withColumn("codes", margins).select(
        "*", F.posexplode_outer("codes").alias("variant", "margin")
    )
    return add_predictions(margins_df, models[0].threshold).drop("codes", "margin")


def score_with_models(
    df: DataFrame, models: Mapping[int, Model], *keep_cols: Column | str
) -> DataFrame:
    """Score raw rows with several models, each using its own layout, in a single scan.

    Returns ``keep_cols``, ``model_id``, ``margin``, ``probability`` and ``prediction``; the last
    three are null where the model cannot score the row.
    """
    margin_structs = []
    for i, (model_id, model) in enumerate(models.items()):
        codes_col = f"_codes{i}"
        existing_cols = df.columns
        joined_df, codes = build_codes_column(df, model.layout)
        df = joined_df.withColumn(codes_col, codes).drop(
            *set(joined_df.columns).difference(existing_cols)
        )
        margin_structs.append(
            F.struct(
                F.lit(model_id).cast("long").alias("model_id"),
                F.lit(model.threshold).alias("threshold"),
                compute_margin(model, codes_col).alias("margin"),
            )
        )
    margins_df = df.select(*keep_cols, F.inline(F.array(*margin_structs)))
    return add_predictions(margins_df, F.col("threshold")).drop("threshold")
