"""Save and load models using the ``saved_models``, ``saved_levels`` and ``saved_weights`` tables.

A folder may hold multiple models, keyed by ``model_id``; the latest has the highest ID. Weights are
stored sparsely, so a feature without a row has weight 0. Models saved by this module include their
attributes and crossed pairs. Legacy models store only a ``crossed`` flag, so the caller must supply
the attributes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows
from oddsmith.model import Model, validate_model_width, weight_table
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.session import run_concurrently
from oddsmith.sources.descriptor import Field, category_names
from oddsmith.sources.folders import store_report
from oddsmith.sources.tables import SCHEMAS, read_table, table_path

MAX_MODELS = 10_000


def save_model(
    spark: SparkSession, model: Model, folder: str, model_id: int = 1
) -> None:
    """Write a model to a folder that does not already contain one."""
    layout = model.layout
    header = (
        model_id,
        bool(layout.pairs),
        model.penalty,
        model.intercept,
        model.threshold,
        [attribute._asdict() for attribute in layout.attributes],
        [list(pair) for pair in layout.pairs],
    )
    model_id_col = F.lit(model_id).cast("long").alias("model_id")
    levels = layout.dictionary.table(spark).select(model_id_col, "col_name", "level")
    weights = weight_table(spark, model).filter("weight != 0").select(model_id_col, "*")
    writes = [
        partial(store_report, levels, table_path(folder, "saved_levels")),
        partial(store_report, weights, table_path(folder, "saved_weights")),
    ]
    run_concurrently(spark, writes)
    # Write the header last so that readers never see a model without its levels and weights.
    header_df = create_df_from_rows(spark, [header], SCHEMAS["saved_models"])
    store_report(header_df, table_path(folder, "saved_models"))


def read_model_headers(spark: SparkSession, folder: str) -> list[Row]:
    """Return the rows of ``saved_models``, oldest first."""
    headers = (
        read_table(spark, folder, "saved_models")
        .orderBy("model_id")
        .take(MAX_MODELS + 1)
    )
    if not 0 < len(headers) <= MAX_MODELS:
        raise ValueError(f"Expected 1 to {MAX_MODELS} saved models in {folder}")
    return headers


def read_latest_header(spark: SparkSession, folder: str) -> Row:
    header = (
        read_table(spark, folder, "saved_models").orderBy(F.desc("model_id")).first()
    )
    if header is None:
        raise ValueError(f"No saved model in {folder}")
    return header


def load_layout(
    spark: SparkSession,
    folder: str,
    header: Row,
    attributes: Sequence[Field] | None = None,
) -> Layout:
    if header.attributes is not None:
        attributes = tuple(Field(*attribute) for attribute in header.attributes)
    if attributes is None:
        raise ValueError(
            f"Model {header.model_id} does not name its attributes, so pass them"
        )
    columns = category_names(attributes)
    levels = read_table(spark, folder, "saved_levels").filter(
        f"model_id = {header.model_id}"
    )
    category_levels = levels.filter(F.col("col_name").isin(columns)).select(
        "col_name", "level"
    )
    base_layout = Layout(
        attributes, LevelDictionary.from_pairs(category_levels, columns)
    )
    if header.pairs is not None:
        return Layout(
            attributes, base_layout.dictionary, tuple(map(tuple, header.pairs))
        )
    return base_layout.crossed() if header.crossed else base_layout


def load_model(
    spark: SparkSession,
    folder: str,
    attributes: Sequence[Field] | None = None,
    header: Row | None = None,
) -> Model:
    """Load the model described by ``header``, defaulting to the latest model."""
    header = header or read_latest_header(spark, folder)
    layout = load_layout(spark, folder, header, attributes)
    validate_model_width(layout)
    saved_weights = (
        read_table(spark, folder, "saved_weights")
        .filter(
            f"model_id = {header.model_id} AND feature_idx BETWEEN 0 AND {layout.width - 1}"
        )
        .toArrow()
    )
    weights = np.zeros(layout.width)
    weights[saved_weights["feature_idx"].to_numpy()] = saved_weights[
        "weight"
    ].to_numpy()
    return Model(layout, weights, header.intercept, header.penalty, header.threshold)
