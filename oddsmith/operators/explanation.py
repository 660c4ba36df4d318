"""Model explainability: weight rankings, per-prediction contributions, ablation and level effects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows
from oddsmith.functions.numbers import log_loss, sigmoid
from oddsmith.kernels.effects import sum_probabilities_by_level
from oddsmith.kernels.expansion import as_lists, matrix_to_list_array, codes_to_matrix
from oddsmith.model import Model, weight_table
from oddsmith.operators.catalog import look_up_feature_names, with_feature_names
from oddsmith.operators.encoding import column_from_expansion
from oddsmith.operators.levels import with_baseline
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.sources.folders import materialize_summary


def rank_features(
    features_df: DataFrame, value_col: str, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``<value_col>_rank`` in descending order, breaking ties by ``feature_idx``."""
    sort_key = F.struct((0 - F.col(value_col)).alias("falling"), "feature_idx")
    return add_row_numbers(
        features_df, sort_key, f"{value_col}_rank", by, size, start=1
    )


def ranked_weights(spark: SparkSession, model: Model) -> DataFrame:
    """Return ``feature_idx``, ``feature``, ``weight`` and ``weight_rank`` for every feature.

    Weights are not standardised, so a numeric feature with a wide range ranks among the near-zero
    weights even if it is important.
    """
    ranked_df = rank_features(weight_table(spark, model), "weight", model.layout.width)
    return with_feature_names(ranked_df, model.layout)


def top_reasons(examples_df: DataFrame, model: Model, top_k: int) -> DataFrame:
    """Replace ``codes`` with rows for each example's ``top_k`` non-zero contributions by magnitude.

    Each row has ``reason_rank`` (1-based, ties broken by feature index), ``feature_idx``,
    ``feature``, ``feature_value`` and ``contribution`` (weight times value).
    """
    weights = model.weights

    def select_top_contributions(slots: np.ndarray, values: np.ndarray) -> pa.Array:
        contributions = weights.take(slots) * values
        magnitudes = np.abs(contributions.T, order="C")
        row_indices = np.arange(slots.shape[1])
        top_blocks = np.zeros(
            (min(top_k, len(slots)), len(row_indices)), dtype=np.int64
        )
        for block_indices in top_blocks:
            block_indices[:] = magnitudes.argmax(axis=1)
            magnitudes[row_indices, block_indices] = -1
        top_entries = [
            matrix[top_blocks, row_indices] for matrix in (slots, values, contributions)
        ]
        nonzero_entries = as_lists(top_entries[2] != 0, *top_entries)
        return pa.StructArray.from_arrays(nonzero_entries, ["at", "value", "part"])

    schema = "at array<bigint>, value array<double>, part array<double>"
    passthrough_cols = [name for name in examples_df.columns if name != "codes"]
    reasons_df = (
        examples_df.select(
            *passthrough_cols,
            column_from_expansion(model.layout, select_top_contributions, schema).alias(
                "_best"
            ),
        )
        .select("*", F.posexplode("_best.at").alias("_place", "feature_idx"))
        .selectExpr(
            *passthrough_cols,
            "_place + 1 AS reason_rank",
            "feature_idx",
            "_best.value[_place] AS feature_value",
            "_best.part[_place] AS contribution",
        )
    )
    return look_up_feature_names(reasons_df, model.layout)


def ablate_attributes(examples_df: DataFrame, model: Model) -> DataFrame:
    """Rescore labelled examples with each attribute and all its crosses set to 0 in turn.

    Returns one row per ``col_name`` with the number of ``records``, the number of ``flipped``
    predictions, the mean ``log_loss``, and the ``full_log_loss`` without ablation.
    """
    layout_arrays = model.layout.geometry
    weights = model.weights
    intercept = model.intercept
    attr_names = [attribute.name for attribute in model.layout.attributes]
    # The first mask row keeps all blocks (the full model); each later row ablates one attribute.
    ablated_indices = np.arange(-1, len(attr_names))[:, None]
    block_mask = (
        (layout_arrays.left != ablated_indices)
        & (layout_arrays.right != ablated_indices)
    ).astype(float)

    def compute_margins(slots: np.ndarray, values: np.ndarray) -> pa.Array:
        return matrix_to_list_array(
            (block_mask @ (weights.take(slots) * values)).T + intercept
        )

    margins = column_from_expansion(model.layout, compute_margins, "array<double>")
    full_margin = F.col("full")
    ablated_margin = F.col("without")
    label = F.col("label")
    is_flipped = (sigmoid(full_margin) > model.threshold) != (
        sigmoid(ablated_margin) > model.threshold
    )
    effects_df = (
        examples_df.select("label", margins.alias("margins"))
        .selectExpr(
            "label",
            "margins[0] AS full",
            f"posexplode(slice(margins, 2, {len(attr_names)})) AS (position, without)",
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_flipped).alias("flipped"),
            F.avg(log_loss(ablated_margin, label)).alias("log_loss"),
            F.avg(log_loss(full_margin, label)).alias("full_log_loss"),
        )
    )
    attributes_df = create_df_from_rows(
        examples_df.sparkSession, enumerate(attr_names), "position int, col_name string"
    )
    result_df = attributes_df.join(effects_df, "position", "left").drop("position")
    return result_df.fillna(0, ["records", "flipped"])


def compute_level_effects(examples_df: DataFrame, model: Model) -> DataFrame:
    """Compute partial dependence by scoring all valid examples at each categorical level in turn.

    Returns one row per ``col_name`` and ``level`` with ``level_records`` (the number of examples
    observed with that level), ``mean_probability``, and ``effect`` (that mean minus the
    baseline's). Only the blocks that involve the attribute are recomputed.
    """
    layout_arrays = model.layout.geometry
    weights = model.weights
    intercept = model.intercept
    categorical_cols = {
        i: f.name for i, f in enumerate(model.layout.attributes) if not f.continuous
    }
    cardinalities = {
        i: model.layout.dictionary.sizes[name] for i, name in categorical_cols.items()
    }
    keys = ["col_name", "level_idx"]

    def score_all_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codes_to_matrix(batch["codes"], layout_arrays)
            for attr_idx, prob_sums in sum_probabilities_by_level(
                codes, layout_arrays, weights, intercept, cardinalities
            ).items():
                num_levels = cardinalities[attr_idx]
                level_counts = np.bincount(
                    codes[:, attr_idx].astype(int), minlength=num_levels
                )
                arrays = [
                    [categorical_cols[attr_idx]] * num_levels,
                    range(num_levels),
                    level_counts,
                    prob_sums,
                    [len(codes)] * num_levels,
                ]
                yield pa.record_batch(arrays, [*keys, "held", "chances", "rows"])

    schema = "col_name string, level_idx long, held long, chances double, rows long"
    means_df = (
        examples_df.select("codes")
        .mapInArrow(score_all_levels, schema)
        .groupBy(keys)
        .agg(
            F.sum("held").alias("held"),
            F.expr("sum(chances) / sum(rows) AS mean_probability"),
        )
    )
    levels_df = model.layout.dictionary.table(examples_df.sparkSession).join(
        means_df, keys, "left"
    )
    return with_baseline(materialize_summary(levels_df, "level-means")[0]).selectExpr(
        "col_name",
        "level",
        "zeroifnull(held) AS level_records",
        "mean_probability",
        "mean_probability - baseline.mean_probability AS effect",
    )
