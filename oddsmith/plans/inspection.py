"""Inspection of saved models: evaluation on current data, feature importance and explanations."""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import create_df_from_rows, repartition_if_small
from oddsmith.functions.confusion import CONFUSION_CELLS, confusion_counts, ratios
from oddsmith.functions.numbers import log_loss
from oddsmith.model import weight_table
from oddsmith.operators.catalog import feature_catalog, with_feature_names
from oddsmith.operators.encoding import encode_valid_rows
from oddsmith.operators.explanation import (
    ablate_attributes,
    compute_level_effects,
    rank_features,
    top_reasons,
)
from oddsmith.operators.scoring import score_with_models
from oddsmith.session import run_concurrently
from oddsmith.sources.folders import stage
from oddsmith.sources.models import load_layout, load_model, read_model_headers
from oddsmith.sources.tables import read_table
from oddsmith.training.statistics import slot_statistics

MODELS_PER_SCAN = 8


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the test set, each with its own layout and threshold."""
    test_df = census.prepare_subset(census.read_records(spark, data_dir), "test")
    agg_exprs = [
        F.expr("count_if(margin IS NULL)"),
        *confusion_counts(),
        F.avg(log_loss(F.col("margin"), F.col("label"))),
    ]
    metric_rows = []
    # Finish evaluating each batch of models before loading the next.
    for headers in batched(read_model_headers(spark, data_dir), MODELS_PER_SCAN):
        load_tasks = [
            partial(load_model, spark, data_dir, census.ATTRIBUTES, h) for h in headers
        ]
        models = dict(
            zip(
                (header.model_id for header in headers),
                run_concurrently(spark, load_tasks),
            )
        )
        scored_df = score_with_models(test_df, models, census.income_label())
        metrics_by_model = {
            row.model_id: row
            for row in scored_df.groupBy("model_id").agg(*agg_exprs).collect()
        }
        metric_rows += [
            metrics_by_model.get(model_id, (model_id, 0, 0, 0, 0, 0, None))
            for model_id in models
        ]
    bigint_cols = ["model_id", "skipped", *CONFUSION_CELLS]
    schema = "".join(f"{name} bigint, " for name in bigint_cols) + "log_loss double"
    return create_df_from_rows(spark, metric_rows, schema).select(
        *bigint_cols, *ratios(), "log_loss"
    )


def rank_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's weights from most positive to most negative, with feature names."""
    headers = read_model_headers(spark, data_dir)

    def build_catalog(header) -> tuple[DataFrame, int]:
        layout = load_layout(spark, data_dir, header, census.ATTRIBUTES)
        catalog = feature_catalog(spark, layout).selectExpr(
            f"{header.model_id}L AS model_id", "*"
        )
        return catalog, layout.width

    catalogs, widths = zip(
        *run_concurrently(spark, [partial(build_catalog, h) for h in headers])
    )
    saved_weights_df = read_table(spark, data_dir, "saved_weights").distinct()
    weights_df = (
        reduce(DataFrame.union, catalogs)
        .join(saved_weights_df, ["model_id", "feature_idx"], "left")
        .fillna(0.0, ["weight"])
    )
    return rank_features(
        stage(weights_df, "weights"), "weight", sum(widths), ["model_id"]
    )


def rank_weights_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest model's features by effect per standard deviation on the current records.

    Raw weights understate numeric features with a wide range; standardized effects are comparable.
    """
    model = census.load_latest_model(spark, data_dir)
    records = repartition_if_small(census.read_records(spark, data_dir), "record_id")
    encoded_df = encode_valid_rows(records, model.layout, F.lit(0).alias("label"))
    effects_df = (
        weight_table(spark, model)
        .filter("weight != 0")
        .join(slot_statistics(encoded_df, model.layout).table(spark), "feature_idx")
        .fillna(0.0, ["deviation"])
        .selectExpr(
            "feature_idx", "weight", "deviation", "weight * deviation + 0D AS effect"
        )
    )
    return with_feature_names(
        rank_features(effects_df, "effect", model.nonzero_weights), model.layout
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, reasons: int = 3
) -> DataFrame:
    """Return the features that contribute most to each scorable submission's prediction."""
    model = census.load_latest_model(spark, data_dir)
    submissions = census.read_submissions(spark, data_dir)
    return top_reasons(
        encode_valid_rows(submissions, model.layout, "submission_id"), model, reasons
    )


def attribute_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's importance to the latest model by ablating it on the test set."""
    model = census.load_latest_model(spark, data_dir)
    test_df = census.prepare_subset(census.read_records(spark, data_dir), "test")
    return ablate_attributes(
        encode_valid_rows(test_df, model.layout, census.income_label()), model
    )


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each level's effect on the latest model's mean probability, including crosses."""
    model = census.load_latest_model(spark, data_dir)
    records = repartition_if_small(census.read_records(spark, data_dir), "record_id")
    return compute_level_effects(encode_valid_rows(records, model.layout), model)
