"""Model training on the census data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import repartition_if_small
from oddsmith.functions.numbers import sigmoid
from oddsmith.functions.text import UNKNOWN_LEVEL, to_category_level
from oddsmith.model import Model, coefficient_table, loss_table
from oddsmith.operators.catalog import INTERCEPT_IDX, with_feature_names
from oddsmith.operators.encoding import encode, encode_valid_rows
from oddsmith.operators.explanation import ranked_weights
from oddsmith.operators.layout import Layout
from oddsmith.operators.metrics import overall_precision
from oddsmith.operators.scoring import compute_margin, score
from oddsmith.sources.folders import resolve_output_folder, stage, store, store_report
from oddsmith.sources.models import load_model, read_latest_header, save_model
from oddsmith.sources.steps import StepLog
from oddsmith.training.estimator import spark_estimator
from oddsmith.training.fits import (
    LIGHT_PENALTY,
    SPARSE_PENALTY,
    Solver,
    fit_model,
    newton,
)
from oddsmith.training.grouped import fit_per_group
from oddsmith.training.multiclass import fit_one_vs_rest
from oddsmith.training.resumable import fit_resumably
from oddsmith.training.trainer import TrainingTask, trainer_for
from oddsmith.training.wide import fit_wide

WIDE_PENALTY = 1e-4


def _fit_on_train(
    records: DataFrame, crossed: bool, penalty: float, solver: Solver = newton
) -> Model:
    plain_layout = census.plain_layout(records)
    layout = plain_layout.crossed() if crossed else plain_layout
    return fit_model(census.examples(records, layout, "train"), layout, penalty, solver)


def fit_logistic(
    spark: SparkSession, data_dir: str, penalty: float = LIGHT_PENALTY
) -> DataFrame:
    """Fit a logistic regression on dummy-encoded attributes; return named weights and intercept."""
    model = _fit_on_train(
        census.read_records(spark, data_dir), crossed=False, penalty=penalty
    )
    return with_feature_names(coefficient_table(spark, weight=model), model.layout)


def loss_history(
    spark: SparkSession, data_dir: str, penalty: float = LIGHT_PENALTY
) -> DataFrame:
    """Return the objective of ``fit_logistic`` at each iteration, to check convergence."""
    model = _fit_on_train(
        census.read_records(spark, data_dir), crossed=False, penalty=penalty
    )
    return loss_table(spark, model)


def explain_outcome(
    spark: SparkSession, data_dir: str, penalty: float = SPARSE_PENALTY
) -> DataFrame:
    """Rank attributes and pairwise crosses by how much they increase the odds of a high income."""
    model = _fit_on_train(
        census.read_records(spark, data_dir), crossed=True, penalty=penalty
    )
    return ranked_weights(spark, model)


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a crossed classifier, and score the test set before and after reloading it.

    The model is saved to ``model``. The reloaded copy scores the raw records using only the
    artifacts in that folder.
    """
    model_path = f"{resolve_output_folder(spark, output, 'saved')}/model"
    records = census.read_records(spark, data_dir)
    model = _fit_on_train(
        records, crossed=True, penalty=LIGHT_PENALTY, solver=spark_estimator
    )
    save_model(spark, model, model_path)

    test_df = census.prepare_subset(records, "test")
    scored_df = encode(test_df, model.layout, *test_df.columns).withColumn(
        "probability_before", sigmoid(compute_margin(model))
    )
    passthrough_cols = ["record_id", census.income_label(), "probability_before"]
    return score(scored_df, load_model(spark, model_path), *passthrough_cols).drop(
        "status"
    )


def select_and_refit(
    spark: SparkSession, data_dir: str, penalty: float = SPARSE_PENALTY
) -> DataFrame:
    """Select crossed features with an L1 penalty, then refit only those without regularization."""
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    with trainer_for(census.examples(records, layout, "train"), layout) as trainer:
        l1_model = trainer.fit(TrainingTask(penalty))
        refit_model = trainer.fit(
            TrainingTask(0.0, start=l1_model, slots=l1_model.weights != 0)
        )
    weights_df = coefficient_table(
        spark, l1_weight=l1_model, refit_weight=refit_model
    ).selectExpr(
        "feature_idx",
        "l1_weight",
        f"l1_weight != 0 OR feature_idx = {INTERCEPT_IDX} AS selected",
        "refit_weight",
    )
    return with_feature_names(weights_df, layout)


def fit_per_district(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = SPARSE_PENALTY,
) -> DataFrame:
    """Fit a separate sparse classifier for every district.

    Writes each district's intercept and named non-zero weights to ``weights``.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records)
    train_df = census.drop_incomplete_records(census.filter_subset(records, "train"))
    district = to_category_level(F.col("district")).alias("district")
    examples = encode(train_df, layout, district, census.income_label())
    models_df = stage(
        fit_per_group(examples, layout, "district", penalty), "district-fits"
    )

    weights_df = models_df.selectExpr(
        "district",
        f"inline(arrays_zip(array_prepend(feature_idxs, {INTERCEPT_IDX}L), "
        "array_prepend(weights, intercept))) AS (feature_idx, weight)",
    )
    output = resolve_output_folder(spark, output, "districts")
    store_report(with_feature_names(weights_df, layout), f"{output}/weights")
    return models_df.selectExpr(
        "district",
        "records",
        "positives",
        "objective",
        "bigint(array_size(weights)) AS nonzero_weights",
    )


def fit_wide_employer(
    spark: SparkSession, data_dir: str, penalty: float = WIDE_PENALTY
) -> DataFrame:
    """Fit a model with employer and district indicators on the training set; score the test set."""
    records = census.read_records(spark, data_dir)
    layout = Layout.discover(records, (*census.ATTRIBUTES, census.DISTRICT))
    labelled_df = records.select("*", census.income_label())
    train_df, test_df = (
        census.prepare_subset(labelled_df, subset) for subset in ("train", "test")
    )
    model = fit_wide(train_df, records, layout, "employer_id", "record_id", penalty)
    return model.score(
        test_df, "record_id", "label", F.expr(f"{model.width}L AS width")
    )


def one_vs_rest_occupation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each test record's occupation from its other attributes using one-vs-rest.

    Writes the ``predictions`` and their overall ``precision``.
    """
    output = resolve_output_folder(spark, output, "occupations")
    records = census.read_records(spark, data_dir)
    predictors = [
        attribute for attribute in census.ATTRIBUTES if attribute.name != "occupation"
    ]
    labelled_df = census.drop_null_numerics(records).filter(
        F.col("occupation") != UNKNOWN_LEVEL
    )
    train_df, test_df = (
        repartition_if_small(census.filter_subset(labelled_df, subset), "record_id")
        for subset in ("train", "test")
    )
    layout = Layout.discover(records, predictors)
    classifier = fit_one_vs_rest(train_df, layout, "occupation", LIGHT_PENALTY)

    predictions_df = classifier.predict(
        test_df, "record_id", F.col("occupation").alias("actual")
    )
    stored_df = store(predictions_df, f"{output}/predictions")
    store_report(overall_precision(stored_df), f"{output}/precision")
    return stored_df


def refit_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    penalty: float = SPARSE_PENALTY,
) -> DataFrame:
    """Retrain the latest model's layout on the labelled submissions, and compare the weights.

    Each combination of source model and penalty has its own folder under ``output``. On a rerun,
    training resumes from the ``progress`` checkpoint in that folder. The new model is saved there
    with the next model ID, as the ``model`` step; the source model is not modified.
    """
    header = read_latest_header(spark, data_dir)
    folder_name = f"from-model-{header.model_id}-penalty-{penalty:g}"
    step_log = StepLog(
        spark, f"{resolve_output_folder(spark, output, 'refit')}/{folder_name}"
    )
    old_model = load_model(spark, data_dir, census.ATTRIBUTES, header)
    if saved_path := step_log.finished().get("model"):
        new_model = load_model(spark, saved_path)
    else:
        labelled_df = census.drop_null_income(census.read_submissions(spark, data_dir))
        examples = encode_valid_rows(
            labelled_df, old_model.layout, census.income_label()
        )
        fitted_model = fit_resumably(
            examples, old_model.layout, penalty, f"{step_log.folder}/progress"
        )
        new_model = replace(fitted_model, threshold=old_model.threshold)
        with step_log.attempt("model") as model_path:
            save_model(spark, new_model, model_path, header.model_id + 1)
    return coefficient_table(spark, old_weight=old_model, new_weight=new_model)
