"""Batch scoring of new data with saved models."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import repartition_if_small
from oddsmith.functions.dates import is_in_utc_dates, to_utc_date
from oddsmith.functions.literals import array_literal
from oddsmith.model import Model
from oddsmith.operators.joins import lookup
from oddsmith.operators.levels import unpivot_levels
from oddsmith.operators.scoring import score
from oddsmith.session import run_concurrently
from oddsmith.sources.delimited import parse_and_validate_lines, rejection_column
from oddsmith.sources.descriptor import read_descriptor
from oddsmith.sources.folders import resolve_output_folder, store
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.lines import read_lines
from oddsmith.sources.models import load_model, read_model_headers, read_latest_header
from oddsmith.sources.steps import StepLog
from oddsmith.sources.tables import SCHEMAS, line_table_paths, read_table


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each census record with the latest saved model, or report why it cannot be scored."""
    records = repartition_if_small(census.read_records(spark, data_dir), "record_id")
    return score(
        records,
        census.load_latest_model(spark, data_dir),
        "record_id",
        census.income_label(),
    )


def score_text(
    spark: SparkSession, model: str, descriptor: str, data: str, output: str
) -> DataFrame:
    """Score the lines of a data file with the latest model in a model folder.

    Writes scored rows to ``predictions/status=scored``. Raw lines that could not be scored go to
    the ``status=invalid_line`` and ``status=unseen_level`` partitions. The file does not need an
    outcome column if the model stores its own attribute names.
    """
    fields = read_descriptor(spark, descriptor)
    # A census model without stored attribute names uses census order, regardless of file order.
    is_census = set(fields).issuperset(census.ATTRIBUTES)
    loaded_model = load_model(
        spark, model, census.ATTRIBUTES if is_census else fields[:-1]
    )
    if missing := set(loaded_model.layout.attributes).difference(fields):
        raise ValueError(
            f"The descriptor lacks attributes of the model: {sorted(missing)}"
        )
    lines = repartition_if_small(read_lines(spark, data), "line_id").withColumn(
        "_text", F.col("line")
    )
    parsed_df = parse_and_validate_lines(lines, fields)
    reason = rejection_column(parsed_df).reason.alias("reason")
    scored_df = score(parsed_df, loaded_model, "line_id", "_text", reason)
    predictions_df = scored_df.selectExpr(
        "line_id",
        "IF(reason IS NULL, status, 'invalid_line') AS status",
        "IF(reason IS NULL, probability, NULL) AS probability",
        "IF(reason IS NULL, prediction, NULL) AS prediction",
        "reason",
        "IF(reason IS NULL AND status = 'scored', NULL, _text) AS line",
    )
    stored_df = store(predictions_df, f"{output}/predictions", "status")
    return stored_df.select("line_id", "status", "probability", "prediction")


def score_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``score_text`` on the test lines of a data folder, using that folder's latest model."""
    descriptor, _, test_path = line_table_paths(data_dir)
    return score_text(
        spark,
        data_dir,
        descriptor,
        test_path,
        resolve_output_folder(spark, output, "scores"),
    )


def latest_scores(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each form's latest prediction and the ID of the model that made it."""
    return KeyedTable(
        spark,
        f"{output}/latest_scores",
        "form_id bigint, submission_id bigint, submitted_at timestamp, model_id bigint, "
        "status string, probability double, prediction int",
        key=["form_id"],
        recency=["submitted_at", "submission_id", "model_id"],
    )


def without_form(spark: SparkSession, output: str) -> KeyedTable:
    """Return the quarantine table for submissions with a null ``form_id``."""
    schema = SCHEMAS["intake_records"]
    return KeyedTable(
        spark, f"{output}/without_form", schema, ["submission_id"], ["received_at"]
    )


def merge_submissions(
    name: str, batch: DataFrame, model: Model, model_id: int, output: str
) -> None:
    """Score a named batch and upsert the results into ``latest_scores``.

    Rows with a null ``form_id`` are quarantined in ``without_form``. Any merge that an earlier run
    completed with the same model is skipped.
    """
    spark = batch.sparkSession
    scored_batch_name = f"{name}-model{model_id}"
    scores_table = latest_scores(spark, output)
    quarantine_table = without_form(spark, output)

    def quarantine_null_keys() -> None:
        if name not in quarantine_table.batches():
            quarantine_table.merge(name, batch.filter("form_id IS NULL"))

    def upsert_scores() -> None:
        if scored_batch_name not in scores_table.batches():
            valid_df = repartition_if_small(
                batch.filter("form_id IS NOT NULL"), "submission_id"
            )
            keep_cols = [
                "form_id",
                "submission_id",
                "submitted_at",
                F.expr(f"{model_id}L AS model_id"),
            ]
            scores_table.merge(scored_batch_name, score(valid_df, model, *keep_cols))

    run_concurrently(spark, [quarantine_null_keys, upsert_scores])


def upsert_latest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest prediction for each form, processing one UTC month per batch.

    Keeps the submission with the latest ``submitted_at``, breaking ties by highest
    ``submission_id``, regardless of arrival order. A rerun with the same ``output`` resumes from
    the first unfinished month. If a month has new rows, only the affected days are reprocessed. A
    newer model triggers a full rescore.
    """
    output = resolve_output_folder(spark, output, "latest-scores")
    intake_df = read_table(spark, data_dir, "intake_records")
    header = read_latest_header(spark, data_dir)
    model = load_model(spark, data_dir, census.ATTRIBUTES, header)
    step_log = StepLog(spark, f"{output}/merged_days/model{header.model_id}")
    processed = {
        entry
        for step in step_log.finished()
        for entry in step_log.load_arrays(step)["days"].split()
    }
    daily_counts = sorted(
        intake_df.groupBy(to_utc_date("received_at")).count().collect()
    )
    for month, month_rows in groupby(daily_counts, lambda row: f"{row[0]:%Y-%m}"):
        counts_by_day = dict(month_rows)
        log_entries = {
            day: f"{day}:{row_count}" for day, row_count in counts_by_day.items()
        }
        if pending_days := {
            day: entry for day, entry in log_entries.items() if entry not in processed
        }:
            batch_name = f"{month}-{sum(counts_by_day.values())}"
            batch = intake_df.filter(is_in_utc_dates("received_at", list(pending_days)))
            merge_submissions(batch_name, batch, model, header.model_id, output)
            step_log.save_arrays(batch_name, days=" ".join(pending_days.values()))
    return latest_scores(spark, output).read().drop("model_id")


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the submitted categorical levels that each saved model has not seen and cannot score."""
    join_keys = ["col_name", "level"]
    saved_levels_df = read_table(spark, data_dir, "saved_levels")
    headers = read_model_headers(spark, data_dir)
    model_ids = array_literal([header.model_id for header in headers], "array<bigint>")
    missing_models_df = saved_levels_df.groupBy(*join_keys).agg(
        F.array_except(model_ids, F.collect_list("model_id")).alias("unaware")
    )
    # Most levels are known to every model, so filter them out before deduplicating redeliveries.
    common_levels_df = missing_models_df.filter("size(unaware) = 0")
    intake_df = read_table(spark, data_dir, "intake_records")
    levels_df = unpivot_levels(
        intake_df, census.CATEGORICAL_COLUMNS, "submission_id", "received_at"
    )
    unseen_df = (
        lookup(levels_df, common_levels_df, join_keys, saved_levels_df.count())
        .filter("unaware IS NULL")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct("submission_id").alias("submissions"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return unseen_df.join(missing_models_df, join_keys, "left").select(
        F.explode(F.coalesce("unaware", model_ids)).alias("model_id"),
        *unseen_df.columns,
    )
