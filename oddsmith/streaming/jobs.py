"""Streaming jobs for ingestion, scoring, aggregation and online learning.

Each job processes the files added to its source table since the last run with the same ``output``
and returns the stored result. If ``every`` is set to a trigger interval such as ``1 minute``, the
job runs continuously instead. No watermarks are used, because late rows must always be counted.
State therefore grows with the number of distinct keys, and is kept in RocksDB unless the session
configures another state store.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import repartition_if_small
from oddsmith.functions.dates import to_utc_date
from oddsmith.operators.encoding import encode, encode_valid_rows
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary, add_level_index, unpivot_levels
from oddsmith.operators.metrics import confusion_metrics, filter_valid_predictions
from oddsmith.operators.scoring import score_encoded
from oddsmith.operators.words import TEXT_SPLITS_PER_CORE, count_words
from oddsmith.sources.delimited import route_lines, select_typed_rows
from oddsmith.sources.descriptor import read_descriptor
from oddsmith.sources.folders import resolve_output_folder, materialize_summary
from oddsmith.sources.lines import drop_blank_lines
from oddsmith.sources.steps import StepLog
from oddsmith.sources.tables import line_table_paths, read_table, stream_table
from oddsmith.streaming.redelivery import deduplicate_stream
from oddsmith.streaming.sinks import append_to_table, upsert_aggregate, run
from oddsmith.training.online import Posterior, update_posterior, require_online_width


def stream_load_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load train lines into ``lines/shelf=typed``, and invalid ones into ``shelf=quarantine``."""
    fields = read_descriptor(spark, line_table_paths(data_dir).descriptor)
    lines = drop_blank_lines(stream_table(spark, data_dir, "train_lines"))
    static_df = read_table(spark, data_dir, "train_lines")
    routed = route_lines(repartition_if_small(lines, "line_id", like=static_df), fields)
    output = resolve_output_folder(spark, output, "stream-lines")
    return select_typed_rows(
        append_to_table(routed, output, "lines", every, routed.columns[-1])
    )


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score deduplicated submissions with the latest saved model and append to ``predictions``."""
    model = census.load_latest_model(spark, data_dir)
    intake = stream_table(spark, data_dir, "intake_records")
    encoded = encode(intake, model.layout, "submission_id", "form_id")
    scored = score_encoded(deduplicate_stream(encoded, "submission_id"), model)
    output = resolve_output_folder(spark, output, "stream-predictions")
    return append_to_table(scored, output, "predictions", every)


def stream_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the submissions' categorical levels and their class counts into ``levels``.

    Indices are assigned at read time, because a new level shifts all levels that sort after it.
    """
    intake = stream_table(spark, data_dir, "intake_records")
    columns = [
        "submission_id",
        "received_at",
        census.income_label(),
        *census.CATEGORICAL_COLUMNS,
    ]
    submissions = deduplicate_stream(intake.select(columns), "submission_id")
    key = ["col_name", "level"]
    counts = (
        unpivot_levels(submissions, census.CATEGORICAL_COLUMNS, "label", "received_at")
        .groupBy(key)
        .agg(
            F.expr("count(*) AS submissions"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("min(received_at) AS first_received_at"),
        )
    )
    output = resolve_output_folder(spark, output, "stream-levels")
    levels, num_levels = materialize_summary(
        upsert_aggregate(counts, key, output, "levels", every), "levels"
    )
    return add_level_index(levels, num_levels).select(
        *key, "level_idx", *counts.columns[len(key) :]
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert ``daily_metrics`` for each run. Late rows count toward their UTC event date."""
    key = ["run_name", "scored_on"]
    predictions = filter_valid_predictions(stream_table(spark, data_dir, "score_log"))
    daily_metrics = confusion_metrics(
        predictions.withColumn("scored_on", to_utc_date("scored_at")), key
    )
    output = resolve_output_folder(spark, output, "stream-metrics")
    return upsert_aggregate(daily_metrics, key, output, "daily_metrics", every)


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert running word counts for the documents into ``counts``."""
    documents = stream_table(spark, data_dir, "documents")
    static_df = read_table(spark, data_dir, "documents")
    texts = repartition_if_small(
        documents, "doc_id", splits_per_core=TEXT_SPLITS_PER_CORE, like=static_df
    )
    counts = count_words(texts)
    output = resolve_output_folder(spark, output, "stream-words")
    return upsert_aggregate(counts, ["word"], output, "counts", every)


def learn_from_stream(
    examples: DataFrame, layout: Layout, output: str, every: str | None = None
) -> Posterior:
    """Update the model with each micro-batch of examples, checkpointing it under ``models``."""
    model_log = StepLog(examples.sparkSession, f"{output}/models")

    def load_latest_posterior() -> Posterior:
        steps = list(model_log.finished())
        return (
            Posterior(**model_log.load_arrays(steps[-1]))
            if steps
            else Posterior.blank(layout)
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id:010d}"
        if step in model_log.finished():
            # Already applied before a restart. The batch must still run to commit streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            model_log.save_arrays(
                step,
                **update_posterior(load_latest_posterior(), batch_df, layout)._asdict(),
            )

    run(
        examples.sparkSession,
        examples.writeStream.foreachBatch(train_on_batch),
        output,
        every,
    )
    return load_latest_posterior()


def _load_or_create_layout(records: DataFrame, output: str) -> Layout:
    """Return the uncrossed layout pinned on the first run, which all saved weights depend on."""
    step_log = StepLog(records.sparkSession, output)
    if "layout" not in step_log.finished():
        layout = census.plain_layout(records)
        require_online_width(layout)
        step_log.save_arrays("layout", levels=json.dumps(layout.dictionary.leading))
    levels = json.loads(step_log.load_arrays("layout")["levels"])
    return Layout(census.ATTRIBUTES, LevelDictionary.of(levels))


def learn_and_score(
    submissions: DataFrame, records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Train on a deduplicated stream of submissions and score the census test records.

    The census supplies the layout's categorical levels; its labels are never used for training.
    """
    layout = _load_or_create_layout(records, output)
    labelled = census.drop_null_income(submissions)
    encoded = encode_valid_rows(
        labelled, layout, "submission_id", census.income_label()
    )
    examples = deduplicate_stream(encoded, "submission_id").drop("submission_id")
    posterior = learn_from_stream(examples, layout, output, every)
    test_df = census.examples(records, layout, "test", "record_id")
    return score_encoded(test_df, posterior.model(layout)).selectExpr(
        "record_id",
        "label",
        f"{posterior.examples_seen}L AS examples_seen",
        "probability",
    )


def stream_fit_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Train a classifier incrementally on incoming submissions and score the census test set."""
    submissions = stream_table(spark, data_dir, "intake_records", files_per_batch)
    output = resolve_output_folder(spark, output, "stream-fit")
    return learn_and_score(
        submissions, census.read_records(spark, data_dir), output, every
    )
