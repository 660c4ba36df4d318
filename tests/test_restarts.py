"""Test streaming jobs and upserts with incremental input, interruptions and restarts."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmith.plans import corpus_sql, serving, serving_sql
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.steps import StepLog
from oddsmith.sources.tables import SCHEMAS, table_path
from oddsmith.streaming import jobs, jobs_sql
from tests import dense
from tests.compare import assert_matches_sql


def deliver_incrementally(data_dir: str, table_name: str, target_dir: Path):
    """Copy a data directory, writing one table in three parts and yielding after each part."""
    table_dir = Path(table_path(str(target_dir), table_name))
    table_dir.mkdir(parents=True)
    for name in set(SCHEMAS) - {table_name}:
        shutil.copyfile(table_path(data_dir, name), table_path(str(target_dir), name))
    source_table = pq.read_table(table_path(data_dir, table_name))
    for part_idx in range(3):
        pq.write_table(source_table[part_idx::3], table_dir / f"{part_idx}.parquet")
        yield part_idx


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a stream failure between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.stream_load_lines, "train_lines", jobs_sql.TYPED_TRAIN_ROWS),
        (jobs.stream_predict, "intake_records", jobs_sql.SUBMISSION_PREDICTIONS),
        (jobs.stream_levels, "intake_records", jobs_sql.SUBMITTED_LEVELS),
        (jobs.stream_daily_metrics, "score_log", jobs_sql.DAILY_METRICS),
        (jobs.stream_word_count, "documents", corpus_sql.WORD_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job, table, sql
):
    for part_idx in deliver_incrementally(awkward_dir, table, tmp_path / "data"):
        result_df = job(spark, str(tmp_path / "data"), str(tmp_path / "out"))
        if part_idx == 1:
            remove_last_commit(tmp_path / "out")
    assert_matches_sql(result_df, sql, awkward_dir)
    # Only the RocksDB state store writes changelog files.
    assert any(tmp_path.rglob("*.changelog")) == (job is not jobs.stream_load_lines)


def test_configured_state_store_provider_is_not_overridden(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    session.conf.set("spark.sql.streaming.stateStore.providerClass", hdfs_provider)
    jobs.stream_daily_metrics(session, awkward_dir, str(tmp_path))
    assert any(tmp_path.rglob("*.delta")) and not any(tmp_path.rglob("*.changelog"))


def test_streaming_fit_applies_each_submission_exactly_once(
    spark, medium_dir, tmp_path
):
    for part_idx in deliver_incrementally(
        medium_dir, "intake_records", tmp_path / "data"
    ):
        result_df = jobs.stream_fit_logistic(
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
        if part_idx == 1:
            remove_last_commit(tmp_path / "out")
            # A level added to the census later must not shift the feature indices of saved weights.
            records = pq.read_table(
                census_path := tmp_path / "data/census_records.parquet"
            )
            new_record = {"record_id": -1, "subset": "train", "workclass": "A new one"}
            new_rows = pa.Table.from_pylist([new_record], records.schema)
            pq.write_table(pa.concat_tables([records, new_rows]), census_path)
    people = dense.read_people(medium_dir)
    submissions = dense.read_people(medium_dir, "intake_records")
    scored = result_df.toPandas()
    assert set(scored.examples_seen) == {
        len(dense.usable_submissions(submissions, people))
    }
    assert len(StepLog(spark, str(tmp_path / "out/models")).finished()) == 3
    assert dense.reference_roc_auc(scored.probability, scored.label) > 0.75


def test_interrupted_upsert_stays_readable_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_merge = KeyedTable.merge

    def fail_on_february_batch(table, batch_name, df):
        if batch_name.startswith("2025-02"):
            raise InterruptedError
        original_merge(table, batch_name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_on_february_batch)
        serving.upsert_latest_scores(spark, awkward_dir, output_dir)
    intake = pd.read_parquet(table_path(awkward_dir, "intake_records"))
    table = serving.latest_scores(spark, output_dir)
    assert (
        table.read().count()
        == intake[intake.received_at.dt.month == 1].form_id.nunique()
    )

    result_df = serving.upsert_latest_scores(spark, awkward_dir, output_dir)
    assert_matches_sql(result_df, serving_sql.LATEST_SCORES, awkward_dir)
    assert [batch_name[:7] for batch_name in table.batches()] == [
        "2025-01",
        "2025-02",
        "2025-03",
    ]


def test_upsert_picks_up_late_data_and_newer_model(spark, awkward_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for part_idx in deliver_incrementally(
        awkward_dir, "intake_records", tmp_path / "data"
    ):
        if part_idx == 1:
            models = pq.read_table(table_path(data_dir, "saved_models")).sort_by(
                "model_id"
            )
            pq.write_table(models[:1], table_path(data_dir, "saved_models"))
            serving.upsert_latest_scores(spark, data_dir, output_dir)
            pq.write_table(models, table_path(data_dir, "saved_models"))
    result_df = serving.upsert_latest_scores(spark, data_dir, output_dir)
    assert_matches_sql(result_df, serving_sql.LATEST_SCORES, awkward_dir)
    intake = pd.read_parquet(table_path(awkward_dir, "intake_records"))
    null_form_rows = serving.without_form(spark, output_dir).read().toPandas()
    assert sorted(null_form_rows.submission_id) == sorted(
        set(intake[intake.form_id.isna()].submission_id)
    )


def test_upsert_reprocesses_only_the_day_of_a_new_submission(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(awkward_dir, str(tmp_path / "data"))
    output_dir = str(tmp_path / "out")
    intake_path = table_path(data_dir, "intake_records")
    intake = pq.read_table(intake_path)
    pq.write_table(intake[1:], intake_path)
    serving.upsert_latest_scores(spark, data_dir, output_dir)
    pq.write_table(intake, intake_path)
    original_merge = serving.merge_submissions
    batch_sizes = []

    def merge_spy(batch_name, batch_df, *args):
        batch_sizes.append(batch_df.count())
        original_merge(batch_name, batch_df, *args)

    monkeypatch.setattr(serving, "merge_submissions", merge_spy)
    for _ in range(2):
        result_df = serving.upsert_latest_scores(spark, data_dir, output_dir)
    received_dates = intake["received_at"].to_pandas().dt.date
    assert batch_sizes == [(received_dates == received_dates[0]).sum()]
    assert_matches_sql(result_df, serving_sql.LATEST_SCORES, awkward_dir)


def test_merge_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    schema = "key int, moment timestamp, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["moment"], snapshot_every=2
    )
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 6, 1)
    assert table.read().collect() == []
    batches = [
        [(1, later_ts, "a"), (2, None, "b")],
        [(1, earlier_ts, "c")],
        [],
        [(2, earlier_ts, "d")],
        [(2, None, "e")],
    ]
    for batch_id, rows in enumerate(batches):
        table.merge(str(batch_id), spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, table.read().collect())) == [
        (1, later_ts, "a"),
        (2, earlier_ts, "d"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_failed_step_is_not_marked_finished(spark, tmp_path):
    step_log = StepLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), step_log.attempt("step-0.5") as path:
        spark.range(3).write.parquet(path)
        raise InterruptedError
    assert step_log.finished() == {}
    with step_log.attempt("step-0.5") as path:
        spark.range(2).write.parquet(path)
    assert spark.read.parquet(step_log.finished()["step-0.5"]).count() == 2
