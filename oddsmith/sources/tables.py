"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_PERSON_SCHEMA = (
    "age int, workclass string, fnlwgt int, education string, education_num int, "
    "marital_status string, occupation string, relationship string, race string, sex string, "
    "capital_gain int, capital_loss int, hours_per_week int, native_country string, income string"
)

SCHEMAS = {
    "census_records": (
        f"record_id bigint, subset string, district string, employer_id bigint, {_PERSON_SCHEMA}"
    ),
    "intake_records": (
        "submission_id bigint, form_id bigint, submitted_at timestamp, received_at timestamp, "
        + _PERSON_SCHEMA
    ),
    "descriptor_lines": "line_no bigint, line string",
    "train_lines": "line_id bigint, line string",
    "test_lines": "line_id bigint, line string",
    "score_log": (
        "score_id bigint, run_name string, record_id bigint, scored_at timestamp, "
        "score double, prediction int, label int"
    ),
    "coding_checks": "check_id bigint, coder string, predicted string, actual string",
    "saved_models": (
        "model_id bigint, crossed boolean, penalty double, intercept double, threshold double, "
        "attributes array<struct<name:string,continuous:boolean>>, pairs array<array<int>>"
    ),
    "saved_levels": "model_id bigint, col_name string, level string",
    "saved_weights": "model_id bigint, feature_idx bigint, weight double",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


class LineTablePaths(NamedTuple):
    descriptor: str
    train: str
    test: str


def line_table_paths(data_dir: str) -> LineTablePaths:
    """Return the paths of the tables that store raw text lines."""
    return LineTablePaths(
        *(table_path(data_dir, f"{name}_lines") for name in LineTablePaths._fields)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, from a single file or a folder that receives new files."""
    # The file stream source accepts a single file only if its path is written as a glob.
    path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
