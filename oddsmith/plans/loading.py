"""Inspection, validation and loading of raw comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import repartition_if_small
from oddsmith.functions.literals import column
from oddsmith.functions.text import raw_fields, trim_text, strip_trailing_period
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.sources.delimited import (
    parse_and_validate_lines,
    load_lines,
    select_rejected_lines,
    select_valid_rows,
)
from oddsmith.sources.descriptor import number_names, read_descriptor
from oddsmith.sources.folders import resolve_output_folder, store
from oddsmith.sources.lines import read_lines, read_subsets, union_subsets
from oddsmith.sources.tables import line_table_paths, read_table


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank train and test lines."""
    _, train_path, test_path = line_table_paths(data_dir)
    return read_subsets(spark, train=train_path, test=test_path)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test lines, keeping duplicates and blank lines."""
    return union_subsets(
        {
            subset: read_table(spark, data_dir, f"{subset}_lines")
            for subset in ("train", "test")
        }
    )


def strip_terminator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing period that some files use as a line terminator."""
    return scan_lines(spark, data_dir).withColumn(
        "line", strip_trailing_period(F.col("line"))
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the test lines into indexed fields without a descriptor, to inspect file structure."""
    lines = read_lines(spark, line_table_paths(data_dir).test)
    fields = F.posexplode(raw_fields(F.col("line"))).alias("field_idx", "field")
    return lines.select("line_id", fields).withColumn(
        "field", trim_text(F.col("field"))
    )


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row IDs to the non-blank lines of each file, in file order."""
    lines = scan_lines(spark, data_dir)
    all_lines = union_all(spark, data_dir)
    numbered_df = add_row_numbers(
        lines, F.col("line_id"), "row_id", ["subset"], like=all_lines
    )
    return numbered_df.select("subset", "line_id", "row_id", "line")


def cast_continuous(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the continuous fields of the valid lines to doubles, regardless of numeric format.

    With ``strict``, an invalid line fails the job instead of being skipped.
    """
    fields = read_descriptor(spark, line_table_paths(data_dir).descriptor)
    valid_df = select_valid_rows(
        parse_and_validate_lines(
            repartition_if_small(scan_lines(spark, data_dir), "line_id"), fields
        ),
        strict,
    )
    return valid_df.select("subset", "line_id", *map(column, number_names(fields)))


def load_files(
    spark: SparkSession, descriptor: str, train: str, test: str, output: str
) -> DataFrame:
    """Load the train and test files into one typed table, using the descriptor as the schema.

    Writes valid rows to ``lines/shelf=typed``, and invalid lines with their rejection reason to
    ``lines/shelf=quarantine``.
    """
    lines = repartition_if_small(read_subsets(spark, train=train, test=test), "line_id")
    return load_lines(lines, read_descriptor(spark, descriptor), f"{output}/lines")


def load_described(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``load_files`` on the line tables in ``data_dir``."""
    return load_files(
        spark, *line_table_paths(data_dir), resolve_output_folder(spark, output, "load")
    )


def validate_files(
    spark: SparkSession, descriptor: str, train: str, test: str, output: str
) -> DataFrame:
    """Return each invalid line's rejection reason, and write the raw line to ``quarantine``."""
    lines = repartition_if_small(read_subsets(spark, train=train, test=test), "line_id")
    parsed_df = parse_and_validate_lines(lines, read_descriptor(spark, descriptor))
    return store(
        select_rejected_lines(parsed_df, "subset", "line_id"), f"{output}/quarantine"
    ).drop("line")


def validate_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``validate_files`` on the line tables in ``data_dir``."""
    return validate_files(
        spark,
        *line_table_paths(data_dir),
        resolve_output_folder(spark, output, "validate"),
    )
