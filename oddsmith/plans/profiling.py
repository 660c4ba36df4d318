"""Census data profiling: categorical levels, class balance and encoded feature width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith import census
from oddsmith.frames import create_df_from_rows
from oddsmith.operators.layout import all_attribute_pairs, build_blocks, attribute_width
from oddsmith.operators.level_counts import coverage_by_level, log_odds_by_level
from oddsmith.operators.levels import (
    binary_label,
    count_levels,
    distinct_levels,
    add_level_index,
    second_level,
)
from oddsmith.operators.sampling import count_classes
from oddsmith.operators.sketches import estimate_level_counts
from oddsmith.sources.descriptor import category_names
from oddsmith.sources.folders import stage


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sorted levels of every categorical column, including the employer."""
    columns = [*census.CATEGORICAL_COLUMNS, census.TARGET_COLUMN, *census.GROUP_COLUMNS]
    levels_df = distinct_levels(census.read_records(spark, data_dir), columns)
    return add_level_index(stage(levels_df, "levels"))


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to help choose which columns to encode and cross."""
    columns = [*census.ATTRIBUTE_NAMES, *census.GROUP_COLUMNS]
    return estimate_level_counts(census.read_records(spark, data_dir), columns)


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each level's train and test rows, to find levels that are unseen during training."""
    columns = [*census.CATEGORICAL_COLUMNS, *census.GROUP_COLUMNS]
    return coverage_by_level(census.read_records(spark, data_dir), columns)


def layout_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crossed layout's block widths, with district and employer, without encoding."""
    fields = [*census.ATTRIBUTES, census.DISTRICT, census.EMPLOYER]
    columns = category_names(fields)
    cardinalities = count_levels(
        distinct_levels(census.read_records(spark, data_dir), columns), columns
    )
    widths = [
        attribute_width(field, cardinalities.get(field.name, 0)) for field in fields
    ]
    names_by_idx = dict(enumerate(field.name for field in fields))
    block_rows = [
        (
            block_idx,
            names_by_idx[block.left],
            names_by_idx.get(block.right),
            block.width,
            block.first_slot,
        )
        for block_idx, block in enumerate(
            build_blocks(widths, all_attribute_pairs(len(fields)))
        )
    ]
    schema = (
        "block_idx int, col_a string, col_b string, width bigint, first_slot bigint"
    )
    return create_df_from_rows(spark, block_rows, schema)


def label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record 1 for the second sorted income level, 0 for others, and null if missing."""
    records = census.read_records(spark, data_dir)
    label = binary_label(
        census.TARGET_COLUMN, second_level(records, census.TARGET_COLUMN)
    )
    return records.select("record_id", "subset", census.TARGET_COLUMN, label)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of both classes in each subset, and identify the majority class."""
    labelled_df = census.drop_null_income(label_records(spark, data_dir))
    counts_df = count_classes(labelled_df, ["subset"]).selectExpr(
        "subset",
        "stack(2, 0, negatives, positives, 1, positives, negatives) AS (label, records, others)",
    )
    return counts_df.selectExpr(
        "subset",
        "label",
        "records",
        "records / (records + others) AS share",
        "CASE WHEN records > others THEN 'majority' WHEN records < others THEN 'minority' "
        "ELSE 'equal' END AS class_role",
    )


def level_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each level's log odds of a high income in the training set.

    A level's weight is its log odds ratio relative to the baseline level.
    """
    train_df = census.drop_null_income(
        census.filter_subset(census.read_records(spark, data_dir), "train")
    )
    return log_odds_by_level(
        train_df.select("*", census.income_label()), census.CATEGORICAL_COLUMNS
    )
