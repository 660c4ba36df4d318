"""Deterministic sampling, splitting and class balancing of the census data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import repartition_if_small
from oddsmith.functions.draws import SAMPLE_SEED, SPLIT_SEED, TRAIN_FRACTION, side
from oddsmith.operators.sampling import (
    oversample_minority,
    exact_sample_conditions,
    is_skewed,
    explode_copies,
    require_both_classes,
)
from oddsmith.session import run_concurrently
from oddsmith.sources.folders import resolve_output_folder, store, store_report


def sample_exact(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw exactly a percentage of the records, rounded down, without replacement."""
    records = census.read_records(spark, data_dir)
    row_count = records.count()
    (is_sampled,) = exact_sample_conditions(
        records, "record_id", [row_count * percent // 100], row_count, seed
    )
    return records.filter(is_sampled).select(
        "record_id", "subset", "employer_id", census.TARGET_COLUMN
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign each record to ``train`` with probability ``train_share``, else to ``holdout``."""
    split_col = side("record_id", train_share, seed).alias("side")
    return census.read_records(spark, data_dir).select("record_id", split_col)


def oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Oversample each subset to an exact class balance, and return each record's number of copies.

    Writes the ``balanced`` table, with one row per copy, and the ``class_counts`` before and after
    oversampling.
    """
    output = resolve_output_folder(spark, output, "oversample")
    records = census.drop_null_income(census.read_records(spark, data_dir))
    balanced_df, counts_df = oversample_minority(
        records.select("*", census.income_label()), "record_id", by="subset"
    )
    exploded_df = explode_copies(
        repartition_if_small(balanced_df, "record_id", like=records),
        is_skewed(counts_df),
    )
    write_tasks = [
        partial(store, exploded_df, f"{output}/balanced"),
        partial(store_report, counts_df, f"{output}/class_counts"),
    ]
    run_concurrently(spark, write_tasks)
    return balanced_df.select("record_id", "subset", "label", "copies")


def split_and_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split first and oversample only the training split, so no record leaks into the holdout.

    Writes ``train``, with one row per copy, and the unmodified ``holdout``.
    """
    output = resolve_output_folder(spark, output, "split-and-balance")
    records = census.drop_incomplete_records(census.read_records(spark, data_dir))
    split_df = records.select(
        "*", census.income_label(), side("record_id").alias("side")
    )
    train_df, counts_df = oversample_minority(
        split_df.filter("side = 'train'"), "record_id", by="side"
    )
    if counts_df.isEmpty():
        require_both_classes(0, 0, "The side 'train'")
    holdout_df = split_df.filter("side = 'holdout'")
    exploded_df = explode_copies(
        repartition_if_small(train_df, "record_id", like=records), is_skewed(counts_df)
    )
    write_tasks = [
        partial(store, exploded_df, f"{output}/train"),
        partial(store, holdout_df, f"{output}/holdout"),
    ]
    run_concurrently(spark, write_tasks)
    combined_df = train_df.unionByName(holdout_df.withColumn("copies", F.lit(1)))
    return combined_df.select("record_id", "label", "side", "copies")
