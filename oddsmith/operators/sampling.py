"""Deterministic exact-size sampling and class balancing, without a full sort or shuffle.

A seeded hash of the key defines a random row order, so sampling n rows is a filter on the hash and
key of the n-th row (the cutoff). Hashes are uniformly distributed, so the cutoff falls in a narrow
window that is known in advance. Rows below the window are only counted, and only rows inside it
are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions.draws import SAMPLE_SEED, hash_uniform
from oddsmith.functions.literals import array_literal
from oddsmith.operators.joins import lookup
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.folders import materialize_summary

# Half-width of the cutoff window, in multiples of sqrt(row count). By Hoeffding's inequality, the
# probability that the n-th row falls outside the window is below 1e-21.
CUTOFF_WINDOW_STDDEVS = 5
# Maximum number of copies of a row to generate per chunk.
COPIES_PER_CHUNK = 1000


def require_both_classes(positives: float, negatives: float, dataset_name: str) -> None:
    if not (positives and negatives):
        raise ValueError(
            f"{dataset_name} lacks a class: it has {positives:.0f} positive and "
            f"{negatives:.0f} negative rows"
        )


def _find_sample_cutoffs(
    df: DataFrame, key_col: str, seed: int, by: Sequence[str]
) -> DataFrame:
    """Find the cutoff (``_draw``, ``_key``): the ``_quota``-th of each group's ``_size`` rows."""
    row_hash = hash_uniform(key_col, seed)
    scaled_offset = (row_hash - F.expr("_quota / _size")) * F.sqrt("_size")
    sort_key = F.when(
        scaled_offset >= -CUTOFF_WINDOW_STDDEVS,
        F.struct(row_hash.alias("_draw"), F.col(key_col).alias("_key")),
    )
    group_cols = [*by, "_quota"]
    cutoff = F.max(F.when(F.expr("_drawn = _quota"), F.col("_place")))
    duplicate_key_error = F.raise_error(
        F.lit(f"Cannot draw exactly: {key_col} must not repeat")
    )
    return (
        df.filter((F.col("_quota") > 0) & (scaled_offset <= CUTOFF_WINDOW_STDDEVS))
        .groupBy(*group_cols, sort_key.alias("_place"))
        .count()
        .withColumn(
            "_drawn",
            F.sum("count").over(Window.partitionBy(group_cols).orderBy("_place")),
        )
        .groupBy(group_cols)
        .agg(F.coalesce(cutoff, duplicate_key_error).alias("_last"))
        .select(*group_cols, "_last.*")
    )


def _is_within_cutoff(
    key_col: str, seed: int, cutoff_hash: Column, cutoff_key: Column
) -> Column:
    row_hash = hash_uniform(key_col, seed)
    return (row_hash < cutoff_hash) | (
        (row_hash == cutoff_hash) & (F.col(key_col) <= cutoff_key)
    )


def exact_sample_conditions(
    df: DataFrame,
    key_col: str,
    sample_sizes: Sequence[int],
    total_rows: int,
    seed: int = SAMPLE_SEED,
) -> list[Column]:
    """Return one filter condition per sample size, each matching exactly that many rows.

    ``total_rows`` is the row count of ``df``, and ``key_col`` must be unique. Samples are nested:
    each contains all the smaller ones.
    """
    if not all(0 <= size <= total_rows for size in sample_sizes):
        raise ValueError(
            f"Cannot draw {list(sample_sizes)} of {total_rows} rows without replacement"
        )
    quotas = F.explode(array_literal(sorted(set(sample_sizes)), "array<bigint>")).alias(
        "_quota"
    )
    cutoffs_df = _find_sample_cutoffs(
        df.select(key_col, quotas, F.lit(total_rows).alias("_size")), key_col, seed, []
    )
    cutoff_by_size = {
        quota: (F.lit(cutoff_hash), F.lit(cutoff_key))
        for quota, cutoff_hash, cutoff_key in cutoffs_df.collect()
    }
    return [
        (
            _is_within_cutoff(key_col, seed, *cutoff_by_size[size])
            if size
            else F.lit(False)
        )
        for size in sample_sizes
    ]


def count_classes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    return df.groupBy(*by).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def oversample_minority(
    df: DataFrame, key_col: str, by: str, seed: int = SAMPLE_SEED
) -> tuple[DataFrame, DataFrame]:
    """Add a ``copies`` column that oversamples each group's minority class to the majority size.

    All minority rows get the same number of copies, and an exact-size sample of them gets one more
    to cover the remainder. ``key_col`` must be unique within a group and ``by`` must not be null.
    Also returns each group's original ``positives`` and ``negatives`` counts, and
    ``balanced_class_rows``, the size of each class after oversampling.
    """
    counts_df, num_groups = materialize_summary(count_classes(df, [by]), "class-counts")
    for group, positives, negatives in counts_df.filter(
        "positives = 0 OR negatives = 0"
    ).take(1):
        require_both_classes(positives, negatives, f"The {by} {group!r}")
    counts_df = counts_df.withColumn(
        "balanced_class_rows", F.greatest("positives", "negatives")
    )

    join_keys = [by, "label"]
    quotas_df = counts_df.selectExpr(
        by,
        "int(positives < negatives) AS label",
        "least(positives, negatives) AS _size",
        "balanced_class_rows DIV _size AS _whole",
        "balanced_class_rows % _size AS _quota",
    )
    cutoffs_df = _find_sample_cutoffs(
        lookup(df, quotas_df, join_keys, num_groups), key_col, seed, join_keys
    )
    cutoffs_df, _ = materialize_summary(cutoffs_df.drop("_quota"), "last-drawn")

    is_sampled = _is_within_cutoff(key_col, seed, F.col("_draw"), F.col("_key"))
    copies = F.coalesce("_whole", F.lit(1)) + F.when(is_sampled, 1).otherwise(0)
    joined_df = lookup(
        lookup(df, quotas_df, join_keys, num_groups), cutoffs_df, join_keys, num_groups
    )
    return joined_df.select(*df.columns, copies.alias("copies")), counts_df


def is_skewed(counts_df: DataFrame) -> bool:
    """Check whether the counts from ``oversample_minority`` imply very many copies of few rows."""
    skew_condition = (
        f"balanced_class_rows > {COPIES_PER_CHUNK} * least(positives, negatives)"
    )
    return not counts_df.filter(skew_condition).isEmpty()


def explode_copies(df: DataFrame, skewed: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times. If ``skewed``, repartition to spread the work evenly."""
    chunks_df = df.withColumn(
        "copies", F.expr(f"explode(sequence(copies, 1, -{COPIES_PER_CHUNK}))")
    )
    if skewed:
        chunks_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    copy_index = F.expr(f"explode(sequence(1, least(copies, {COPIES_PER_CHUNK})))")
    return chunks_df.withColumn("copies", copy_index).drop("copies")


def with_copies(examples: DataFrame) -> DataFrame:
    """Cast ``copies`` to double, defaulting to 1 if the column is missing."""
    copies = F.col("copies") if "copies" in examples.columns else F.lit(1)
    return examples.withColumn("copies", copies.cast("double"))
