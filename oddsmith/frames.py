"""Helpers for creating, caching and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.session import get_shuffle_partitions


def create_df_from_columns(
    spark: SparkSession, columns: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from model-sized lists or arrays, using Arrow to avoid a Spark job."""
    struct_type = StructType.fromDDL(schema)
    arrays = list(columns) or [[] for _ in struct_type]
    return spark.createDataFrame(
        pa.table(arrays, schema=to_arrow_schema(struct_type)), struct_type
    )


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return create_df_from_columns(spark, list(zip(*rows)), schema)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns without predicate pushdown, which would recompute them."""
    pushdown_barrier = F.explode(F.when(condition, F.array(F.lit(1))))
    return rows.withColumn("_kept", pushdown_barrier).drop("_kept")


def repartition_if_small(
    rows: DataFrame,
    *keys: str,
    splits_per_core: float = 0.5,
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A scan with more than ``splits_per_core`` partitions per core is returned unchanged. Passing
    ``keys`` avoids the sort that round-robin partitioning needs. For a stream or a join, pass a
    comparable plain scan as ``like`` and its partition count is used instead.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return (
        rows.repartition(num_cores, *keys)
        if num_partitions <= splits_per_core * num_cores
        else rows
    )


def group_without_coalescing(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows with a fixed partition count so adaptive query execution cannot coalesce them.
    Use this for work that is far more expensive than the data size suggests."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )
