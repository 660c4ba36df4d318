"""Read text lines with an ID that preserves file order when sorted."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.text import is_non_blank


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_non_blank(F.col("line")))


def read_lines(spark: SparkSession, path: str, id_column: str = "line_id") -> DataFrame:
    """Read the non-blank lines at ``path`` as columns ``line_id`` and ``line``.

    A path ending in ``.parquet`` is read as a table with ``line`` and a bigint ``id_column``. Any
    other path is read as a text file, folder or glob, ordered by file name. For text input, the ID
    is a struct of file, split and position, computed in a single scan. It depends on how Spark
    splits the files, so write the lines to storage before relying on it across jobs.
    """
    if is_parquet(path):
        df = spark.read.schema(f"{id_column} bigint, line string").parquet(path)
        lines = df.withColumnRenamed(id_column, "line_id")
    else:
        line_id = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            (F.monotonically_increasing_id() % (1 << 33)).alias("position"),
        )
        lines = spark.read.text(path).select(
            line_id.alias("line_id"), F.col("value").alias("line")
        )
    return drop_blank_lines(lines)


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``text`` column from a ``.parquet`` table, or from text files with one row per line."""
    if is_parquet(path):
        return spark.read.schema("text string").parquet(path)
    return spark.read.text(path).toDF("text")


def union_subsets(subsets: Mapping[str, DataFrame]) -> DataFrame:
    """Union same-schema DataFrames, keeping duplicates and prepending a ``subset`` name column."""
    tagged_dfs = [
        df.select(F.lit(name).alias("subset"), "*") for name, df in subsets.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def read_subsets(spark: SparkSession, **paths: str) -> DataFrame:
    """Read the non-blank lines of several named paths as ``subset``, ``line_id`` and ``line``."""
    return union_subsets(
        {name: read_lines(spark, path) for name, path in paths.items()}
    )
