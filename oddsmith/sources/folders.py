"""Helpers for folders and small files on any Hadoop file system, and for shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SETTLED_ROWS = 10_000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmith-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = f"{_get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_report(rows: DataFrame, path: str) -> None:
    """Write a summary as a new Parquet table, rebalancing partitions to avoid small files."""
    rows.hint("rebalance").write.parquet(path)


def stage(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch space so that it survives executor loss."""
    return store(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", *partition_by
    )


def materialize_summary(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize a typically small summary for reuse, and return it with its row count.

    Results of up to ``SETTLED_ROWS`` rows are collected and inlined in the query plan. Larger
    results are staged in scratch space.
    """
    arrow_table = rows.limit(SETTLED_ROWS + 1).toArrow()
    if arrow_table.num_rows <= SETTLED_ROWS:
        return (
            rows.sparkSession.createDataFrame(arrow_table, rows.schema),
            arrow_table.num_rows,
        )
    staged_df = stage(rows, purpose)
    return staged_df, staged_df.count()


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder for the job."""
    return output or create_scratch_folder(spark, job)
