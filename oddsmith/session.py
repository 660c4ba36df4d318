"""SparkSession setup, with configuration and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SPARK_CONF = {
    # The JVM does not JIT-compile generated methods above this size, which wide tables can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "oddsmith") -> SparkSession:
    """Get or create the session, applying any ``SPARK_CONF`` settings the cluster has not set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in SPARK_CONF.items():
        if not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    overrides = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete each query's shuffle files when it ends. Use around steps that write their results."""
    return defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
