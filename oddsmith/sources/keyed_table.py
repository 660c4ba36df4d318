"""A keyed Parquet table that supports batch upserts and exposes the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows
from oddsmith.sources.steps import StepLog

SNAPSHOT_INTERVAL = 16


class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``recency`` for each key.

    A merge writes only the deduplicated batch, so its cost scales with the batch, not the table.
    Every ``snapshot_every``-th merge writes a full snapshot, which bounds the number of deltas a
    reader has to combine. Folders older than the latest snapshot are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        recency: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spark = spark
        self.log = StepLog(spark, folder)
        self.schema = schema
        self.key = key
        self.recency = recency
        self.snapshot_every = snapshot_every

    def batches(self) -> list[str]:
        """Return the names of the merged batches, oldest first."""
        return [step.split("-", 2)[2] for step in self.log.finished()]

    def merge(self, batch_name: str, df: DataFrame, keys_repeat: bool = True) -> None:
        """Upsert a batch of rows. The operation is atomic and idempotent."""
        version = len(self.log.finished()) + 1
        if version % self.snapshot_every == 0:
            kind = "snapshot"
            df = self._winners(self._scan(self._live()).unionByName(df))
        else:
            kind = "changes"
            df = self._winners(df) if keys_repeat else df
        with self.log.attempt(f"{version:010d}-{kind}-{batch_name}") as path:
            df.write.parquet(path)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        paths = self._live()
        return self._winners(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    def _live(self) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent deltas."""
        paths: list[str] = []
        for step, path in self.log.finished().items():
            paths = [path] if step.split("-")[1] == "snapshot" else [*paths, path]
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_df_from_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        # Unlike a window, an aggregate reduces skewed keys before the shuffle. Nulls sort lowest.
        value_cols = [
            name for name in df.columns if name not in (*self.key, *self.recency)
        ]
        latest = F.max(F.struct(*self.recency, *value_cols)).alias("newest")
        return (
            df.groupBy(*self.key)
            .agg(latest)
            .select("*", "newest.*")
            .select(*df.columns)
        )
