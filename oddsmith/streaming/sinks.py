"""Streaming sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddsmith.session import defaults
from oddsmith.sources.keyed_table import KeyedTable

# Keys are never evicted from streaming state, so it must be able to grow beyond the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    """Process all available data and return, or keep running if given a trigger ``interval``.

    The interval is a duration such as ``1 minute``. State is kept in RocksDB unless the session
    configures a state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    with defaults(spark, STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    df: DataFrame, output: str, name: str, interval: str | None, *partition_by: str
) -> DataFrame:
    """Append a stream to a Parquet table and return the table.

    The file sink's metadata log guarantees exactly-once output.
    """
    path = f"{output}/{name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    run(df.sparkSession, writer, output, interval)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_aggregate(
    agg_df: DataFrame, key: Sequence[str], output: str, name: str, interval: str | None
) -> DataFrame:
    """Upsert each micro-batch's changed aggregate rows into a keyed table and return the table."""
    schema = f"{agg_df.schema.toDDL()}, batch_id bigint"
    table = KeyedTable(
        agg_df.sparkSession, f"{output}/{name}", schema, key, ["batch_id"]
    )

    # The upsert is idempotent: a replayed batch has the same aggregates and the same batch ID.
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        table.merge(str(batch_id), versioned_df, keys_repeat=False)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run(agg_df.sparkSession, writer, output, interval)
    return table.read().drop("batch_id")
