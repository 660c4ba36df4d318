"""Test row numbering, running totals and lookup joins on the code paths for large, skewed input."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsmith.operators import joins, levels, ordering
from oddsmith.plans import (
    features,
    features_sql,
    inspection,
    inspection_sql,
    serving,
    serving_sql,
)
from oddsmith.sources import folders
from oddsmith.streaming.sinks import append_to_table
from tests.compare import assert_matches_sql


@pytest.fixture
def skewed(unmerged):
    """Return a DataFrame in which a third of the rows have key 7 and a sixth have a null key."""
    return unmerged.range(90_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    )


def has_same_rows(actual_df, expected_df) -> bool:
    sort_keys = [(name, "ascending") for name in actual_df.columns]
    actual, expected = (
        df.toArrow().sort_by(sort_keys)
        for df in (actual_df, expected_df.select(actual_df.columns))
    )
    return actual.to_pydict() == expected.to_pydict()


@pytest.mark.parametrize(
    "order", ["xxhash64(id)", "string(id)", "struct(-(id % 2), id / 7)"]
)
def test_running_totals_match_window_function(skewed, order):
    actual_df = ordering.running_totals(
        skewed, F.expr(order), {"sum": F.col("id") % 5}, ["key"]
    )
    window = Window.partitionBy("key")
    sum_expr = F.sum(F.col("id") % 5)
    expected_df = skewed.withColumns(
        {
            "sum": sum_expr.over(window.orderBy(F.expr(order))),
            "sum_total": sum_expr.over(window),
        }
    )
    assert has_same_rows(actual_df, expected_df)


def test_range_buckets_stay_balanced_for_clustered_sort_keys(skewed):
    clustered_key = F.expr("IF(id < 10, id * 1e9, 0.5 + id * 1e-15)")
    buckets_df = skewed.select(
        ordering.range_bucket_id(skewed, clustered_key, 90_000).alias("range")
    )
    assert (
        max(row["count"] for row in buckets_df.groupBy("range").count().collect())
        < 25_000
    )


@pytest.mark.parametrize("size", [0, 90_000])
def test_running_totals_with_counter_match_window_function(skewed, size):
    sort_key = F.expr("struct(string(id % 2) AS file, id * 3 AS at)")
    value = F.col("id") % 5
    actual_df = ordering.running_totals(
        skewed, sort_key, {"sum": value}, ["key"], size, counter="at"
    )
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "sum": F.sum(value).over(window.orderBy(sort_key)),
            "sum_total": F.sum(value).over(window),
        }
    )
    assert has_same_rows(actual_df, expected_df)


def test_counter_splits_large_file_into_fixed_size_buckets(skewed):
    sort_key = F.expr("struct('only' AS file, id AS at)")
    bucket_counts_df = skewed.groupBy(
        ordering.range_bucket_id(skewed, sort_key, 90_000, "at")
    ).count()
    assert {row["count"] for row in bucket_counts_df.collect()} == {
        ordering.COUNTER_STEP
    }


def test_add_row_numbers_handles_empty_input(skewed):
    assert ordering.add_row_numbers(skewed.limit(0), F.col("id"), "n").collect() == []


def test_salted_lookup_matches_left_join_and_distributes_hot_keys(unmerged, skewed):
    lookup_df = unmerged.range(5, 900).selectExpr("int(id) AS key", "id * 2 AS twice")
    assert len(joins.compute_hot_key_salts(skewed, ["key"])) == 2
    joined_df = joins.lookup(skewed, lookup_df, ["key"])
    assert has_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("twice"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 90_000 / 4


def test_salted_lookup_distributes_duplicate_rows(unmerged):
    duplicates_df = unmerged.range(0, 40_000, 1, 40).selectExpr("id DIV 40000 AS key")
    joined_df = joins.lookup(
        duplicates_df, unmerged.range(9).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("value")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 40_000
        and max(row[1] for row in partition_counts) < 15_000
    )


def test_more_shuffle_partitions_lower_hot_key_threshold(unmerged, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    session = unmerged.newSession()
    df = session.range(100_000).selectExpr("IF(id < 50, 0, id) AS key")
    assert joins.compute_hot_key_salts(df, ["key"]) == {}
    session.conf.set("spark.sql.shuffle.partitions", 600)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 8)
    assert list(joins.compute_hot_key_salts(df, ["key"]).values()) == [4]


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_table_with_long_strings_is_not_broadcast(
    unmerged, monkeypatch, capsys, length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    lookup_df = unmerged.range(100).selectExpr("id", f"repeat('x', {length}) AS name")
    joins.lookup(unmerged.range(5), lookup_df, ["id"], 100).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_streaming_lookup_distributes_hot_key(unmerged, tmp_path):
    unmerged.range(4000).selectExpr("id", "0L AS key").write.parquet(f"{tmp_path}/in")
    stream_df = unmerged.readStream.schema("id long, key long").parquet(
        f"{tmp_path}/in"
    )
    joined_df = joins.lookup(
        stream_df, unmerged.range(9).selectExpr("id AS key", "id AS value"), ["key"]
    )
    with_partition_df = joined_df.withColumn("task", F.spark_partition_id())
    output_df = append_to_table(with_partition_df, str(tmp_path), "out", None)
    partition_counts = [
        count for _, count in output_df.groupBy("task").agg(F.count("value")).collect()
    ]
    assert sum(partition_counts) == 4000 and max(partition_counts) < 1500


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.feature_statistics, features_sql.FEATURE_STATISTICS),
        (features.cross_wide_pair, features_sql.EMPLOYER_OCCUPATION_SLOTS),
        (features.standardize_vectors, features_sql.SCALED_VECTORS),
        (inspection.evaluate_saved_models, inspection_sql.SAVED_MODEL_METRICS),
        (serving.unseen_levels, serving_sql.UNSEEN_LEVELS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_on_large_input_code_paths(
    unmerged, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(levels, "COLLECTED_LEVELS", 3)
    monkeypatch.setattr(levels, "INLINE_LEVELS", 3)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    monkeypatch.setattr(ordering, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(folders, "SETTLED_ROWS", 1)
    assert_matches_sql(job(unmerged, awkward_dir), sql, awkward_dir)
