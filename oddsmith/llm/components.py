"""Distributed connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.joins import lookup
from oddsmith.sources.folders import stage


def materialize(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Write a DataFrame to shared storage to truncate its lineage; return it and its row count."""
    staged_df = stage(df, purpose)
    return staged_df, staged_df.count()


def _relabel(
    df: DataFrame, col_name: str, mapping: DataFrame, mapping_count: int
) -> DataFrame:
    joined_df = lookup(df, mapping.toDF(col_name, "target"), [col_name], mapping_count)
    return joined_df.withColumn(col_name, F.coalesce("target", col_name)).select(
        df.columns
    )


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the component ``label`` of each ``node`` in edges ``a``, ``b``, and the node count.

    In each round, every node takes the smallest id among itself and its neighbours, and nodes with
    the same label merge. If the ids are hashes, even a path graph halves in every round.
    """
    rounds, num_edges = [], True
    while num_edges:
        nodes = edges.selectExpr("explode(array(a, b)) AS node", "least(a, b) AS low")
        rounds.append(
            materialize(
                nodes.groupBy("node").agg(F.min("low").alias("label")), "labels"
            )
        )
        relabeled = _relabel(_relabel(edges, "a", *rounds[-1]), "b", *rounds[-1])
        edges, num_edges = materialize(relabeled.filter("a != b").distinct(), "edges")
    labels, count = rounds.pop()
    for prev_labels, prev_count in reversed(rounds):
        labels = stage(_relabel(prev_labels, "label", labels, count), "labels")
        count = prev_count
    return labels, count
