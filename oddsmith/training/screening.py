"""Screen pairwise crosses of categorical features by their gain over an additive model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import array_literal
from oddsmith.operators.encoding import encode
from oddsmith.operators.layout import Layout, all_attribute_pairs
from oddsmith.sources.descriptor import Field
from oddsmith.sources.folders import materialize_summary
from oddsmith.training.grouped import fit_per_group


def compute_cross_gains(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return each pair's mean log loss on ``label`` with and without its cross, and the gain.

    A single scan builds every pair's contingency table of observed cells. The crossed model
    predicts each cell's positive rate, and the additive models are fitted on the aggregated cells
    instead of the raw rows.
    """
    layout = Layout.discover(
        df, [Field(name, continuous=False) for name in categorical_cols]
    )
    pairs = all_attribute_pairs(len(categorical_cols))
    pair_indices = array_literal(
        [{"a": a, "b": b} for a, b in pairs], "array<struct<a:int,b:int>>"
    )
    # In a cell's codes, every column outside the pair is set to its baseline level.
    codes_sql = ", ".join(
        f"CASE {i} WHEN sides.a THEN code_a WHEN sides.b THEN code_b ELSE 0D END"
        for i in range(len(categorical_cols))
    )
    counts_df = (
        encode(df, layout, "label")
        .select("*", F.posexplode(pair_indices).alias("pair", "sides"))
        .groupBy(
            "pair",
            F.expr("bigint(codes[sides.a]) AS code_a"),
            F.expr("bigint(codes[sides.b]) AS code_b"),
        )
        .agg(F.count("*").alias("copies"), F.avg("label").alias("label"))
        .withColumn("sides", F.get(pair_indices, "pair"))
        .selectExpr("pair", f"array({codes_sql}) AS codes", "label", "copies")
    )
    cells_df, _ = materialize_summary(counts_df, "cells")

    entropy_sql = "zeroifnull(-label * ln(label) - (1 - label) * ln(1 - label))"
    crossed_loss_df = cells_df.groupBy("pair").agg(
        F.expr(f"sum(copies * {entropy_sql}) / sum(copies) AS crossed_loss")
    )
    pair_names = array_literal(
        [[categorical_cols[a], categorical_cols[b]] for a, b in pairs],
        "array<array<string>>",
    )
    return (
        fit_per_group(cells_df, layout, "pair", penalty=0.0)
        .join(crossed_loss_df, "pair")
        .withColumn("names", F.get(pair_names, "pair"))
        .selectExpr(
            "names[0] AS col_a",
            "names[1] AS col_b",
            "rows AS cells",
            "crossed_loss",
            "zeroifnull(objective) AS additive_loss",
            "zeroifnull(objective) - crossed_loss AS gain",
        )
    )
