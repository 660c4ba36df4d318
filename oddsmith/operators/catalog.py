"""Map a layout's feature indices to readable names for interpreting vectors and weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows
from oddsmith.functions.literals import array_literal, count_at_most
from oddsmith.operators.joins import lookup
from oddsmith.operators.layout import CROSS_SEPARATOR, INDICATOR_NAME, Layout

INTERCEPT_IDX = -1
INTERCEPT_NAME = "(intercept)"
SLOTS_PER_TASK = 200_000


def _select_with_feature_name(
    joined_df: DataFrame, columns: list[str], feature: Column
) -> DataFrame:
    insert_idx = columns.index("feature_idx") + 1
    return joined_df.select(
        *columns[:insert_idx], feature.alias("feature"), *columns[insert_idx:]
    )


def _base_feature_names(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return the ``slot`` and ``name`` of every base (uncrossed) feature."""
    numeric_features, categorical_attrs = [], []
    for field, block in zip(layout.attributes, layout.plain_blocks):
        if field.continuous:
            numeric_features.append((block.first_slot, field.name))
        else:
            start = {
                "slot": block.first_slot,
                "level": layout.dictionary.level_at(field.name, 0),
            }
            categorical_attrs.append({"name": field.name, "start": start})
    starts = array_literal(
        categorical_attrs,
        "array<struct<name:string,start:struct<slot:long,level:string>>>",
    )
    start = F.map_from_entries(starts)[F.col("col_name")]
    indicators_df = (
        layout.dictionary.table(spark)
        .filter(start.isNotNull() & (F.col("level_idx") > 0))
        .select(
            (start["slot"] + F.col("level_idx") - 1).alias("slot"),
            F.format_string(INDICATOR_NAME, "col_name", start["level"], "level").alias(
                "name"
            ),
        )
    )
    return indicators_df.unionByName(
        create_df_from_rows(spark, numeric_features, "slot bigint, name string")
    )


def _max_name_bytes(layout: Layout) -> int | None:
    """Return an upper bound on the size of a feature name in bytes, or ``None`` if unknown.

    The name of a feature cross contains up to two column names, four levels and separators.
    """
    level_bytes = layout.dictionary.longest
    column_bytes = max(
        (len(field.name.encode()) for field in layout.attributes), default=0
    )
    return None if level_bytes is None else 2 * column_bytes + 4 * level_bytes + 16


def with_feature_names(df: DataFrame, layout: Layout) -> DataFrame:
    """Insert ``feature`` after ``feature_idx`` by resolving each index to one or two base features."""
    base_blocks = layout.plain_blocks
    blocks = [
        {
            "first": block.first_slot,
            "stride": block.stride,
            "left": base_blocks[block.left].first_slot,
            "right": (
                None if block.right is None else base_blocks[block.right].first_slot
            ),
        }
        for block in layout.blocks
        if block.width
    ]
    block_offsets = array_literal([block["first"] for block in blocks], "array<bigint>")
    block = F.get(
        array_literal(
            blocks, "array<struct<first:long,stride:long,left:long,right:long>>"
        ),
        count_at_most(block_offsets, len(blocks), F.col("feature_idx")) - 1,
    )
    resolved_df = df.withColumn("_block", block).selectExpr(
        "*",
        "_block.left + (feature_idx - _block.first) DIV _block.stride AS _left",
        "_block.right + (feature_idx - _block.first) % _block.stride AS _right",
    )
    names_df = _base_feature_names(df.sparkSession, layout)
    base_width = sum(block.width for block in base_blocks)
    for side in ("_left", "_right"):
        side_names_df = names_df.toDF(side, f"{side}_name")
        resolved_df = lookup(
            resolved_df,
            side_names_df,
            [side],
            base_width,
            text_bytes=_max_name_bytes(layout),
        )
    full_name = F.concat_ws(CROSS_SEPARATOR, "_left_name", "_right_name")
    feature = F.when(F.col("feature_idx") == INTERCEPT_IDX, INTERCEPT_NAME).otherwise(
        full_name
    )
    return _select_with_feature_name(resolved_df, df.columns, feature)


def feature_catalog(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return ``feature_idx`` and ``feature`` for every slot, including those no row uses."""
    slots_df = spark.range(0, layout.width, 1, layout.width // SLOTS_PER_TASK + 1)
    return with_feature_names(slots_df.toDF("feature_idx"), layout)


def look_up_feature_names(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``feature`` by joining the feature catalog, so each name is built only once.

    Prefer this to ``with_feature_names`` when there are far more rows than features.
    """
    catalog_df = feature_catalog(df.sparkSession, layout)
    joined_df = lookup(
        df,
        catalog_df,
        ["feature_idx"],
        layout.width,
        text_bytes=_max_name_bytes(layout),
    )
    return _select_with_feature_name(joined_df, df.columns, F.col("feature"))
