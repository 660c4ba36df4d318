"""Census feature engineering: feature names, dummy encoding, crosses, statistics and scaling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.frames import repartition_if_small
from oddsmith.operators import catalog
from oddsmith.operators.encoding import (
    explode_block_entries,
    dense_features,
    encode,
    explode_nonzero_entries,
    with_scalar_crosses,
    with_sparse_features,
)
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import (
    LevelDictionary,
    binary_label,
    distinct_levels,
    second_level,
)
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.operators.scaling import standardize_columns, standardize_array_column
from oddsmith.session import run_concurrently
from oddsmith.sources.descriptor import Field
from oddsmith.sources.tables import read_table
from oddsmith.training.correlation import find_correlated_slots
from oddsmith.training.statistics import slot_statistics

# One cross of each type: categorical x categorical, numeric x categorical, numeric x numeric.
SELECTED_PAIRS = (
    ("education", "occupation"),
    ("age", "workclass"),
    ("fnlwgt", "capital_gain"),
)


def _encode_records(records: DataFrame, layout: Layout) -> DataFrame:
    return encode(
        repartition_if_small(census.drop_null_numerics(records), "record_id"),
        layout,
        "record_id",
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each slot of the crossed layout to a feature name, to interpret vectors and weights."""
    layout = census.plain_layout(census.read_records(spark, data_dir))
    return catalog.feature_catalog(spark, layout.crossed())


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each record: k levels become k - 1 indicators, and numeric values pass through.

    Returns one row per record and attribute, omitting baseline levels and zeros.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records)
    return explode_nonzero_entries(_encode_records(records, layout), layout).selectExpr(
        "record_id", "block AS col_name", "block_width", "slot", "feature_value"
    )


def cross_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross the ``SELECTED_PAIRS`` and return each record's slot and value in each pair's block."""
    records = census.read_records(spark, data_dir)
    selected_names = {name for pair in SELECTED_PAIRS for name in pair}
    attributes = [
        attribute for attribute in census.ATTRIBUTES if attribute.name in selected_names
    ]
    layout = Layout.discover(records, attributes).crossed(SELECTED_PAIRS)
    encoded_df = encode(census.drop_null_numerics(records), layout, "record_id")
    return explode_block_entries(encoded_df, layout, layout.cross_blocks).selectExpr(
        "record_id", "block AS pair", "block_width", "slot", "feature_value"
    )


def cross_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each record into a sparse vector of its attributes and all their pairwise crosses."""
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    return with_sparse_features(_encode_records(records, layout), layout)


def scalar_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one interaction term per attribute pair, as a compact alternative to full crosses.

    Each term is the product of the two attributes, where a categorical attribute is 0 at its
    baseline and 1 at any other level. Records with a null numeric value are kept, and the
    products involving that value are null.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    return with_scalar_crosses(
        encode(repartition_if_small(records, "record_id"), layout, "record_id"), layout
    )


def cross_wide_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode the high-cardinality employer column and cross it with occupation."""
    records = census.read_records(spark, data_dir)
    columns = ["employer_id", "occupation"]
    dictionary = LevelDictionary.from_many_pairs(
        distinct_levels(records, columns), columns
    )
    layout = Layout(
        [Field(name, continuous=False) for name in columns], dictionary
    ).crossed()
    (cross_block,) = layout.cross_blocks
    slots_df = encode(
        records.select("record_id", *columns), layout, "record_id"
    ).selectExpr(
        "record_id",
        "nullif(bigint(codes[0]), 0) - 1 AS employer_slot",
        "nullif(bigint(codes[1]), 0) - 1 AS occupation_slot",
    )
    return slots_df.selectExpr(
        "*",
        f"employer_slot * {cross_block.stride} + occupation_slot AS cross_slot",
        f"{cross_block.width}L AS cross_width",
    )


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-subset row ID, a label and a dense uncrossed vector for each complete record."""
    records = census.read_records(spark, data_dir)
    layout, positive_level = run_concurrently(
        spark,
        [
            partial(census.plain_layout, records),
            partial(second_level, records, census.TARGET_COLUMN),
        ],
    )
    label = binary_label(census.TARGET_COLUMN, positive_level)
    encoded_df = encode(
        census.drop_incomplete_records(records), layout, "record_id", "subset", label
    )
    return add_row_numbers(
        encoded_df, F.col("record_id"), "row_id", ["subset"], like=records
    ).select(
        "record_id",
        "subset",
        "row_id",
        "label",
        dense_features(layout).alias("features"),
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support, mean and standard deviation of each slot in the crossed layout.

    The statistics come from the training set and help identify uninformative features.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    statistics = slot_statistics(census.examples(records, layout, "train"), layout)
    return catalog.with_feature_names(statistics.table(spark), layout)


def correlated_features(
    spark: SparkSession, data_dir: str, limit: float = 0.95
) -> DataFrame:
    """Find features of the crossed layout that are highly correlated in the training set.

    The weights of collinear features cannot be interpreted individually.
    """
    records = census.read_records(spark, data_dir)
    layout = census.plain_layout(records).crossed()
    return find_correlated_slots(
        census.examples(records, layout, "train"), layout, limit
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns of all records using training set statistics only."""
    records = census.read_records(spark, data_dir).select(
        "record_id", "subset", *census.NUMERIC_COLUMNS
    )
    return standardize_columns(
        records, census.filter_subset(records, "train"), census.NUMERIC_COLUMNS
    )


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each dimension of the precomputed vectors in ``embeddings``."""
    return standardize_array_column(
        read_table(spark, data_dir, "embeddings"), "embedding", "vec_id"
    )
