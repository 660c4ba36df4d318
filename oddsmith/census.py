"""Census table definitions: attribute columns, the target column and record validity filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import repartition_if_small
from oddsmith.model import Model
from oddsmith.operators.encoding import encode
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import binary_label
from oddsmith.sources.descriptor import Field, category_names, number_names
from oddsmith.sources.models import load_model
from oddsmith.sources.tables import read_table

ATTRIBUTES = (
    Field("age", continuous=True),
    Field("workclass", continuous=False),
    Field("fnlwgt", continuous=True),
    Field("education", continuous=False),
    Field("education_num", continuous=True),
    Field("marital_status", continuous=False),
    Field("occupation", continuous=False),
    Field("relationship", continuous=False),
    Field("race", continuous=False),
    Field("sex", continuous=False),
    Field("capital_gain", continuous=True),
    Field("capital_loss", continuous=True),
    Field("hours_per_week", continuous=True),
    Field("native_country", continuous=False),
)
ATTRIBUTE_NAMES = [attribute.name for attribute in ATTRIBUTES]
CATEGORICAL_COLUMNS = category_names(ATTRIBUTES)
NUMERIC_COLUMNS = number_names(ATTRIBUTES)
# Grouping keys rather than personal attributes. Employer cardinality grows with the table size.
DISTRICT = Field("district", continuous=False)
EMPLOYER = Field("employer_id", continuous=False)
GROUP_COLUMNS = [DISTRICT.name, EMPLOYER.name]

TARGET_COLUMN = "income"
HIGH_INCOME = ">50K"


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each submission's id, attributes and target, deduplicating repeated deliveries."""
    intake_df = read_table(spark, data_dir, "intake_records")
    return intake_df.select("submission_id", *ATTRIBUTE_NAMES, TARGET_COLUMN).distinct()


def load_latest_model(spark: SparkSession, data_dir: str) -> Model:
    return load_model(spark, data_dir, ATTRIBUTES)


def plain_layout(records: DataFrame) -> Layout:
    return Layout.discover(records, ATTRIBUTES)


def income_label() -> Column:
    return binary_label(TARGET_COLUMN, HIGH_INCOME)


def filter_subset(df: DataFrame, subset: str) -> DataFrame:
    return df.filter(F.col("subset") == subset)


def drop_null_numerics(df: DataFrame) -> DataFrame:
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_COLUMNS))


def drop_null_income(df: DataFrame) -> DataFrame:
    return df.filter(f"{TARGET_COLUMN} IS NOT NULL")


def drop_incomplete_records(df: DataFrame) -> DataFrame:
    return drop_null_income(drop_null_numerics(df))


def prepare_subset(records: DataFrame, subset: str) -> DataFrame:
    """Return a subset's complete records, repartitioned if needed so encoding uses all cores."""
    return repartition_if_small(
        drop_incomplete_records(filter_subset(records, subset)), "record_id"
    )


def examples(
    records: DataFrame, layout: Layout, subset: str, *keep_cols: Column | str
) -> DataFrame:
    """Encode a subset's complete records, returning ``keep_cols``, ``label`` and ``codes``."""
    return encode(prepare_subset(records, subset), layout, *keep_cols, income_label())
