"""Parse headerless comma-separated lines into typed rows, validated against a descriptor."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.frames import filter_without_pushdown
from oddsmith.functions.text import parse_decimal, raw_fields, trim_text
from oddsmith.sources.descriptor import Field
from oddsmith.sources.folders import store


def _unique_column_name(name: str, fields: Sequence[Field]) -> str:
    """Append underscores to an internal column name until it does not collide with any field."""
    while name in (field.name.lower() for field in fields):
        name += "_"
    return name


def rejection_column(parsed_df: DataFrame) -> Column:
    return F.col(parsed_df.columns[-1])


def _require_unique_names(names: Sequence[str]) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Field names are repeated or reserved: {duplicates}")


def parse_and_validate_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace ``line`` with one typed column per field, followed by a ``rejection`` struct.

    The struct is null for a valid line. Otherwise it holds the raw ``line``, its ``field_count``
    and a ``reason``: either ``field_count``, or ``bad_number`` together with the first
    ``bad_column`` and its ``bad_value``. The typed columns of a rejected line are undefined.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    _require_unique_names([*passthrough_cols, *(field.name for field in fields)])

    def get_field_text(position: int | Column) -> Column:
        return trim_text(F.get("_fields", position))

    numeric_cols = {
        i: f"_number{i}" for i, field in enumerate(fields) if field.continuous
    }
    invalid_indices = [
        F.expr(f"IF(abs({name}) < double('inf'), NULL, {i})")
        for i, name in numeric_cols.items()
    ]
    field_count_matches = F.size("_fields") == len(fields)
    parsed_df = (
        lines.withColumn("_fields", raw_fields(F.col("line")))
        .withColumns(
            {name: parse_decimal(get_field_text(i)) for i, name in numeric_cols.items()}
        )
        .withColumn(
            "_flaw",
            F.when(
                field_count_matches,
                F.coalesce(*invalid_indices, F.lit(None).cast("int")),
            ),
        )
    )
    first_invalid_idx = F.col("_flaw")
    rejection_details = F.struct(
        F.when(field_count_matches, "bad_number")
        .otherwise("field_count")
        .alias("reason"),
        F.size("_fields").alias("field_count"),
        F.get(F.lit([field.name for field in fields]), first_invalid_idx).alias(
            "bad_column"
        ),
        get_field_text(first_invalid_idx).alias("bad_value"),
        "line",
    )
    typed_cols = [
        (F.col(numeric_cols[i]) if field.continuous else get_field_text(i)).alias(
            field.name
        )
        for i, field in enumerate(fields)
    ]
    rejection = F.when(
        ~field_count_matches | first_invalid_idx.isNotNull(), rejection_details
    )
    return parsed_df.select(
        *passthrough_cols,
        *typed_cols,
        rejection.alias(_unique_column_name("rejection", fields)),
    )


def route_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse lines and append a ``shelf`` partition column: ``typed`` or ``quarantine``."""
    parsed_df = parse_and_validate_lines(lines, fields)
    partition_value = F.when(rejection_column(parsed_df).isNull(), "typed").otherwise(
        "quarantine"
    )
    return parsed_df.withColumn(_unique_column_name("shelf", fields), partition_value)


def select_typed_rows(routed_df: DataFrame) -> DataFrame:
    *_, rejection_col, partition_col = routed_df.columns
    return routed_df.filter(F.col(partition_col) == "typed").drop(
        partition_col, rejection_col
    )


def select_valid_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed rows of valid lines. With ``strict``, an invalid line fails the job."""
    rejection_col = parsed_df.columns[-1]
    on_invalid = (
        f"raise_error('Invalid line: ' || to_json({rejection_col}))"
        if strict
        else "FALSE"
    )
    is_valid = F.expr(f"IF({rejection_col} IS NULL, TRUE, {on_invalid})")
    return filter_without_pushdown(parsed_df, is_valid).drop(rejection_col)


def select_rejected_lines(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``keys`` and the flattened rejection struct of each invalid line."""
    rejected_df = filter_without_pushdown(
        parsed_df, rejection_column(parsed_df).isNotNull()
    )
    return rejected_df.select(*keys, f"{parsed_df.columns[-1]}.*")


def load_lines(lines: DataFrame, fields: Sequence[Field], path: str) -> DataFrame:
    """Parse lines once into ``shelf=typed`` and ``shelf=quarantine``, and return the typed rows."""
    routed_df = route_lines(lines, fields)
    return select_typed_rows(store(routed_df, path, routed_df.columns[-1]))
