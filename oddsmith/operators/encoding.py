"""Dummy encoding and feature crosses.

Each row is encoded as a ``codes`` array with one double per attribute: the value of a numeric
attribute or the level index of a categorical one. The number of crosses is quadratic in the number
of attributes, so crosses are computed from the codes on demand and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from oddsmith.frames import filter_without_pushdown
from oddsmith.functions.literals import column, array_literal
from oddsmith.kernels.expansion import as_lists, matrix_to_list_array, expand, map_codes
from oddsmith.operators.layout import Block, Layout


def encode(df: DataFrame, layout: Layout, *keep_cols: Column | str) -> DataFrame:
    """Select ``keep_cols`` and ``codes``. Numeric nulls stay null and unseen levels become -1."""
    df, codes = build_codes_column(df, layout)
    return df.select(*keep_cols, codes.alias("codes"))


def build_codes_column(df: DataFrame, layout: Layout) -> tuple[DataFrame, Column]:
    """Return ``df`` joined with any large level dictionaries, and the codes column to select from it."""
    codes = []
    for attribute in layout.attributes:
        if attribute.continuous:
            code = column(attribute.name)
        else:
            df, code = layout.dictionary.index(df, attribute.name)
        codes.append(code.cast("double"))
    return df, F.array(*codes).cast("array<double>")


def status(layout: Layout) -> Column:
    """Return a row's scoring status: ``missing_number``, else ``unseen_level``, else ``scored``."""
    missing_checks = ["FALSE"]
    unseen_checks = ["FALSE"]
    for attr_idx, attribute in enumerate(layout.attributes):
        if attribute.continuous:
            missing_checks.append(f"codes[{attr_idx}] IS NULL")
        else:
            unseen_checks.append(f"codes[{attr_idx}] < 0")
    return F.expr(
        f"CASE WHEN {' OR '.join(missing_checks)} THEN 'missing_number' "
        f"WHEN {' OR '.join(unseen_checks)} THEN 'unseen_level' ELSE 'scored' END"
    )


def encode_valid_rows(
    df: DataFrame, layout: Layout, *keep_cols: Column | str
) -> DataFrame:
    """Like ``encode``, for only the rows without a null number or an unknown level."""
    return filter_without_pushdown(
        encode(df, layout, *keep_cols), status(layout) == "scored"
    )


def _factor_sql(layout: Layout, attr_idx: int) -> str:
    """Return SQL for an attribute's factor: its value if numeric, else 0 at baseline and 1 otherwise."""
    return (
        f"codes[{attr_idx}]"
        if layout.attributes[attr_idx].continuous
        else f"double(codes[{attr_idx}] > 0)"
    )


def _position_sql(layout: Layout, attr_idx: int) -> str:
    return (
        "0L"
        if layout.attributes[attr_idx].continuous
        else f"bigint(codes[{attr_idx}]) - 1"
    )


def explode_block_entries(
    encoded_df: DataFrame, layout: Layout, blocks: Sequence[Block]
) -> DataFrame:
    """Explode ``codes`` into one row per block in ``blocks``.

    Each row has ``block`` (the block name), ``block_width``, ``slot`` (the index within the block),
    ``feature_idx`` and ``feature_value``. ``slot`` and ``feature_idx`` are null when the value is 0.
    """
    passthrough_cols = [name for name in encoded_df.columns if name != "codes"]
    attr_indices = range(len(layout.attributes))
    block_specs = [
        block._asdict()
        | {"right": layout.factors(block)[1], "name": layout.block_name(block)}
        for block in blocks
    ]
    block_type = (
        "struct<name:string,left:int,right:int,stride:long,width:long,first_slot:long>"
    )
    value_sql = "_factors[_block.left] * _factors[_block.right]"
    slot_sql = "_positions[_block.left] * _block.stride + _positions[_block.right]"
    return (
        encoded_df.selectExpr(
            *passthrough_cols,
            f"array({''.join(_factor_sql(layout, i) + ', ' for i in attr_indices)} 1D) AS _factors",
            f"array({''.join(_position_sql(layout, i) + ', ' for i in attr_indices)} 0L) AS _positions",
        )
        .withColumn(
            "_block", F.explode(array_literal(block_specs, f"array<{block_type}>"))
        )
        .selectExpr(
            *passthrough_cols,
            "_block.name AS block",
            "_block.width AS block_width",
            f"IF({value_sql} = 0, NULL, {slot_sql}) AS slot",
            f"IF({value_sql} = 0, NULL, _block.first_slot + {slot_sql}) AS feature_idx",
            f"{value_sql} + 0D AS feature_value",
        )
    )


def explode_nonzero_entries(encoded_df: DataFrame, layout: Layout) -> DataFrame:
    """Apply ``explode_block_entries`` to all blocks and keep only the non-zero entries."""
    return explode_block_entries(encoded_df, layout, layout.blocks).filter(
        "feature_value != 0"
    )


def with_scalar_crosses(encoded_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``codes`` with one numeric column per crossed pair.

    Each column is the product of the two attributes, where a categorical attribute is 0 at its
    baseline and 1 otherwise. A numeric null propagates only to the products that include it.
    """
    passthrough_cols = [name for name in encoded_df.columns if name != "codes"]
    factors = [
        f"{_factor_sql(layout, i)} AS _factor{i}" for i in range(len(layout.attributes))
    ]
    products = [f"_factor{left} * _factor{right}" for left, right in layout.pairs]
    crossed_df = encoded_df.selectExpr(*passthrough_cols, *factors).selectExpr(
        *passthrough_cols, *products
    )
    return crossed_df.toDF(
        *passthrough_cols, *map(layout.block_name, layout.cross_blocks)
    )


def column_from_codes(
    layout: Layout,
    convert: Callable[[np.ndarray], pa.Array],
    data_type: DataType | str,
    codes_col: str = "codes",
) -> Column:
    """Build a column with an Arrow UDF that applies ``convert`` to each batch's matrix of codes.

    The result is null for rows whose ``status`` is not ``scored``.

    A single SQL expression with a hundred crosses exceeds the JVM's compilation limits and runs
    several times slower than this UDF.
    """
    layout_arrays = layout.geometry

    @F.arrow_udf(data_type)
    def expand_codes(batch: pa.Array) -> pa.Array:
        return map_codes(batch, layout_arrays, convert)

    return expand_codes(codes_col)


def column_from_expansion(
    layout: Layout,
    convert: Callable[[np.ndarray, np.ndarray], pa.Array],
    data_type: DataType | str,
) -> Column:
    """Build a column like ``column_from_codes``, passing the expanded slots and values to ``convert``."""
    layout_arrays = layout.geometry
    return column_from_codes(
        layout, lambda codes: convert(*expand(codes, layout_arrays)), data_type
    )


def with_sparse_features(encoded_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``codes`` with a sparse representation: ``width``, the ascending ``feature_idxs`` of
    the non-zero features, and their ``feature_values``."""

    def to_sparse_struct(slots: np.ndarray, values: np.ndarray) -> pa.Array:
        list_arrays = as_lists(values != 0, slots, values)
        return pa.StructArray.from_arrays(
            list_arrays, ["feature_idxs", "feature_values"]
        )

    sparse_features = column_from_expansion(
        layout,
        to_sparse_struct,
        "feature_idxs array<bigint>, feature_values array<double>",
    )
    return (
        encoded_df.withColumn("codes", sparse_features)
        .select("*", F.lit(layout.width).cast("long").alias("width"), "codes.*")
        .drop("codes")
    )


def dense_features(layout: Layout) -> Column:
    """Return all features as a dense array column, including zeros."""
    width = layout.width

    def to_dense_array(slots: np.ndarray, values: np.ndarray) -> pa.Array:
        num_rows = slots.shape[1]
        dense = np.zeros((num_rows, width))
        dense[np.arange(num_rows), slots] = values
        return matrix_to_list_array(dense)

    return column_from_expansion(layout, to_dense_array, "array<double>")


def feature_vector(layout: Layout) -> Column:
    """Return the features as a sparse ``pyspark.ml`` vector column."""
    width = layout.width

    def to_sparse_vector(slots: np.ndarray, values: np.ndarray) -> pa.Array:
        num_rows = slots.shape[1]
        header = [
            np.zeros(num_rows, dtype=np.int8),
            np.full(num_rows, width, dtype=np.int32),
        ]
        list_arrays = as_lists(values != 0, slots.astype(np.int32), values)
        return pa.StructArray.from_arrays(
            [*header, *list_arrays], ["type", "size", "indices", "values"]
        )

    return column_from_expansion(layout, to_sparse_vector, VectorUDT())
