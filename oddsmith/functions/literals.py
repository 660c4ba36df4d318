"""Safely quoted column references and array literals that keep query plans small."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal as a single plan node; ``lit`` would create one node per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def count_at_most(sorted_array: Column, size: int, key: Column) -> Column:
    """Count the elements <= ``key`` in an ascending array of length ``size`` by binary search."""
    strides = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(
        array_literal(strides, "array<int>"),
        F.lit(0),
        lambda acc, stride: F.when(
            F.try_element_at(sorted_array, acc + stride) <= key, acc + stride
        ).otherwise(acc),
    )
