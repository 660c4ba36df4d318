"""Read descriptors: small schema files with one ``name: spec`` line per field of a data file."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from oddsmith.functions.text import TRIM_CHARS
from oddsmith.sources.lines import read_lines

MAX_FIELDS = 10_000


class Field(NamedTuple):
    """A column definition: numeric if ``continuous``, otherwise categorical."""

    name: str
    continuous: bool


def category_names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields if not field.continuous]


def number_names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields if field.continuous]


def _parse_field(line: str) -> Field:
    name, colon, spec = line.partition(":")
    if not colon:
        raise ValueError(f"Descriptor line without a colon: {line!r}")
    return Field(
        name.strip(TRIM_CHARS), spec.strip(TRIM_CHARS).startswith("continuous")
    )


def read_descriptor(spark: SparkSession, path: str) -> Sequence[Field]:
    """Read the fields in file order. Levels in a spec are ignored and inferred from the data."""
    lines = read_lines(spark, path, "line_no").orderBy("line_id").take(MAX_FIELDS + 1)
    if not 0 < len(lines) <= MAX_FIELDS:
        raise ValueError(f"A descriptor must have 1 to {MAX_FIELDS} fields: {path}")
    return tuple(_parse_field(row.line) for row in lines)
