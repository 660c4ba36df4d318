"""Column expressions that parse raw text into fields, numbers, category levels and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the space and all ASCII control characters below it.
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
WORD_SEPARATOR = r"[ \t\n\r\f]"
UNKNOWN_LEVEL = "?"


def trim_text(text: Column) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_non_blank(line: Column) -> Column:
    """Check whether the line is non-empty after trimming."""
    return line.rlike(r"[^\x00-\x20]")


def strip_trailing_period(line: Column) -> Column:
    """Remove a single period if it is the last character of the line."""
    return F.when(line.endswith("."), F.left(line, F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """Split a line on commas into untrimmed fields, keeping empty ones. Quoting is unsupported."""
    return F.split(strip_trailing_period(line), ",")


def parse_decimal(field: Column) -> Column:
    """Parse a trimmed field as a double; null unless it is ASCII decimal or scientific notation."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def to_category_level(value: Column) -> Column:
    """Cast a value to a string category level, mapping null to ``?``."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN_LEVEL))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII spaces, tabs, line breaks and form feeds."""
    return F.array_remove(F.split(text, WORD_SEPARATOR), "")
