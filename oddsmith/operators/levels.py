"""Discover and index the levels of categorical columns. A column's levels are its sorted distinct
values, and the first level is the baseline."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows
from oddsmith.functions.literals import column, array_literal
from oddsmith.functions.text import to_category_level
from oddsmith.operators.joins import lookup
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.sources.folders import stage

# Dictionaries up to this size are collected to the driver. Larger ones stay distributed.
COLLECTED_LEVELS = 5_000
# Columns with up to this many levels are encoded with an inline expression; others use a join.
INLINE_LEVELS = 128
# Maximum number of dictionary-encoded levels per column, limited by the range of a tinyint.
MAX_COMPACT_LEVELS = 127


def _unpivot_by_position(
    rows: DataFrame, columns: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    levels = F.array(*(to_category_level(column(name)) for name in columns)).cast(
        "array<string>"
    )
    return rows.select(*keep_cols, F.posexplode(levels).alias("col_name", "level"))


def _resolve_column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "col_name", F.get(array_literal(list(columns), "array<string>"), "col_name")
    )


def unpivot_levels(
    rows: DataFrame, columns: Sequence[str], *keep_cols: Column | str
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning ``keep_cols``, ``col_name`` and ``level``."""
    return _resolve_column_names(
        _unpivot_by_position(rows, columns, *keep_cols), columns
    )


def distinct_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct ``col_name`` and ``level`` pairs of all columns in a single scan."""
    return _resolve_column_names(
        _unpivot_by_position(rows, columns).distinct(), columns
    )


def get_frequent_levels(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a short array of frequent levels per column, most frequent first for faster lookups."""
    counts_df = _unpivot_by_position(rows, columns).groupBy("col_name", "level").count()
    top_rows = counts_df.orderBy(F.desc("count"), "level").take(
        MAX_COMPACT_LEVELS * len(columns)
    )
    levels = [
        [row.level for row in top_rows if row.col_name == i]
        for i in range(len(columns))
    ]
    arrays = [
        array_literal(col_levels[:MAX_COMPACT_LEVELS], "array<string>")
        for col_levels in levels
    ]
    return dict(zip(columns, arrays))


def compact_levels(rows: DataFrame, common: Mapping[str, Column]) -> DataFrame:
    """Dictionary-encode frequent levels to reduce shuffle size. Reverse with ``restore_levels``.

    A level in ``common`` (from ``get_frequent_levels``) is replaced with null and its 1-based
    position is stored in ``_places``. Any other level keeps its string value and has position 0.
    """
    levels = {name: to_category_level(column(name)) for name in common}
    positions = [
        F.array_position(common[name], levels[name]).cast("tinyint") for name in common
    ]
    rare_levels = {
        name: F.when(F.get("_places", i) == 0, levels[name])
        for i, name in enumerate(common)
    }
    return rows.withColumn("_places", F.array(*positions)).withColumns(rare_levels)


def restore_levels(rows: DataFrame, common: Mapping[str, Column]) -> DataFrame:
    """Decode the output of ``compact_levels``. Values that were originally null become ``?``."""
    levels = {
        name: F.coalesce(F.get(common[name], F.get("_places", i) - 1), column(name))
        for i, name in enumerate(common)
    }
    return rows.withColumns(levels).drop("_places")


def count_levels(pairs: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    counts = dict(pairs.groupBy("col_name").count().collect())
    return {name: counts.get(name, 0) for name in columns}


def add_level_index(pairs: DataFrame, size: int | None = None) -> DataFrame:
    """Add ``level_idx``, the 0-based index of each level within its column in code point order."""
    return add_row_numbers(pairs, F.col("level"), "level_idx", ["col_name"], size)


def with_baseline(level_stats_df: DataFrame) -> DataFrame:
    """Add a ``baseline`` struct with the ``level`` and statistics of each column's first level."""
    stat_cols = [
        name for name in level_stats_df.columns if name not in ("col_name", "level")
    ]
    baseline_df = level_stats_df.groupBy("col_name").agg(
        F.min(F.struct("level", *stat_cols)).alias("baseline")
    )
    # Safe to broadcast: there is one row per column, regardless of cardinality.
    return level_stats_df.join(F.broadcast(baseline_df), "col_name")


def second_level(rows: DataFrame, outcome: str) -> str | None:
    """Return the outcome's positive class: the second of its sorted distinct non-null values."""
    values_df = rows.select(column(outcome).alias("value")).dropna().distinct()
    first_two = values_df.orderBy("value").take(2)
    return first_two[1].value if len(first_two) == 2 else None


def binary_label(outcome: str, positive: str | None) -> Column:
    """Return ``label``: 1 for the positive level, 0 for other levels and null for a null outcome."""
    value = column(outcome)
    return F.when(value.isNotNull(), value.eqNullSafe(positive).cast("int")).alias(
        "label"
    )


def _collect_sorted_levels(
    pairs: Iterable[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    levels = {name: [] for name in columns}
    for pair in pairs:
        levels[pair.col_name].append(pair.level)
    return {name: sorted(col_levels) for name, col_levels in levels.items()}


@dataclass(frozen=True)
class LevelDictionary:
    """The sorted levels of a set of categorical columns.

    For a small dictionary, ``leading`` holds all levels on the driver. For a large one, it holds
    only the first few levels of each column, and the ``stored`` DataFrame holds the full set.
    """

    sizes: Mapping[str, int]
    leading: Mapping[str, Sequence[str]]
    stored: DataFrame | None = None

    @classmethod
    def of(cls, levels: Mapping[str, Iterable[str]]) -> LevelDictionary:
        sorted_levels = {
            name: sorted(set(col_levels)) for name, col_levels in levels.items()
        }
        return cls(
            {name: len(col_levels) for name, col_levels in sorted_levels.items()},
            sorted_levels,
        )

    @classmethod
    def discover(cls, rows: DataFrame, columns: Sequence[str]) -> LevelDictionary:
        """Build from the levels found in ``rows``, treating null as ``?``."""
        return cls.from_pairs(distinct_levels(rows, columns), columns)

    @classmethod
    def from_pairs(cls, pairs: DataFrame, columns: Sequence[str]) -> LevelDictionary:
        """Build from the ``col_name`` and ``level`` pairs of ``columns``, ignoring duplicates."""
        collected_pairs = pairs.take(COLLECTED_LEVELS + 1)
        if len(collected_pairs) <= COLLECTED_LEVELS:
            return cls.of(_collect_sorted_levels(collected_pairs, columns))
        return cls.from_many_pairs(pairs.distinct(), columns)

    @classmethod
    def from_many_pairs(
        cls, pairs: DataFrame, columns: Sequence[str]
    ) -> LevelDictionary:
        """Build a distributed dictionary from distinct pairs, without first trying to collect them."""
        pairs = stage(pairs, "levels")
        cardinalities = count_levels(pairs, columns)
        stored_df = stage(
            add_level_index(pairs, sum(cardinalities.values())), "dictionary"
        )
        leading_rows = stored_df.filter(F.col("level_idx") < INLINE_LEVELS).collect()
        return cls(
            cardinalities, _collect_sorted_levels(leading_rows, columns), stored_df
        )

    @property
    def longest(self) -> int | None:
        """The size of the longest level in bytes, or ``None`` if the dictionary is distributed."""
        if self.stored is not None:
            return None
        return max(
            (
                len(level.encode())
                for levels in self.leading.values()
                for level in levels
            ),
            default=0,
        )

    def level_at(self, name: str, level_idx: int) -> str | None:
        """Return a column's ``leading`` level at ``level_idx``, or ``None`` if it has no such level."""
        return self.leading[name][level_idx] if level_idx < self.sizes[name] else None

    def has(self, name: str, level: str) -> bool:
        if self.stored is None:
            return level in self.leading[name]
        is_match = (F.col("col_name") == name) & (F.col("level") == level)
        return not self.stored.filter(is_match).isEmpty()

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all levels as a DataFrame of ``col_name``, ``level`` and ``level_idx``."""
        if self.stored is not None:
            return self.stored
        entries = [
            (name, level, level_idx)
            for name, levels in self.leading.items()
            for level_idx, level in enumerate(levels)
        ]
        return create_df_from_rows(
            spark, entries, "col_name string, level string, level_idx bigint"
        )

    def index(self, rows: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """Return a DataFrame and the level index column to select from it (-1 for unseen levels)."""
        level = to_category_level(column(name))
        if self.sizes[name] <= INLINE_LEVELS:
            levels = array_literal(list(self.leading[name]), "array<string>")
            return rows, F.array_position(levels, level) - 1
        index_col = f"_level_idx{list(self.sizes).index(name)}"
        lookup_df = self.table(rows.sparkSession).filter(F.col("col_name") == name)
        lookup_df = lookup_df.select(
            F.col("level").alias("_level"), F.col("level_idx").alias(index_col)
        )
        rows = rows.withColumn("_level", level)
        joined_df = lookup(
            rows, lookup_df, ["_level"], self.sizes[name], text_bytes=self.longest
        )
        return joined_df.drop("_level"), F.coalesce(index_col, F.lit(-1))
