"""Build labelled examples from a descriptor and data files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oddsmith.frames import repartition_if_small
from oddsmith.operators.catalog import feature_catalog, look_up_feature_names
from oddsmith.operators.encoding import (
    encode,
    explode_nonzero_entries,
    with_sparse_features,
)
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary, binary_label
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.session import run_concurrently
from oddsmith.sources.delimited import load_lines
from oddsmith.sources.descriptor import category_names, read_descriptor
from oddsmith.sources.folders import get_size_bytes, create_scratch_folder, stage, store
from oddsmith.sources.lines import read_subsets
from oddsmith.sources.tables import line_table_paths

ALL_PAIRS = ("all",)
# Estimated size of a stored line, based on its bigint position. Only affects the number of tasks.
LINE_BYTES = 8


def cross_layout(plain: Layout, pairs: Sequence[str]) -> Layout:
    """Add feature crosses for ``all`` attribute pairs, or for those given as ``first:second``."""
    return plain.crossed(
        None if tuple(pairs) == ALL_PAIRS else [pair.split(":") for pair in pairs]
    )


def load_examples(
    spark: SparkSession,
    descriptor: str,
    output: str,
    positive: str | None = None,
    **paths: str,
) -> tuple[DataFrame, Layout]:
    """Encode valid lines and return the examples and their layout.

    The examples have the columns ``subset``, ``line_id``, ``label`` and ``codes``. The text is
    parsed once and written to ``lines`` under ``output``, with invalid lines quarantined. Levels
    are collected across all paths. The descriptor's last field is the outcome; its ``positive``
    level, by default the second in code point order, is labelled 1.
    """
    fields = read_descriptor(spark, descriptor)
    *attributes, outcome = fields
    if outcome.continuous:
        raise ValueError(
            f"The last field is the outcome and must be categorical: {outcome.name}"
        )
    lines = repartition_if_small(read_subsets(spark, **paths), "line_id")
    typed_df = load_lines(lines, fields, f"{output}/lines")
    layout = Layout(
        tuple(attributes), LevelDictionary.discover(typed_df, category_names(fields))
    )
    if positive is None:
        positive = layout.dictionary.level_at(outcome.name, 1)
    elif not layout.dictionary.has(outcome.name, positive):
        raise ValueError(f"No valid line has the {outcome.name} {positive!r}")
    return (
        encode(
            typed_df, layout, "subset", "line_id", binary_label(outcome.name, positive)
        ),
        layout,
    )


def numbered(examples: DataFrame, stored_lines: str | None = None) -> DataFrame:
    """Number each subset in file order, returning ``subset``, ``row_id``, ``label`` and ``codes``.

    Passing the ``stored_lines`` folder skips the initial count and sampling for examples from text
    files. Examples from a line table still need both, because their IDs can have arbitrary gaps.
    """
    estimated_rows = counter = None
    if stored_lines and examples.schema["line_id"].dataType != LongType():
        estimated_rows = (
            get_size_bytes(examples.sparkSession, stored_lines) // LINE_BYTES
        )
        counter = "position"
    numbered_df = add_row_numbers(
        examples,
        F.col("line_id"),
        "row_id",
        ["subset"],
        estimated_rows,
        counter=counter,
    )
    return numbered_df.select("subset", "row_id", "label", "codes")


def with_stable_ids(examples: DataFrame) -> DataFrame:
    """Return the examples with a stable ``line_id`` for reproducible sampling.

    Line table IDs are already stable. Text file IDs depend on the file path and input splits, so
    they are replaced with row numbers.
    """
    if examples.schema["line_id"].dataType == LongType():
        return examples
    return stage(numbered(examples).withColumnRenamed("row_id", "line_id"), "examples")


def prepare_examples(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    output: str,
    positive: str | None = None,
    pairs: Sequence[str] = ALL_PAIRS,
) -> DataFrame:
    """Convert train and test text to numbered, labelled, sparse examples with ``pairs`` crossed.

    Writes ``examples/subset=train`` and ``examples/subset=test``, along with the ``levels``
    dictionary, the ``features`` catalog, and the typed and quarantined ``lines``.
    """
    examples, plain_layout = load_examples(
        spark, descriptor, output, positive, train=train, test=test
    )
    layout = cross_layout(plain_layout, pairs)

    def write_examples() -> DataFrame:
        sparse_df = with_sparse_features(numbered(examples, f"{output}/lines"), layout)
        return store(sparse_df, f"{output}/examples", "subset").select(
            sparse_df.columns
        )

    metadata_tables = {
        "levels": layout.dictionary.table(spark),
        "features": feature_catalog(spark, layout),
    }
    metadata_writes = [
        partial(store, df, f"{output}/{name}") for name, df in metadata_tables.items()
    ]
    return run_concurrently(spark, [write_examples, *metadata_writes])[0]


def get_named_features(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the non-zero features of ``numbered`` examples, with their feature names."""
    entries = explode_nonzero_entries(rows, layout).select(
        "row_id", "feature_idx", "feature_value"
    )
    return look_up_feature_names(entries, layout)


def get_example_features(
    examples: DataFrame, layout: Layout, subset: str, row_id: int
) -> DataFrame:
    numbered_df = numbered(examples.filter(F.col("subset") == subset))
    return get_named_features(numbered_df.filter(F.col("row_id") == row_id), layout)


def inspect_example(
    spark: SparkSession,
    descriptor: str,
    train: str,
    test: str,
    subset: str = "train",
    row_id: int = 1,
    pairs: Sequence[str] = ALL_PAIRS,
) -> DataFrame:
    """List one example's non-zero features. ``row_id`` indexes a file's valid lines from 0."""
    scratch_dir = create_scratch_folder(spark, "example")
    examples, plain_layout = load_examples(
        spark, descriptor, scratch_dir, train=train, test=test
    )
    return get_example_features(
        examples, cross_layout(plain_layout, pairs), subset, row_id
    )


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-zero features of each test example by name, to verify the encoding."""
    descriptor, train, test = line_table_paths(data_dir)
    scratch_dir = create_scratch_folder(spark, "active-features")
    examples, plain_layout = load_examples(
        spark, descriptor, scratch_dir, train=train, test=test
    )
    return get_named_features(
        numbered(examples.filter("subset = 'test'")), plain_layout.crossed()
    )
