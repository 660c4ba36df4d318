"""Word counts for a text corpus. Case, punctuation and Unicode form are not normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import repartition_if_small
from oddsmith.operators.sketches import estimate_frequent_items
from oddsmith.operators.words import TEXT_SPLITS_PER_CORE, count_words, explode_words
from oddsmith.sources.folders import resolve_output_folder, stage
from oddsmith.sources.lines import read_texts
from oddsmith.sources.tables import read_table, table_path


def count_file_words(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Count the words in text files, or in the ``text`` column of a Parquet table.

    Writes one unquoted, tab-separated line of word and count per word to ``output``, which must
    not already exist.
    """
    texts_df = repartition_if_small(
        read_texts(spark, corpus), splits_per_core=TEXT_SPLITS_PER_CORE
    )
    counts_df = stage(count_words(texts_df), "word-counts")
    counts_df.select(F.concat_ws("\t", "word", "occurrences")).write.text(output)
    return counts_df


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``count_file_words`` on the documents table in ``data_dir``, writing to ``counts``."""
    counts_path = f"{resolve_output_folder(spark, output, 'words')}/counts"
    return count_file_words(spark, table_path(data_dir, "documents"), counts_path)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find words with a relative frequency of at least ``share``, using a top-k sketch."""
    documents_df = read_table(spark, data_dir, "documents")
    texts_df = repartition_if_small(
        documents_df, "doc_id", splits_per_core=TEXT_SPLITS_PER_CORE
    )
    frequent_words_df = estimate_frequent_items(explode_words(texts_df), "word", share)
    return frequent_words_df.toDF("word", "approx_occurrences", "total_words")
