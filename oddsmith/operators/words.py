"""Word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.text import split_words

# Long texts make row groups so large that most file splits are empty, so more splits are needed.
TEXT_SPLITS_PER_CORE = 2


def explode_words(texts_df: DataFrame) -> DataFrame:
    """Tokenize the ``text`` column into one ``word`` row per occurrence."""
    return texts_df.select(F.explode(split_words(F.col("text"))).alias("word"))


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in a batch or streaming DataFrame."""
    return (
        explode_words(texts_df).groupBy("word").agg(F.count("*").alias("occurrences"))
    )
