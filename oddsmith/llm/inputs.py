"""Locate and read the documents and tokenizer files used by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.folders import get_size_bytes
from oddsmith.sources.tables import table_path

COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# Spark's minimum input split size. A table with less than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to use all cores."""
    path = table_path(data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = get_size_bytes(spark, path) < cores * MIN_SPLIT_BYTES
    return docs.repartition(cores, "doc_id") if is_small else docs
