"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. Each stage's output is written to Parquet and read back, so losing an executor only requires
rerunning that executor's tasks.

Every stage handles text of any length, nulls in any column, duplicate rows and empty input.
Extra columns, regardless of name, pass through unchanged in all but the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm import byte_bpe, mixing, quality, secret_scan
from oddsmith.llm.inputs import (
    BYTE_RANKS_FILE,
    COUNTING_TOKENIZER_FILE,
    read_documents,
    get_tokenizer_path,
)
from oddsmith.llm.jaccard_join import drop_near_duplicates
from oddsmith.llm.token_counts import count_tokens
from oddsmith.sources.folders import resolve_output_folder, stage, store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects, such as null and empty ones."""
    return quality.filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.train_secret_model(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, using the corpus's total token count as the budget.

    Large sources may be downsampled. Small sources are upsampled, with one row per sampled copy.
    A null source is treated as a separate source, and documents with no tokens are dropped.
    """
    nested_df = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    token_counts_df = count_tokens(
        nested_df, get_tokenizer_path(COUNTING_TOKENIZER_FILE)
    ).drop("text")
    staged_df = stage(token_counts_df, "counted-documents")
    return mixing.mix_sources(staged_df, mixing.plan_mix(staged_df)).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into byte-level BPE ids. Null or empty text yields no ids."""
    encoded_df = byte_bpe.encode(docs, get_tokenizer_path(BYTE_RANKS_FILE))
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "BIGINT(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("mix_sources", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing each result under ``output``."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = store(stage_fn(spark, docs, sf_dir), f"{output_dir}/{stage_name}")
    return docs
