"""Jobs that each apply one operator to the full ``documents`` table and return a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm import byte_bpe, licenses, mixing, quality, secret_scan, token_files
from oddsmith.llm.columns import clean_text_column
from oddsmith.llm.fingerprints import build_lexicon, add_fingerprints
from oddsmith.llm.inputs import (
    BYTE_RANKS_FILE,
    COUNTING_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    read_documents,
    get_tokenizer_path,
)
from oddsmith.llm.jaccard_join import SIMILARITY_THRESHOLD, jaccard_join
from oddsmith.llm.library_encoder import LibraryEncoder
from oddsmith.llm.token_counts import count_tokens
from oddsmith.llm.toxicity import score_toxicity, train_toxicity_model
from oddsmith.sources.folders import resolve_output_folder, stage, store
from oddsmith.sources.tables import table_path


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the corpus."""
    docs = read_documents(spark, data_dir)
    return add_fingerprints(docs, build_lexicon(docs)).select("doc_id", "signatures")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those longer than ``limit`` tokens."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(clean_text_column("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each document against the current quality policy.

    The metrics and failed-rule bitmasks are written to ``ledger``, and each rule's effect under
    each policy to ``ablations``.
    """
    folder = resolve_output_folder(spark, output, "quality")
    with_metrics = quality.add_quality_metrics(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    metrics = store(with_metrics.drop("text"), f"{folder}/ledger")
    store(quality.compute_rule_ablations(metrics), f"{folder}/ablations")
    failed_rules = F.col("failed_rules")
    return quality.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(failed_rules)).alias("base_failed"),
        *("kept", "policy_version", "failed_rules"),
        F.array_join(quality.bitmask_to_rule_names(failed_rules), ",").alias("reasons"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, data_dir)
    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan_secrets(docs, secret_scan.train_secret_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and the decoded text."""
    ranks_path = get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    encoded = byte_bpe.encode(read_documents(spark, data_dir), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses and locate exact matches of common notices."""
    phrases = [notice.phrase for notice in licenses.COMMON_NOTICES]
    exact_matches = F.filter(
        "notices", lambda span: (span.edits == 0) & span.phrase.isin(phrases)
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("bigint").alias("n_base"),
        F.array_min(exact_matches["word"]).alias("first_word"),
        F.array_max(exact_matches["word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(exact_matches), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
        F.to_json("notices").alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write token ids to the ``tokens`` folder, then read them back and summarize each document."""
    folder = f"{resolve_output_folder(spark, output, 'token-files')}/tokens"
    encoder = LibraryEncoder(get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir))
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, encoder, end_id
    )
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return jaccard_join(read_documents(spark, data_dir), similarity)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    folds: int = 4,
    held_out_fold: int = 2,
) -> DataFrame:
    """Train on the ``labels`` table with one fold held out, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "n_cues",
    )


def temperature_mix(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    target_entropy: float | None = None,
    max_epochs: float = mixing.MAX_EPOCHS,
) -> DataFrame:
    """Resample documents to balance the sources while keeping the corpus's total token count."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    with_counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    doc_sizes = stage(
        with_counts.select("doc_id", "source", "n_tokens"), "token-counts"
    )
    plan = mixing.plan_mix(doc_sizes, target_entropy, max_epochs)
    return mixing.mix_sources(doc_sizes, plan).withColumn(
        "exponent", F.lit(plan.exponent)
    )
