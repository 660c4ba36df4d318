"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both models estimate the probability of a character given the previous one. They are trained on
bigram counts from labeled strings and stored as a single table of log-likelihood ratios. Only
built-in Spark functions run on executors.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.literals import array_literal
from oddsmith.llm.columns import bounded_sample, let, clean_text_column

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
# Weight of the unigram prior, in pseudocounts per preceding character.
SMOOTHING = 8.0
# Cap on each bigram's absolute log ratio, in nats, so that rare bigrams cannot dominate the score.
MAX_BIGRAM_LOG_RATIO = 4.5
NUM_SYNTHETIC_SAMPLES = 4000
WORDS_PER_SAMPLED_DOCUMENT = 40

# Words that are common in identifiers and paths but may be missing from a prose corpus.
IDENTIFIER_WORDS = """
    abstract access account adapter add address api application array async attribute auth backup
    base block buffer build byte cache callback change check class client code column command common
    component config connection content context controller count create current data database date
    debug default delete description directory display document download element empty enable
    engine entry error event example exception export factory field file filter find format frame
    function get global group handler hash header height home http image import index info init
    input instance interface item java job json key layout length level library limit link list load
    local lock log main manager map max message method model module name network new next node
    number object offset open option order output package page parent parse path project property
    provider public query queue read record request resource response result return row schema
    search security server service session set size source start state static status stream string
    system table target task template test text thread time type update url user util value version
    view widget width window with work write zone
""".split()


class RandomnessModel(NamedTuple):
    """``ratios[128 * a + b]`` is the log-likelihood ratio (random vs. ordinary, in nats) of ``ab``."""

    ratios: list[float]

    def log_ratio(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio. Bigrams outside the alphabet contribute 0."""
        ratio_table = array_literal(self.ratios, "array<double>")
        return F.aggregate(
            _bigram_indices(value),
            F.lit(0.0),
            lambda acc, bigram: acc + ratio_table[bigram],
        )


def _bigram_indices(value: Column) -> Column:
    """Return ``128 * a + b`` for each character ``b`` and its predecessor ``a`` (0 at the start)."""
    char_codes = F.transform(
        F.split(value, ""), lambda char: F.least(F.ascii(char), F.lit(127))
    )
    return let(
        char_codes,
        lambda codes: F.transform(
            codes,
            lambda code, i: 128 * F.coalesce(F.get(codes, i - 1), F.lit(0)) + code,
        ),
    )


def _log_probabilities(counts: Mapping[int, int]) -> dict[int, float]:
    codes = list(ALPHABET.encode())
    unigram_counts = {b: 1 + sum(counts[128 * a + b] for a in codes) for b in codes}
    total = sum(unigram_counts.values())
    log_probs = {}
    for a in (0, *codes):
        smoothed_counts = {
            b: counts[128 * a + b] + SMOOTHING * unigram_counts[b] / total
            for b in codes
        }
        context_total = sum(smoothed_counts.values())
        log_probs |= {
            128 * a + b: math.log(count / context_total)
            for b, count in smoothed_counts.items()
        }
    return log_probs


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models from the ``value`` and ``is_random`` columns.

    Rows with a null in either column are dropped. At most 2 * 128 * 128 counts are collected.
    """
    bigrams_df = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", F.explode(_bigram_indices(F.col("value"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        raise ValueError("Training needs both random and ordinary samples")
    random_log_probs = _log_probabilities(counts[True])
    ordinary_log_probs = _log_probabilities(counts[False])
    ratios = [0.0] * (128 * 128)
    for bigram in random_log_probs:
        # Repeated characters suggest a placeholder, so they never count as evidence of randomness.
        max_ratio = 0.0 if bigram // 128 == bigram % 128 else MAX_BIGRAM_LOG_RATIO
        ratios[bigram] = round(
            min(
                max(
                    random_log_probs[bigram] - ordinary_log_probs[bigram],
                    -MAX_BIGRAM_LOG_RATIO,
                ),
                max_ratio,
            ),
            3,
        )
    return RandomnessModel(ratios)


def _build_identifiers(first: Column, second: Column) -> Column:
    """Return both words unchanged, plus an identifier joining them in a common naming style."""
    lowercase_words = [F.lower(first), F.lower(second)]
    styles = F.array(
        F.concat(lowercase_words[0], F.initcap(second)),
        F.concat(F.initcap(first), F.initcap(second)),
        F.upper(F.concat_ws("_", *lowercase_words)),
        *(F.concat_ws(separator, *lowercase_words) for separator in "_-/"),
    )
    return F.array(first, second, styles[F.pmod(F.hash(first, second), F.size(styles))])


def _label_samples(df: DataFrame, values: Column, is_random: bool) -> DataFrame:
    return df.select(
        F.explode(values).alias("value"), F.lit(is_random).alias("is_random")
    )


def generate_synthetic_samples(
    spark: SparkSession, count: int = NUM_SYNTHETIC_SAMPLES
) -> DataFrame:
    """Generate key-like digests labeled random, and identifiers and numbers labeled ordinary."""
    ids_df = spark.range(0, count, 1, 2)
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 24)
    base36 = F.substring(F.conv(F.substring(digest, 1, 15), 16, 36), 2, 12)
    keys = [F.substring(digest, 1, 24), base64, F.translate(base64, "+/", "-_")]
    words = array_literal(IDENTIFIER_WORDS, "array<string>")
    word_pair = (
        words[F.pmod(F.hash("id", F.lit(salt)), len(IDENTIFIER_WORDS))]
        for salt in (0, 1)
    )
    date_str = F.date_from_unix_date(F.pmod(F.hash("id"), 25_000)).cast("string")
    numeric_values = F.array(
        date_str, F.abs(F.hash("id").cast("bigint")).cast("string")
    )
    return _label_samples(ids_df, F.array(*keys, base36, F.lower(base36)), True).union(
        _label_samples(
            ids_df, F.concat(_build_identifiers(*word_pair), numeric_values), False
        )
    )


def sample_corpus_words(
    docs: DataFrame, max_documents: int = 2000, text_col: str = "text"
) -> DataFrame:
    """Build ordinary samples in the corpus's languages from at most ``max_documents`` documents.

    Each document contributes ``WORDS_PER_SAMPLED_DOCUMENT`` words, evenly spaced across its text.
    """
    word_pattern = F.lit(
        rf"(?<!{ALPHABET_PATTERN})[A-Z]?[a-z]{{2,24}}+(?!{ALPHABET_PATTERN})"
    )
    sampled_df = bounded_sample(
        docs.select(clean_text_column(text_col).alias("text")), max_documents
    )
    words_df = sampled_df.select(
        F.regexp_extract_all("text", word_pattern, 0).alias("words")
    )
    words = F.col("words")

    def sample_word(sample_idx: Column) -> Column:
        word_idx = (
            sample_idx * F.size(words).cast("bigint") / WORDS_PER_SAMPLED_DOCUMENT
        )
        return F.get(words, word_idx.cast("int"))

    pair_starts = F.sequence(F.lit(0), F.lit(WORDS_PER_SAMPLED_DOCUMENT - 2), F.lit(2))
    values = F.flatten(
        F.transform(
            pair_starts,
            lambda i: _build_identifiers(sample_word(i), sample_word(i + 1)),
        )
    )
    return _label_samples(words_df, values, False)
