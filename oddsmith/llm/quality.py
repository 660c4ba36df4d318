"""Quality rules as a ledger of failure bits, in built-in functions only.

``build_ledger`` reads each text once and keeps its measurements and one bit for each rule that it
fails. Everything else works on those bits: a versioned ``Policy`` gives verdicts, and ``ablations``
tells what each rule decides. A stored ledger is judged again without reading any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.columns import let, clean_text_column, expand_struct

NGRAM_SIZE = 3
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# When each rule fails. A rule's bit is its place here, and stored ledgers rely on that: add new
# rules at the end, and never change or remove one.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "no_sentences": "n_words > 200 * (n_stops + 1)",
    "many_words": "n_words > 100000",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"No such rules: {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


class QualityPolicy(NamedTuple):
    """Rejects a document that fails any ``fatal`` rule, or over ``tolerated`` ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed: Column) -> Column:
        minor_faults = F.bit_count(failed.bitwiseAND(rules_to_bitmask(self.minor)))
        return (failed.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            minor_faults <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "few_letters"),
    minor=("odd_word_length", "duplicate_lines", "no_sentences", "many_words"),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting must bring equal keys together."""

    def like_a_neighbour(ordered: Column) -> Column:
        def key_at(at: Column) -> Column:
            return key(F.get(ordered, at))

        return F.filter(
            ordered,
            lambda item, at: (key(item) == key_at(at - 1))
            | (key(item) == key_at(at + 1)),
        )

    return let(F.sort_array(items), like_a_neighbour)


def _repeated_ngram_starts(words: Column, starts: Column) -> Column:
    """Of the windows at ``starts``, the ascending starts of those whose words occur twice."""
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *(words[start + at] for at in range(NGRAM_SIZE))).alias(
                "words"
            ),
            start.alias("start"),
        ),
    )
    return F.sort_array(
        _filter_duplicate_keys(windows, lambda window: window["words"])["start"]
    )


def _candidate_ngram_starts(words: Column) -> Column:
    """The starts of windows whose hash occurs twice. Sorting numbers spares sorting most words."""

    def hash_and_start(start: Column) -> Column:
        hashed = F.xxhash64(*(words[start + at] for at in range(NGRAM_SIZE)))
        return F.shiftleft(hashed, 32).bitwiseOR(start)

    packed = F.transform(
        F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE), hash_and_start
    )
    suspects = _filter_duplicate_keys(packed, lambda item: F.shiftright(item, 32))
    return F.transform(suspects, lambda item: item.bitwiseAND(0xFFFFFFFF).cast("int"))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once."""

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    repeated = _repeated_ngram_starts(words, _candidate_ngram_starts(words))
    return F.when(F.size(words) > NGRAM_SIZE, let(repeated, covered)).otherwise(0)


def _compute_quality_metrics(text: Column) -> Column:
    def of_parts(words: Column, lines: Column) -> Column:
        def count(characters: str) -> Column:
            return F.regexp_count(text, F.lit(characters))

        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"),
            "n_capitals": count(r"\p{Lu}"),
            "n_stops": count("[.!?]"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    worded_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: of_parts(words, lines))
    )


def add_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text, and the bits of its ``failed_rules``.

    Words are separated by ASCII white space. A null or empty text measures 0 throughout and fails
    only ``few_words``. Every row is measured on its own, repeated or not, and nothing is shuffled.

    A very long text is taken whole, an empty table stays empty, and a column that is named like a
    result is replaced.
    """
    bits = [f"IF({fails}, {1 << bit}L, 0L)" for bit, fails in enumerate(RULES.values())]
    measured = expand_struct(
        docs, let(clean_text_column(text), _compute_quality_metrics)
    )
    return measured.withColumn("failed_rules", F.expr(" | ".join(bits)))


def bitmask_to_rule_names(bits: Column) -> Column:
    named = (
        F.when(F.getbit(bits, F.lit(bit)) == 1, name) for bit, name in enumerate(RULES)
    )
    return F.array_compact(F.array(*named))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add whether each document is ``kept``, and the ``policy_version`` that says so."""
    verdict = policy.keeps(F.col("failed_rules"))
    return ledger.withColumns(
        {"kept": verdict, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, text: str = "text"
) -> DataFrame:
    """The rows that a policy keeps, with their columns as they were."""
    ledger = add_quality_metrics(
        docs.select(F.struct("*").alias("row"), clean_text_column(text).alias("text"))
    )
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """What each rule does under each policy. An empty ledger gives no rows.

    Of all ``documents``, the policy has ``kept`` some and the rule is ``failed`` by some. Without
    the rule, ``rescued`` more would stay, with ``rescued_words``. The rules that every document
    fails along with it are ``always_with``. The ledger is first reduced to its distinct masks.
    """
    masks = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failed = F.col("failed_rules")
    trials = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failed.bitwiseAND(1 << bit) != 0).alias("fails"),
            policy.keeps(failed).alias("stays"),
            policy.keeps(failed.bitwiseAND(~(1 << bit))).alias("stays_without"),
        )
        for policy in policies
        for bit, rule in enumerate(RULES)
    ]
    return (
        masks.select("*", F.inline(F.array(*trials)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(documents) AS documents"),
            F.expr("sum(IF(stays, documents, 0)) AS kept"),
            F.expr("sum(IF(fails, documents, 0)) AS failed"),
            F.expr("sum(IF(stays_without AND NOT stays, documents, 0)) AS rescued"),
            F.expr("sum(IF(stays_without AND NOT stays, words, 0)) AS rescued_words"),
            F.expr("bit_and(IF(fails, failed_rules, NULL)) AS always_with"),
        )
        .withColumn(
            "always_with",
            F.array_remove(bitmask_to_rule_names(F.col("always_with")), F.col("rule")),
        )
    )
