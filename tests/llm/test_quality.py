import re
from collections import Counter

import pandas as pd
import pytest

from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jobs, quality
from oddsmith.llm.quality import QualityPolicy, rules_to_bitmask
from oddsmith.sources.tables import table_path
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    split_words,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    extra_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c d",
        "x\n\nx\n \n \nx \nx\r\nx",
        "ab c d a bc d <#>",
    ]
    docs = edge_case_documents(spark, *extra_texts)
    metrics_df = quality.add_quality_metrics(docs)
    rows = metrics_df.collect()
    for row in rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == brute_force(row.text)
    assert {row.failed_rules for row in rows if not row.n_words} == {
        rules_to_bitmask(["few_words"])
    }
    other_columns = ("n_lines", "n_letters", "n_capitals", "n_stops", "failed_rules")
    assert_input_preserved(metrics_df, rows, docs, *METRIC_COLUMNS, *other_columns)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(metrics_df))


def test_each_rule_violation_sets_its_own_bit(spark):
    clean_text = generate_text(7, 90)
    texts_by_rule = {
        "": clean_text,
        "few_words": generate_text(7, 49),
        "repeated_windows": clean_text.replace("\n", " ") * 3,
        "many_symbols": clean_text.replace(" ", "# "),
        "shouting": clean_text.upper(),
        "few_letters": clean_text.replace(" ", "1234567 "),
        "odd_word_length": clean_text.replace(" ", "abcdefghijklmnop "),
        "duplicate_lines": generate_text(7, 300).replace("\n", "\nhome\n"),
        "no_sentences": generate_text(7, 300).replace(".", ""),
    }
    docs = with_conflicting_columns(documents(spark, list(texts_by_rule.values())))
    rows = quality.apply_policy(quality.add_quality_metrics(docs)).collect()
    assert [row.failed_rules for row in rows] == [
        rules_to_bitmask(rule.split()) for rule in texts_by_rule
    ]
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.collect() == [
        row for row in docs.collect() if row.doc_id in (0, 6, 7, 8)
    ]


def test_policies_and_ablations_are_computed_from_bitmask(spark):
    policy = QualityPolicy(7, fatal=("few_words",), minor=("shouting", "no_sentences"))
    failures = [
        [],
        ["few_words"],
        ["few_words", "shouting"],
        ["shouting", "no_sentences"],
    ]
    rows = [(rules_to_bitmask(rules), 10**i) for i, rules in enumerate(failures)]
    metrics_df = create_df_from_rows(spark, rows, "failed_rules bigint, n_words bigint")
    verdicts = quality.apply_policy(metrics_df, policy).collect()
    assert [(row.kept, row.policy_version) for row in verdicts] == [
        (True, 7),
        *[(False, 7)] * 3,
    ]
    ablations = {
        row.rule: row[2:]
        for row in quality.compute_rule_ablations(metrics_df, [policy]).collect()
    }
    assert ablations["few_words"] == (4, 1, 2, 2, 110, [])
    assert ablations["shouting"] == (4, 1, 2, 1, 1000, [])
    assert ablations["no_sentences"] == (4, 1, 1, 1, 1000, ["shouting"])
    assert ablations["many_words"] == (4, 1, 0, 0, 0, [])
    with pytest.raises(ValueError, match="No such rules"):
        quality.apply_policy(metrics_df, QualityPolicy(8, fatal=("typo",)))


def test_handles_empty_input(spark):
    metrics_df = quality.add_quality_metrics(documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )


def test_quality_verdicts_job_keeps_clean_documents_and_writes_metrics(
    spark, medium_dir, tmp_path
):
    result = jobs.quality_verdicts(spark, medium_dir, str(tmp_path)).toPandas()
    result = result.merge(pd.read_parquet(table_path(medium_dir, "documents")))
    assert result[list(METRIC_COLUMNS)].apply(tuple, axis=1).tolist() == list(
        map(brute_force, result.text)
    )
    base_failed = (result.n_words < 50) | (2 * result.n_repeat_words > result.n_words)
    assert (result.base_failed == base_failed).all() and not result.kept[
        base_failed
    ].any()
    labelled = result[~base_failed].merge(
        pd.read_parquet(table_path(medium_dir, "labels"))
    )
    assert labelled.kept[labelled.quality == 1].mean() > 0.99
    assert labelled.kept[labelled.quality == 0].mean() < 0.2
    assert len(pd.read_parquet(tmp_path / "ledger")) == len(result)
    assert set(pd.read_parquet(tmp_path / "ablations").rule) == set(quality.RULES)
