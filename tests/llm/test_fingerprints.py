import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsmith.llm import fingerprints
from oddsmith.llm.fingerprints import (
    NUM_SIGNATURES,
    build_lexicon,
    add_fingerprints,
    signature_similarity,
)
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    mutate_text,
    edge_case_documents,
    generate_text,
)

TEXTS = [f"the {generate_text(seed, 300)}" for seed in range(100)]
IDF_RANGE = (math.log(4.5), math.log(60))


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


DOC_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
TERMS_IN_IDF_RANGE = {
    term
    for term, n in DOC_FREQUENCIES.items()
    if IDF_RANGE[0] <= math.log(len(TEXTS) / n) <= IDF_RANGE[1]
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS), IDF_RANGE)


def test_lexicon_contains_terms_in_idf_range(lexicon):
    expected = sorted(
        math.log(len(TEXTS) / DOC_FREQUENCIES[term]) for term in TERMS_IN_IDF_RANGE
    )
    assert sorted(row.idf for row in lexicon.collect()) == pytest.approx(expected)


def test_signatures_depend_only_on_set_of_lexicon_terms(spark, lexicon):
    terms = sorted(extract_terms(TEXTS[0]) & TERMS_IN_IDF_RANGE)
    equivalent_texts = [
        TEXTS[0],
        " ".join(terms),
        ", ".join(terms[::-1] * 2).upper() + " the unheardof",
    ]
    texts = [*equivalent_texts, " ".join(terms[1:]), "unheardof", "otherwise"]
    signatures = [
        row.signatures
        for row in add_fingerprints(documents(spark, texts), lexicon).collect()
    ]
    assert signatures[0] == signatures[1] == signatures[2]
    assert (
        signatures[3][0] != signatures[0][0]
        and len(set(signatures[3]) & set(signatures[0]) - {0}) > 5
    )
    assert signatures[4][0] != signatures[5][0]


def test_similarity_decreases_with_edit_count(spark, lexicon):
    mutated_corpora = [
        [mutate_text(text, num_edits, 0) for text in TEXTS] for num_edits in (0, 3, 90)
    ]
    rows = [
        (trial, *pair)
        for trial, texts in enumerate([*mutated_corpora, TEXTS[::-1]])
        for pair in zip(TEXTS, texts)
    ]
    pairs_df = spark.createDataFrame(
        rows, "trial int, one string, other string"
    ).coalesce(2)
    signatures_df = add_fingerprints(
        add_fingerprints(pairs_df, lexicon, "one", "one"), lexicon, "other", "other"
    )
    means = (
        signatures_df.groupBy("trial")
        .agg(F.avg(signature_similarity("one", "other")))
        .collect()
    )
    identical, few_edits, many_edits, unrelated = (mean for _, mean in sorted(means))
    assert 1 == identical > few_edits > 0.5 > many_edits > 0.05 > unrelated


def test_broadcast_and_join_give_same_signatures_for_edge_cases(
    spark, lexicon, monkeypatch
):
    docs = edge_case_documents(spark, *TEXTS[:5])
    broadcast_df = add_fingerprints(docs, lexicon)
    rows = broadcast_df.collect()
    assert_input_preserved(broadcast_df, rows, docs, "signatures")
    signatures_by_text = {row.text: row.signatures for row in rows}
    assert signatures_by_text[None] == signatures_by_text[""] == [0] * NUM_SIGNATURES
    assert (
        broadcast_df.select(
            F.min(signature_similarity("signatures", "signatures"))
        ).first()[0]
        == 1
    )

    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 0)
    joined_df = add_fingerprints(docs, lexicon)
    rows = joined_df.collect()
    assert_input_preserved(joined_df, rows, docs, "signatures")
    assert all(row.signatures == signatures_by_text[row.text] for row in rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_terms(spark, texts):
    docs = documents(spark, texts)
    assert len(add_fingerprints(docs, build_lexicon(docs)).collect()) == len(texts)
