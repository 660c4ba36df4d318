"""Test toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import zlib
from itertools import product

import pandas as pd
import pyarrow as pa
import pytest

from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jobs
from oddsmith.llm.deobfuscation import (
    ORDER,
    SYMBOLS,
    _candidate_decodings,
    _build_symbol_table,
)
from oddsmith.llm.toxicity import score_toxicity, train_toxicity_model
from oddsmith.sources.tables import table_path
from tests import dense
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_documents,
    generate_text,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "s t u p i d": "stupid",
    "S.T.U.P.1.D": "stupid",
    "stuuuuupiiid": "stupid",
    "st*pid": "stupid",
    "l0\u200bs3r": "loser",
    "worthle$$": "worthless",
    "worthlessss": "worthless",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 40)} {INSULTS[n // 4 % 4] if n % 4 == 0 else 'hello'}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, texts), create_df_from_rows(spark, labels, LABEL_SCHEMA)
    )


def test_deobfuscation_restores_insults_and_preserves_plain_text(model):
    plain_texts = [
        "",
        "hello, 2024 costs $15!",
        "a b",
        "漢字 😀\n",
        generate_text(1000, 200),
    ]
    texts = [
        f"you {obfuscated}, hello!" for obfuscated in OBFUSCATED_INSULTS
    ] + plain_texts
    expected = [
        f"you {word}, hello!" for word in OBFUSCATED_INSULTS.values()
    ] + plain_texts
    assert model.restorer(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("stretch", ["1d10t", "h e l l 0", "b*c**", "l0s333r", "ää-ä1"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    symbols = _build_symbol_table().tolist()
    ngram_costs = model.restorer._costs

    def path_cost(path: tuple) -> float:
        total, context = sum(cost for _, cost in path), 0
        for character in "".join(decoding for decoding, _ in path) + " ":
            ngram = SYMBOLS * context + symbols[ord(character)]
            total += float(ngram_costs[ngram])
            context = ngram % SYMBOLS ** (ORDER - 1) if symbols[ord(character)] else 0
        return total

    best_path = min(
        product(*(_candidate_decodings(stretch, i) for i in range(len(stretch)))),
        key=path_cost,
    )
    assert model.restorer.decode(stretch) == "".join(
        decoding for decoding, _ in best_path
    )


def test_detects_obfuscated_insults_among_edge_cases(spark, model):
    toxic_texts = [
        f"{generate_text(2000, 60)} {insult} {generate_text(2001, 9)}"
        for insult in (*INSULTS, *OBFUSCATED_INSULTS)
    ]
    toxic_texts.append(f"{'hello ' * 50_000} 1d10t")
    docs = edge_case_documents(
        spark, *toxic_texts, *(generate_text(3000 + n, 80) for n in range(30))
    )
    result = score_toxicity(docs, model)
    rows = result.collect()
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == (row.text in toxic_texts)
        for row in rows
    )
    assert_input_preserved(result, rows, docs, "score", "n_cues")


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(3, 0), (4, 0), (5, 0)], 0.125)]
)
def test_score_is_constant_when_a_label_class_is_missing(spark, labels, share):
    docs = edge_case_documents(spark)
    trained_model = train_toxicity_model(
        docs, create_df_from_rows(spark, labels, LABEL_SCHEMA)
    )
    (score,) = {row.score for row in score_toxicity(docs, trained_model).collect()}
    assert score == pytest.approx(share)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    trained_model = train_toxicity_model(
        docs, create_df_from_rows(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(docs, trained_model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = pd.read_parquet(table_path(medium_dir, "labels"))
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    flipped_labels = labels.assign(
        toxic=labels.toxic.where(~held_out, 1 - labels.toxic)
    )
    flipped_labels.to_parquet(table_path(str(tmp_path), "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_dir, "documents"))
    scored = (
        jobs.toxicity_scores(spark, str(tmp_path)).toPandas().merge(labels[held_out])
    )
    assert scored.held_out.all() and (scored.predicted == (scored.score >= 0.3)).all()
    assert dense.reference_roc_auc(scored.score, scored.toxic) > 0.8
    assert (scored.predicted == scored.toxic).mean() > 0.9
