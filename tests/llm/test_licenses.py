import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from oddsmith.llm import jobs
from oddsmith.llm.licenses import COMMON_NOTICES, Notice, NoticeFinder, scan_licenses
from oddsmith.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_input_preserved,
    documents,
    edge_case_documents,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    "phrase, allowed", [("mit license", 1), ("general public license", 3)]
)
def test_finds_all_notices_within_max_edit_distance(phrase, allowed):
    rng, texts = random.Random(0), []
    # Generate notices with random typos.
    for _ in range(400):
        chars = list(phrase)
        for i in rng.sample(range(len(phrase)), rng.randint(0, allowed + 1)):
            chars[i] = rng.choice(["", "x", " ", f"x{chars[i]}", f"{chars[i]}x"])
        texts.append(
            rng.choice(["", "a ", "the "]) + "".join(chars) + rng.choice(["", " s"])
        )
    notices = NoticeFinder([Notice("it", phrase, allowed)])(pa.array(texts)).field(
        "notices"
    )
    for text, spans in zip(texts, notices.to_pylist()):
        words = text.split()
        ngrams = (
            " ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2)
        )
        min_distance = min(edit_distance(phrase, ngram) for ngram in ngrams)
        assert [span["edits"] for span in spans] == (
            [min_distance] if min_distance <= allowed else []
        )
        for span in spans:
            matched = " ".join(text[span["start"] : span["end"]].split())
            assert edit_distance(phrase, matched) == span["edits"]


def test_span_offsets_refer_to_original_text(spark):
    expected = {
        "😀 é: the MIT\n * Licence.": ([("mit", "MIT\n * Licence", 3, 1)], 1 - 1 / 11),
        "All rights reserved": (
            [("all-rights-reserved", "All rights reserved", 0, 0)],
            1.0,
        ),
        "Under CC BY-NC 4.0": ([("cc-by-nc", "CC BY-NC", 1, 0)], 1.0),
        EDGE_CASE_TEXTS[-1]
        + " apache-license": ([("apache", "apache-license", 30_000, 0)], 1.0),
    }
    docs = edge_case_documents(
        spark, *expected, "submit licenses", "ends with mit", "license first"
    )
    result_df = scan_licenses(docs)
    rows = result_df.collect()
    for row in rows:
        spans = [
            (s.label, row.text[s.start : s.end], s.word, s.edits) for s in row.notices
        ]
        assert (spans, row.license_score) == expected.get(row.text, ([], 0.0))
    assert_input_preserved(
        result_df, rows, docs, "n_words", "notices", "licenses", "license_score"
    )


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_notices_job_reports_all_exact_matches(spark, small_texts, tmp_path):
    extra_texts = [
        "MIT license mit LICENSE, Lesser General Public License",
        "mit licence",
        "émit license",
    ]
    texts = [*small_texts.values(), *EDGE_CASE_TEXTS, *extra_texts]
    documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))
    rows = sorted(jobs.license_notices(spark, str(tmp_path)).collect())
    for row, words in zip(rows, map(words_of, texts), strict=True):
        matches = {
            i: label
            for label, phrase, _ in COMMON_NOTICES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
