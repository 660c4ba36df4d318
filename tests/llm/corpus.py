"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.frames import create_df_from_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we yo zu än".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row rank words tokens ids offsets score kept set_id size term epoch block secrets notices "
    "signatures failed_rules n_words n_tokens toxic restored label a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng, parts = random.Random(seed), []
    for i in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        parts.append(word + (".\n" if i % 30 == 0 else ". " if i % 10 == 0 else " "))
    return "".join(parts).rstrip()


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "new", f"new{seed}", f"{words[i]} more"])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 12 o'clock,  they'll've said:\n\n'ready'  ",
    "naïve ÉCOLE İstanbul 漢字 😀😀 a\u00a0b\u2028c \ufeff\x00\x1c e\u0301",
    "before <|endoftext|> after<|endoftext|>",
    "z" * 20_001,
    "again and again " * 40,
    generate_text(1, 120),
    generate_text(1, 120),
    generate_text(2, 30_000),
]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    lang_source_pairs = [(None, None), ("en", "a"), ("de", "b")]
    rows = [
        (
            doc_id,
            text,
            *lang_source_pairs[(doc_id or 0) % 3],
            len(text) if text else None,
        )
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_df_from_rows(spark, rows, SCHEMA).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def edge_case_documents(spark: SparkSession, *extra_texts: str) -> DataFrame:
    """Build edge-case documents with a duplicate row, duplicate and null IDs, and conflicting columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        *extra_texts,
        "said twice",
        "said twice",
        "same id",
        "no id",
    ]
    ids = [*range(len(texts) - 4), 900, 900, 900, None]
    return with_conflicting_columns(documents(spark, texts, ids))


def assert_input_preserved(
    result_df: DataFrame, rows: list, docs: DataFrame, *output_cols: str
) -> None:
    """Assert that all input rows are preserved, along with every column not in ``output_cols``."""
    assert sorted(result_df.columns) == sorted({*docs.columns, *output_cols})
    get_input_values = itemgetter(
        *(name for name in docs.columns if name not in output_cols)
    )
    assert Counter(map(get_input_values, rows)) == Counter(
        map(get_input_values, docs.collect())
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
