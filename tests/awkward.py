"""Generate a small data directory of edge-case values. All of the data is synthetic, including
the corrupted lines."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith import census
from oddsmith.sources.tables import SCHEMAS, table_path

# The last two occupations sort in opposite orders by code point and by UTF-16 code unit.
LEVELS = {
    "workclass": ["?", None, "Office", "office"],
    "education": ["10", "9", "B", "b"],
    "marital_status": ["Wed", "Wed ", ""],
    "occupation": ["?", 'it\'s "odd" \\ ${x} %s', "\uff5e", "\U0001f600"],
    "relationship": ["Alone"],
    "race": ["Caf\u00e9", "Cafe\u0301"],
    "sex": ["F", "M", None],
    "native_country": ["a--b:c___d", "x" * 700, "\u00a0Isle"],
}
NUMERIC_VALUES = [0, 0, 1, -3, 17, 40, 40, 99, 2_000_000_000]
VALID_NUMBER_STRINGS = [
    "0",
    "-0",
    "0040",
    "37.5",
    ".5",
    "5.",
    "4.0E+01",
    "+7",
    "-1",
    "1e-3",
]
INVALID_NUMBER_STRINGS = [
    "?",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "\uff14\uff10",
    "1d",
    "0x10",
    "1 2",
    ".",
    "1e",
]
PADDINGS = ["", "", " ", "\t", " \x1f", "\x00\x0c"]
START_TIME = datetime(2025, 1, 30, 23, 30, tzinfo=UTC)


def _make_person(rng: random.Random) -> dict:
    person = {name: rng.choice(levels) for name, levels in LEVELS.items()}
    for name in census.NUMERIC_COLUMNS:
        person[name] = None if rng.random() < 0.02 else rng.choice(NUMERIC_VALUES[:-1])
    person |= {"fnlwgt": rng.choice(NUMERIC_VALUES), "education_num": 12}
    return person | {"income": rng.choice(["<=50K", "<=50K", ">50K", ">50K.", None])}


def _make_records(rng: random.Random) -> list[dict]:
    return [
        _make_person(rng)
        | {
            "record_id": 7 * i - 300,
            "subset": rng.choice(["train", "train", "test", "pilot"]),
            "district": rng.choice(["North", "North", "?", None, "South"]),
            "employer_id": rng.choice(
                [704, 704, None, -5, 9, 10, rng.randrange(10**12)]
            ),
        }
        for i in range(400)
    ]


def _make_line(rng: random.Random) -> str:
    person = _make_person(rng) | {
        name: rng.choice(VALID_NUMBER_STRINGS) for name in census.NUMERIC_COLUMNS
    }
    for name in rng.sample(census.NUMERIC_COLUMNS, rng.choice([0, 0, 0, 0, 0, 1, 2])):
        person[name] = rng.choice(INVALID_NUMBER_STRINGS)
    fields = [person[name] or "" for name in (*census.ATTRIBUTE_NAMES, "income")]
    line = ",".join(
        rng.choice(PADDINGS) + field + rng.choice(PADDINGS) for field in fields
    )
    line += rng.choice(["", "", ".", "..", ". "])
    return rng.choice(
        [line] * 20 + ["", " \t", ".", "a..", ",,", "\u00a0", line + ",", line * 40]
    )


def _make_lines(rng: random.Random, count: int) -> list[dict]:
    lines = [_make_line(rng) for _ in range(count)]
    return [
        {"line_id": 3 * i - 10, "line": line}
        for i, line in enumerate(lines + lines[:9])
    ]


def _make_descriptor() -> list[dict]:
    specs = {True: "\tcontinuous: really.", False: " Continuous, Unused."}
    lines = [f" {name} :{specs[continuous]}" for name, continuous in census.ATTRIBUTES]
    lines = ["", *lines, " \t", "income: a, b."]
    return [{"line_no": i, "line": line} for i, line in enumerate(lines)]


def _make_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        days=rng.choice([0, 1, 2, 30]), hours=rng.choice([0, 1])
    )


def _make_submissions(rng: random.Random) -> list[dict]:
    rows = [
        _make_person(rng)
        | {
            "submission_id": i,
            "form_id": rng.choice([1, None, rng.randrange(60), rng.randrange(60)]),
            "submitted_at": rng.choice(
                [None, _make_timestamp(rng), _make_timestamp(rng)]
            ),
            "received_at": _make_timestamp(rng),
        }
        | ({"race": "New"} if rng.random() < 0.05 else {})
        for i in range(250)
    ]
    return rows + rows[:30] + rows[:1] * 100


def _make_score_log(rng: random.Random) -> list[dict]:
    edge_case_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        0.3,
        0.7,
        -2.0,
        1.5,
    ]
    overrides_by_run = {
        "plain": {},
        "Plain": {},
        "no scores": {"score": None},
        "no labels": {"label": None},
        "one class": {"label": 0, "prediction": 0},
        "all tied": {"score": 0.5},
    }
    rows = []
    for i in range(700):
        run_name = rng.choice(["plain", "plain", *overrides_by_run])
        row = {
            "score_id": i,
            "run_name": run_name,
            "record_id": rng.choice(
                [None, 2, 1, 1] + [7 * rng.randrange(90) - 300] * 4
            ),
            "scored_at": _make_timestamp(rng),
            "score": rng.choice(
                [rng.random(), 0.5 + i * 1e-15, rng.choice(edge_case_scores)]
            ),
            "prediction": rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
            "label": rng.choice([0, 0, 0, 1, 1, 1, None, -1]),
        }
        rows.append(row | overrides_by_run[run_name])
    return rows + rows[:80]


def _make_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Build the saved model tables.

    Model 2 has no levels for ``sex``, and model 9 is missing one level. The weights include
    feature indices that are out of range for every layout.
    """
    known_levels = [
        (name, level or "?") for name, levels in LEVELS.items() for level in levels
    ]
    known_levels = sorted(
        {*known_levels, ("marital_status", ""), ("race", "Aboard"), ("income", "x")}
    )
    dropped_levels = {2: ["F", "M", "?"], 5: [], 9: ["9"]}
    model_params = {"penalty": 0.0, "intercept": -0.37, "threshold": 0.3}
    return {
        "saved_models": [
            {"model_id": model_id, "crossed": model_id != 5} | model_params
            for model_id in dropped_levels
        ],
        "saved_levels": [
            {"model_id": model_id, "col_name": name, "level": level}
            for model_id in (*dropped_levels, 77)
            for name, level in known_levels
            if level not in dropped_levels.get(model_id, [])
        ],
        "saved_weights": [
            {
                "model_id": model_id,
                "feature_idx": feature_idx,
                "weight": rng.choice([0, 0.25, -0.25, 2**-12]),
            }
            for model_id in (*dropped_levels, 77)
            for feature_idx in range(-2, 400)
            if rng.random() < 0.7
        ],
    }


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(5)
    classes = ["Cook", "cook", "Smith", "", None]
    texts = [
        None,
        "",
        " \n",
        "a b\tb\r\nB\fa\u00a0b\x0bc",
        '"q", \\ \ufeffx',
        "a " * 3000,
    ]
    vectors = [
        None,
        [],
        [1.0],
        [2.0, 0.1, None],
        [math.nan, 0.1, 3.0, 5.0],
        [4.0, 0.1, math.inf],
    ]
    tables = {
        "census_records": _make_records(rng),
        "descriptor_lines": _make_descriptor(),
        "train_lines": _make_lines(rng, 200),
        "test_lines": _make_lines(rng, 150),
        "intake_records": _make_submissions(rng),
        "score_log": _make_score_log(rng),
        "coding_checks": [
            {
                "check_id": i,
                "coder": "idle" if i < 2 else rng.choice("ab"),
                "predicted": None if i < 2 else rng.choice([*classes, "Never actual"]),
                "actual": rng.choice([*classes, "Never predicted"]),
            }
            for i in range(90)
        ],
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(texts * 2)],
        "embeddings": [
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors * 2)
        ],
        **_make_model_tables(rng),
    }
    for name in ("saved_levels", "saved_weights"):
        tables[name] += tables[name][::5]
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
