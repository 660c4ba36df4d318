"""Tests on small text files with hand-computed feature vectors. All input lines are synthetic."""

import gzip
import inspect
from functools import partial

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from oddsmith import census, cli
from oddsmith.operators import ordering
from oddsmith.plans import classification, corpus, loading, serving, text_examples
from oddsmith.sources.delimited import parse_and_validate_lines, select_valid_rows
from oddsmith.sources.descriptor import Field, read_descriptor
from oddsmith.sources.lines import read_lines

DESCRIPTOR = """age: continuous.
job: Private, Gov, Unused.

zone: W, N, E.
income: >50K, <=50K.
"""
TRAIN_TEXT = """30, Gov, E, <=50K
40, Private, N, >50K
50, Private, W, >50K

20, ?, E, <=50K
60,Gov ,  W, <=50K
?, Gov, W, <=50K
25, Private, E, <=50K
35, Gov, N, <=50K
"""
TEST_TEXT = "45, Self, N, >50K.\r\ncut, off\r\n22, ?, W, <=50K.\r\n"


def write(directory, name, text) -> str:
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


@pytest.fixture
def files(tmp_path):
    contents = {
        "people.desc": DESCRIPTOR,
        "train.csv": TRAIN_TEXT,
        "test.csv": TEST_TEXT,
    }
    return [write(tmp_path, name, text) for name, text in contents.items()]


def test_prepare_examples_outputs_vectors_feature_names_and_levels(
    spark, files, tmp_path
):
    examples = text_examples.prepare_examples(
        spark, *files, str(tmp_path / "out")
    ).collect()
    assert {row.width for row in examples} == {17}
    assert {
        (row.subset, row.row_id): (
            row.label,
            dict(zip(row.feature_idxs, row.feature_values)),
        )
        for row in examples
    } == {
        ("train", 0): (0, {0: 30, 1: 1, 6: 30}),
        ("train", 1): (1, {0: 40, 2: 1, 4: 1, 7: 40, 9: 40, 13: 1}),
        ("train", 2): (1, {0: 50, 2: 1, 5: 1, 7: 50, 10: 50, 14: 1}),
        ("train", 3): (0, {0: 20}),
        ("train", 4): (0, {0: 60, 1: 1, 5: 1, 6: 60, 10: 60, 12: 1}),
        ("train", 5): (0, {0: 25, 2: 1, 7: 25}),
        ("train", 6): (0, {0: 35, 1: 1, 4: 1, 6: 35, 9: 35, 11: 1}),
        ("test", 0): (1, {0: 45, 3: 1, 4: 1, 8: 45, 9: 45, 15: 1}),
        ("test", 1): (0, {0: 22, 5: 1, 10: 22}),
    }
    names = list(
        pd.read_parquet(tmp_path / "out/features").sort_values("feature_idx").feature
    )
    assert names[:4] == ["age", "job--?:Gov", "job--?:Private", "job--?:Self"]
    assert names[4:7] == ["zone--E:N", "zone--E:W", "age___job--?:Gov"]
    assert names[10:13] == [
        "age___zone--E:W",
        "job--?:Gov___zone--E:N",
        "job--?:Gov___zone--E:W",
    ]
    levels = pd.read_parquet(tmp_path / "out/levels").sort_values("level_idx")
    assert list(levels[levels.col_name == "job"].level) == [
        "?",
        "Gov",
        "Private",
        "Self",
    ]
    assert len(pd.read_parquet(tmp_path / "out/examples/subset=test")) == 2


def test_invalid_lines_are_quarantined_unchanged(spark, files, tmp_path):
    loading.validate_files(spark, *files, str(tmp_path))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert set(zip(quarantine.line, quarantine.reason, quarantine.bad_column)) == {
        ("?, Gov, W, <=50K", "bad_number", "age"),
        ("cut, off", "field_count", None),
    }


def test_strict_mode_fails_on_invalid_line(spark, files):
    parsed_df = parse_and_validate_lines(
        read_lines(spark, files[1]), read_descriptor(spark, files[0])
    )
    assert select_valid_rows(parsed_df).count() == 7
    with pytest.raises(SparkRuntimeException, match="bad_number"):
        select_valid_rows(parsed_df, strict=True).count()


def test_existing_output_is_not_overwritten(spark, files, tmp_path):
    (tmp_path / "lines").mkdir()
    existing_path = write(tmp_path / "lines", "precious.txt", "keep")
    with pytest.raises(Exception, match="already exists"):
        loading.load_files(spark, *files, str(tmp_path))
    assert open(existing_path).read() == "keep"


def test_read_descriptor_parses_field_types(spark, tmp_path):
    path = write(
        tmp_path, "d", " a :\tcontinuous: x\n \nb: Continuous.\nc: x: continuous\nd:\n"
    )
    expected = [
        Field("a", True),
        Field("b", False),
        Field("c", False),
        Field("d", False),
    ]
    assert list(read_descriptor(spark, path)) == expected


@pytest.mark.parametrize(
    ("descriptor", "message"),
    [
        ("age continuous\nincome: a", "without a colon"),
        ("\n", "1 to 10000 fields"),
        ("age: continuous\nAge: a\nincome: a", "repeated or reserved"),
        ("subset: a\nincome: a", "repeated or reserved"),
        ("job: a\nincome: continuous", "must be categorical"),
    ],
)
def test_rejects_invalid_descriptors(spark, files, tmp_path, descriptor, message):
    path = write(tmp_path, "bad.desc", descriptor)
    with pytest.raises(ValueError, match=message):
        text_examples.prepare_examples(spark, path, *files[1:], str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("roles", "width"),
    [([], 0), (["continuous"], 1), (["x", "x"], 8), (["continuous", "x"] * 30, 4065)],
    ids=["outcome only", "one number", "no number", "sixty fields"],
)
def test_supports_varied_field_counts_and_types(spark, tmp_path, roles, width):
    fields = [f"f{i}: {field_type}" for i, field_type in enumerate([*roles, "x"])]
    descriptor = write(tmp_path, "d", "\n".join(fields))
    data = write(
        tmp_path, "data", "\n".join(",".join([value] * len(fields)) for value in "0112")
    )
    examples_df = text_examples.prepare_examples(
        spark, descriptor, data, data, str(tmp_path / "a")
    )
    num_nonzero = len(roles) * (len(roles) + 1) // 2
    assert {(row.width, len(row.feature_idxs)) for row in examples_df.collect()} == {
        (width, 0),
        (width, num_nonzero),
    }
    scored = classification.classify_files(
        spark, descriptor, data, data, str(tmp_path / "b"), 0.01
    )
    assert all(0 < row.probability < 1 for row in scored.collect())


def test_census_scores_are_independent_of_field_order(spark, small_dir, tmp_path):
    dictionary = census.load_latest_model(spark, small_dir).layout.dictionary
    fields = {
        f"{name}: {'continuous' * numeric}": (
            str(i + 3) if numeric else dictionary.level_at(name, 1)
        )
        for i, (name, numeric) in enumerate(census.ATTRIBUTES)
    }
    results = []
    for name, order in {
        "forwards": list(fields),
        "backwards": list(fields)[::-1],
    }.items():
        descriptor = write(tmp_path, f"{name}.desc", "\n".join(order))
        data = write(tmp_path, f"{name}.csv", ",".join(map(fields.get, order)))
        results += serving.score_text(
            spark, small_dir, descriptor, data, f"{data}.out"
        ).collect()
    assert results[0].status == "scored" and results[0][1:] == results[1][1:]


def test_rejects_positive_class_absent_from_data(spark, files, tmp_path):
    with pytest.raises(ValueError, match="No valid line has the income '>50K.'"):
        text_examples.prepare_examples(spark, *files, str(tmp_path), positive=">50K.")


def test_line_ids_follow_file_order_across_files_and_splits(spark, tmp_path):
    (tmp_path / "data").mkdir()
    write(tmp_path / "data", "a.csv", "".join(f"{i}, x\n" for i in range(50)))
    write(tmp_path / "data", "b.csv", "".join(f"{i}, y\n\n" for i in range(50, 2000)))
    (tmp_path / "data/c.csv.gz").write_bytes(gzip.compress(b"2000, z\n"))
    descriptor = write(tmp_path, "d", "n: continuous\nclass: x")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        examples, _ = text_examples.load_examples(
            spark, descriptor, str(tmp_path), data=str(tmp_path / "data")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted(text_examples.with_stable_ids(examples).collect())
    assert [(row.line_id, row.codes) for row in rows] == [(i, [i]) for i in range(2001)]
    # Only the second of the three classes is labelled positive.
    assert [row.label for row in rows] == [0] * 50 + [1] * 1950 + [0]


def test_prepare_examples_avoids_count_and_sample_scans(spark, tmp_path, monkeypatch):
    num_rows = 2 * ordering.MIN_TASK_ROWS
    descriptor = write(tmp_path, "d", "n: continuous\nclass: x")
    data = write(tmp_path, "data", "".join(f"{i + 1}, x\n" for i in range(num_rows)))
    for method in ("count", "sample"):
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_, **__: pytest.fail("Extra scan")
        )
    examples_df = text_examples.prepare_examples(
        spark, descriptor, data, data, f"{tmp_path}/out"
    )
    assert sorted(
        examples_df.select("subset", "row_id", "feature_values").collect()
    ) == [(subset, i, [i + 1]) for subset in ("test", "train") for i in range(num_rows)]


def test_prepare_examples_skips_invalid_lines_and_keeps_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "COUNTER_STEP", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    # Synthetic blank and malformed lines, some of which span entire ranges.
    noise_lines = ["", "\n", "?, x\n", " \t\ncut\n" * 9]
    text = "".join(f"{i // 2 + 1}, x\n{noise_lines[i % 4]}" for i in range(600))
    (tmp_path / "train").mkdir()
    write(tmp_path / "train", "a.csv", text)
    write(tmp_path / "train", "b.csv", "")
    (tmp_path / "train/c.csv.gz").write_bytes(gzip.compress(text.encode()))
    descriptor = write(tmp_path, "d", "n: continuous\nclass: x")
    test = write(tmp_path, "t", "cut")
    prepare = partial(text_examples.prepare_examples, session, descriptor)
    examples_df = prepare(f"{tmp_path}/train", test, f"{tmp_path}/some")
    assert sorted(
        examples_df.select("subset", "row_id", "feature_values").collect()
    ) == [("train", i, [i % 600 // 2 + 1]) for i in range(1200)]
    assert prepare(f"{tmp_path}/train/b.csv", test, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize(
    "names", [("a.b-c", "status", "`codes` ${y}"), ("shelf", "Rejection", "shelf_")]
)
def test_special_field_names_round_trip_through_fit_save_and_score(
    spark, tmp_path, names
):
    fields = "{}: continuous\n{}: x\n{}: x\n".format(*names)
    descriptor = write(tmp_path, "d", fields + "label: x")
    train = write(tmp_path, "train", TRAIN_TEXT)
    test = write(tmp_path, "test", TEST_TEXT)
    output = str(tmp_path / "out")
    test_df = classification.classify_files(
        spark, descriptor, train, test, output, 0.01, "<=50K"
    )
    expected = test_df.orderBy("row_id").collect()
    assert [row.label for row in expected] == [0, 1]

    unlabelled = write(
        tmp_path, "new", "45, Self, N\n22, ?, W\n1, Pilot, W\nx, Gov, W\n"
    )
    unlabelled_desc = write(tmp_path, "e", fields)
    scored = serving.score_text(
        spark, f"{output}/model", unlabelled_desc, unlabelled, f"{output}2"
    )
    assert [
        (row.status, row.probability) for row in scored.orderBy("line_id").collect()
    ] == [
        ("scored", pytest.approx(expected[0].probability)),
        ("scored", pytest.approx(expected[1].probability)),
        ("unseen_level", None),
        ("invalid_line", None),
    ]
    unseen_level_rows = pd.read_parquet(
        tmp_path / "out2/predictions/status=unseen_level"
    )
    assert list(unseen_level_rows.line) == ["1, Pilot, W"]


@pytest.fixture
def command(spark, files, tmp_path, monkeypatch):
    """Return a helper that runs a CLI job on the three input files and reads back its result."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    paths = dict(
        zip(("descriptor", "train", "test"), files), data=files[1], output=tmp_path
    )

    def run(job: str, *options: str) -> pd.DataFrame:
        job_params = inspect.signature(cli.jobs()[job]).parameters
        path_args = [
            f"--{name}={path}" for name, path in paths.items() if name in job_params
        ]
        cli.main([job, *path_args, f"--result={tmp_path}/result", *options])
        return pd.read_parquet(tmp_path / "result")

    return run


def test_oversampling_balances_intercept_only_model(command):
    scored = command(
        "classify-files", "--penalty", "10", "--oversample", "--pairs", "age:zone"
    )
    assert list(scored.probability) == pytest.approx([0.5, 0.5])


def test_only_requested_pairs_are_crossed(command, tmp_path):
    assert set(command("prepare-examples", "--pairs", "zone:age").width) == {8}
    assert "zone--E:W___age" in set(pd.read_parquet(tmp_path / "features").feature)


@pytest.mark.parametrize("pair", ["age:income", "age:height", "age"])
def test_pair_must_name_two_attributes(command, pair):
    with pytest.raises(ValueError, match="must name two of the attributes"):
        command("fit-chosen-pairs", "--pairs", pair)


def test_inspect_example_returns_named_feature_values(command):
    result = command("inspect-example", "--subset", "test", "--row-id", "1")
    expected = {"age": 22, "zone--E:W": 1, "age___zone--E:W": 22}
    assert dict(zip(result.feature, result.feature_value)) == expected


def test_balanced_experiment_compares_requested_penalties(command):
    result = command("balanced-experiment", "--penalties", "10", "0.2")
    assert sorted(result.penalty) == [0.2, 10]


def test_positive_class_is_configurable(command, tmp_path):
    write(tmp_path, "train.csv", TRAIN_TEXT * 10)
    # <=50K is the majority class, so an intercept-only model predicts it for every row.
    (row,) = command(
        "holdout-experiment", "--penalty", "10", "--positive", "<=50K"
    ).itertuples()
    assert row.tp + row.fp == row.test_rows > 0


def test_extreme_values_are_scored_but_rejected_in_training(spark, tmp_path):
    descriptor = write(
        tmp_path, "d", "a: continuous\nb: continuous\nc: continuous\nclass: x"
    )
    normal = write(
        tmp_path, "usual", "1,2,3,n\n3,1,2,y\n2,3,1,n\n3,3,2,y\n1,1,2,y\n2,1,1,n\n"
    )
    extreme = write(
        tmp_path, "huge", "1e200,1e200,-1e200,y\n1,1,1,n\n-1e200,1e200,1e200,n\n"
    )
    test_df = classification.classify_files(
        spark, descriptor, normal, extreme, f"{tmp_path}/a", 0.02
    )
    scored = serving.score_text(
        spark, f"{tmp_path}/a/model", descriptor, extreme, f"{tmp_path}/b"
    )
    assert all(
        0 <= row.probability <= 1 for row in test_df.collect() + scored.collect()
    )
    with pytest.raises(ValueError, match="too large.*huge.*'position': [02]"):
        classification.classify_files(
            spark, descriptor, extreme, normal, f"{tmp_path}/c"
        )


def test_word_counts_are_written_unquoted(spark, tmp_path):
    corpus_path = write(tmp_path, "corpus", 'say "hi",\tsay\n\nSay \\')
    corpus.count_file_words(spark, corpus_path, str(tmp_path / "out"))
    output_text = "".join(
        part.read_text() for part in (tmp_path / "out").glob("part-*")
    )
    assert sorted(output_text.splitlines()) == ['"hi",\t1', "Say\t1", "\\\t1", "say\t2"]


def test_cli_runs_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "sample-exact",
            "--data-dir",
            small_dir,
            "--percent",
            "1",
            "--result",
            result_path,
        ]
    )
    assert len(pd.read_parquet(result_path)) == 20
    assert "classify-files" in cli.build_parser().format_help()
