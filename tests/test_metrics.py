from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.operators import levels, metrics, roc, sketches
from oddsmith.plans import corpus, corpus_sql, evaluation, evaluation_sql, profiling
from oddsmith.sources.tables import table_path
from tests import dense
from tests.compare import run_sql

# Maps (tp, fn, fp, tn) to (recall, accuracy, precision) for ten census income classifiers.
KNOWN_RESULTS = {
    (936, 622, 340, 4691): (0.600770, 0.853999, 0.733542),
    (3953, 787, 934, 4097): (0.833966, 0.823867, 0.808881),
    (4057, 683, 1194, 3837): (0.855907, 0.807901, 0.772615),
    (3958, 782, 939, 4092): (0.835021, 0.823867, 0.808250),
    (3955, 785, 938, 4093): (0.834388, 0.823662, 0.808298),
    (4205, 780, 968, 4063): (0.843531, 0.825479, 0.812875),
    (2310, 1536, 860, 11575): (0.600624, 0.852835, 0.728707),
    (10846, 1589, 3170, 9265): (0.872216, 0.808645, 0.773830),
    (10443, 1992, 2499, 9936): (0.839807, 0.819421, 0.806908),
    (10453, 1982, 2493, 9942): (0.840611, 0.820064, 0.807431),
}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_confusion_metrics_match_known_results(spark):
    cells = [
        (run, label, prediction, copies)
        for run, counts in enumerate(KNOWN_RESULTS)
        for label, prediction, copies in zip((1, 1, 0, 0), (1, 0, 1, 0), counts)
    ]
    df = spark.createDataFrame(cells, "run int, label int, prediction int, copies long")
    for row in metrics.confusion_metrics(df, ["run"], "copies").collect():
        assert row[5:] == pytest.approx(KNOWN_RESULTS[row[1:5]], abs=5e-7)


def test_exact_and_approx_auc_with_ties_clustered_scores_and_split_groups(unmerged):
    scored_df = unmerged.range(60_000).selectExpr(
        "id % 3 AS run", "int(rand(1) < 0.3) AS label"
    )
    score = F.expr("array(signal, rint(signal), 0.5 + signal * 1e-12)[run]")
    scored_df = scored_df.selectExpr("*", "randn(2) + label AS signal").withColumn(
        "score", score
    )
    exact = {
        row.run: row.auc for row in roc.compute_roc_auc(scored_df, ["run"]).collect()
    }
    estimates = {
        row.run: row for row in sketches.estimate_roc_auc(scored_df, ["run"]).collect()
    }
    for run, group in scored_df.toPandas().groupby("run"):
        expected_auc = dense.reference_roc_auc(group.score, group.label)
        assert exact[run] == pytest.approx(expected_auc, abs=1e-12)
        assert estimates[run].approx_auc == pytest.approx(expected_auc, abs=0.002)
        assert estimates[run].positives == group.label.sum()


def test_approx_auc_of_score_log_is_within_tolerance(spark, data_dir):
    exact = run_sql(evaluation_sql.ROC_AUCS, data_dir).to_pandas()
    exact = exact[exact.positives + exact.negatives > 0]
    estimates = evaluation.approx_area_under_roc(spark, data_dir).toPandas()
    joined = exact.merge(estimates)
    assert len(joined) == len(exact) == len(estimates)
    assert np.allclose(
        joined.approx_auc, joined.auc_score, rtol=0, atol=0.002, equal_nan=True
    )


def test_score_cutoffs_select_requested_top_percent(spark, data_dir):
    score_log = pd.read_parquet(table_path(data_dir, "score_log"))
    scores_by_run = score_log[np.isfinite(score_log.score)].groupby("run_name").score
    cutoffs = evaluation.approx_score_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 5 * scores_by_run.ngroups
    for row in cutoffs:
        scores = scores_by_run.get_group(row.run_name)
        target_count = len(scores) * row.top_percent / 100
        tolerance = len(scores) / 1000 + 1
        assert row.examples == len(scores) and row.cutoff in set(scores)
        assert (scores > row.cutoff).sum() <= target_count + tolerance
        assert (scores >= row.cutoff).sum() >= target_count - tolerance


def test_approx_level_counts_are_within_tolerance_and_unknown_counts_exact(
    spark, data_dir
):
    people = dense.read_people(data_dir)
    estimates = profiling.approx_level_counts(spark, data_dir).collect()
    assert len(estimates) == 16
    for row in estimates:
        values = people[row.col_name].map(
            lambda value: "?" if value is None else str(value)
        )
        assert abs(row.approx_levels - values.nunique()) <= 0.05 * values.nunique()
        assert row.unknown_rows == (values == "?").sum()


def assert_frequent_items(actual: list, exact_counts: dict, support: float) -> None:
    total = sum(exact_counts.values())
    assert {item for item in exact_counts if exact_counts[item] >= support * total} <= {
        row[0] for row in actual
    }
    for item, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[item] >= support * total / 2
        assert abs(estimate - exact_counts[item]) <= support * total / 2


def test_frequent_words(spark, data_dir):
    exact_counts = dict(
        zip(*run_sql(corpus_sql.WORD_COUNTS, data_dir).to_pydict().values())
    )
    assert_frequent_items(
        corpus.approx_frequent_words(spark, data_dir).collect(), exact_counts, 0.001
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(unmerged):
    item_expr = "string(IF(id % 3 = 0, int(sqrt(id) / 6), -id)) AS item"
    df = unmerged.range(0, 100_000, 1, 3).selectExpr(item_expr)
    exact_counts = dict(df.toPandas().item.value_counts())
    assert_frequent_items(
        sketches.estimate_frequent_items(df, "item", 0.01).collect(), exact_counts, 0.01
    )
    assert sketches.estimate_frequent_items(
        df.where("item = ''"), "item", 0.01
    ).isEmpty()


def test_compact_levels_replaces_frequent_strings_and_round_trips(spark):
    # Synthetic values: a null, an empty string, malformed UTF-8, and more levels than available codes.
    df = spark.range(300).selectExpr(
        "id",
        "array(NULL, '?', '', 'a ', 'A')[id % 5] AS few",
        "string(array(X'FF', X'FE', X'61')[id % 3]) AS malformed",
        "string(id) AS many",
    )
    frequent_levels = levels.get_frequent_levels(df, df.columns[1:])
    compact_df = levels.compact_levels(df, frequent_levels)
    assert compact_df.select(*map(F.count, df.columns[1:])).first() == (
        0,
        200,
        300 - 127,
    )
    actual_df = levels.restore_levels(compact_df, frequent_levels).selectExpr(
        "id", "few", "hex(malformed)", "many"
    )
    expected_df = df.selectExpr("id", "coalesce(few, '?')", "hex(malformed)", "many")
    assert actual_df.collect() == expected_df.collect()


@pytest.mark.parametrize("people", [0, 3, 200, 2000])
def test_metrics_by_level_handles_any_cardinality_and_duplicate_or_unmatched_ids(
    unmerged, tmp_path, people
):
    # Record 0 is duplicated and record 1 has no occupation. Null and unknown ids match nothing.
    records = [(i, None if i == 1 else f"{i}th") for i in range(people)]
    records += [*records[:1], (None, "no id")] if people else []
    score_rows = [("run", i, 1, 1) for i in [*range(people), 2, 2, None, -1]]
    tables = {
        "census_records": (records, "record_id long, occupation string"),
        "score_log": (
            score_rows,
            "run_name string, record_id long, prediction int, label int",
        ),
    }
    for name, table in tables.items():
        unmerged.createDataFrame(*table).write.parquet(table_path(str(tmp_path), name))
    rows = evaluation.metrics_by_level(unmerged, str(tmp_path)).collect()
    expected = Counter()
    for record_id, occupation in records[:-1]:
        for name in census.CATEGORICAL_COLUMNS:
            expected[
                name, occupation if occupation and name == "occupation" else "?"
            ] += (3 if record_id == 2 else 1)
    assert sorted((row[1:3], row.tp) for row in rows) == sorted(expected.items())
    assert not any(row.fn or row.fp or row.tn for row in rows)
