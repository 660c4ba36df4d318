import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from oddsmith import cli
from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jobs
from oddsmith.llm.mixing import DRAW_COLUMNS, mix_sources, plan_mix
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, length bigint"
DOC_COUNTS_BY_SOURCE = {"web": 3000, "books": 500, None: 100, "rare": 20}
ROWS = [
    (10_000 * source_idx + i, source, 10 + i * 7 % 90)
    for source_idx, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for i in range(count)
]
TOKEN_COUNTS_BY_SOURCE = {
    source: sum(row[2] for row in ROWS if row[1] == source)
    for source in DOC_COUNTS_BY_SOURCE
}


def expected_weights(exponent: float) -> dict:
    raw_weights = {
        source: (size / sum(TOKEN_COUNTS_BY_SOURCE.values())) ** exponent
        for source, size in TOKEN_COUNTS_BY_SOURCE.items()
    }
    return {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    return create_df_from_rows(spark, ROWS, SCHEMA)


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs(docs):
    uncapped_plan = plan_mix(docs, 0.9, max_epochs=100, tokens="length")
    entropy = -sum(
        weight * math.log(weight)
        for weight in expected_weights(uncapped_plan.exponent).values()
    )
    assert entropy / math.log(4) == pytest.approx(0.9) == uncapped_plan.entropy
    capped_plan = plan_mix(docs, 0.9, max_epochs=3, tokens="length")
    assert expected_weights(capped_plan.exponent)[
        "rare"
    ] * capped_plan.budget == pytest.approx(3 * TOKEN_COUNTS_BY_SOURCE["rare"])
    assert capped_plan.exponent > uncapped_plan.exponent
    assert plan_mix(docs, 0.1, tokens="length").exponent == 1
    with pytest.raises(ValueError, match="cannot fill"):
        plan_mix(docs, max_epochs=2, budget=3 * uncapped_plan.budget, tokens="length")


def test_sampling_fills_each_quota_in_epoch_order(docs):
    plan = plan_mix(docs, 0.9, max_epochs=3.5, budget=100_000, tokens="length")
    samples = mix_sources(docs, plan, block_tokens=300, tokens="length").collect()
    samples_by_source = defaultdict(list)
    for row in sorted(samples, key=lambda row: row.source_offset):
        samples_by_source[row.source].append(row)
    for source, weight in expected_weights(plan.exponent).items():
        source_rows = samples_by_source[source]
        *offsets, total_tokens = accumulate(
            (row.length for row in source_rows), initial=0
        )
        assert [row.source_offset for row in source_rows] == offsets
        assert 0 <= round(weight * 100_000) - total_tokens < 100
        assert [row.epoch for row in source_rows] == [
            i // DOC_COUNTS_BY_SOURCE[source] for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    rare_ids = [row.doc_id for row in samples_by_source["rare"]]
    assert rare_ids[:20] != rare_ids[20:40]

    repartitioned_samples = mix_sources(
        docs.repartition(3), plan, block_tokens=300, tokens="length"
    ).collect()
    assert Counter(repartitioned_samples) == Counter(samples)
    reseeded_samples = mix_sources(
        docs, plan, seed=1, block_tokens=300, tokens="length"
    ).collect()
    assert {row.doc_id for row in reseeded_samples} != {row.doc_id for row in samples}


def test_edge_case_rows_of_equal_sized_sources_are_sampled_once(spark):
    expected_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 10**12),
        (2, None, 10**12 + 10),
    ]
    docs = with_conflicting_columns(
        create_df_from_rows(
            spark, [*expected_rows, (3, "a", 0), (4, "b", None)], SCHEMA
        )
    )
    result_df = mix_sources(docs, plan_mix(docs, tokens="length"), tokens="length")
    assert sorted(result_df.columns) == sorted({*docs.columns, *DRAW_COLUMNS})
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(expected_rows)
    assert {(row.epoch, row.block, row.tokens, row["a.b"]) for row in rows} == {
        (0, *["own"] * 3)
    }


def test_handles_empty_input(docs):
    empty_df = docs.limit(0)
    assert (
        mix_sources(
            empty_df, plan_mix(empty_df, tokens="length"), tokens="length"
        ).collect()
        == []
    )


def test_cli_parses_target_entropy():
    argv = ["temperature-mix", "--data-dir", "here", "--target-entropy", "0.9"]
    assert cli.build_parser([jobs]).parse_args(argv).target_entropy == 0.9


def test_temperature_mix_job_stays_within_quotas(spark, small_dir):
    samples_pdf = jobs.temperature_mix(spark, small_dir).toPandas()
    by_source = samples_pdf.groupby("source")
    assert by_source.source_weight.first().sum() == pytest.approx(1)
    assert (by_source.n_tokens.sum() <= by_source.source_quota.first()).all()
    assert 0 < samples_pdf.exponent[0] < 1 and samples_pdf.epoch.max() >= 1
