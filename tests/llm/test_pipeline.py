from collections import Counter

import corpus_pipeline
from oddsmith.sources.tables import table_path
from tests.llm.corpus import (
    SCHEMA,
    documents,
    mutate_text,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def run(docs, data_dir) -> list[list]:
    """Run the pipeline and return the output rows of each stage."""
    spark = docs.sparkSession
    docs.write.parquet(table_path(str(data_dir), "documents"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_pipeline_applies_every_stage(spark, tmp_path, library_bpe):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(40)}
    clean |= {40: generate_text(40, 20_000), None: generate_text(41, 80)}
    # The password is made up for the test.
    with_secret = {50: f"{generate_text(50, 70)} password=madeup1234"}
    duplicates = {60: clean[1], 61: mutate_text(clean[2], 1, 0)}
    low_quality = {
        70: None,
        71: "",
        72: "too short",
        73: "spam " * 100,
        74: clean[3].upper(),
    }
    rows = [
        (
            doc_id,
            text,
            None,
            "small" if doc_id in (4, 5, 50) else None if doc_id == 6 else "large",
            None,
        )
        for doc_id, text in [
            *(clean | with_secret | duplicates | low_quality).items(),
            (7, clean[7]),
        ]
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    filtered, deduplicated, redacted, mixed, encoded = run(docs, tmp_path)

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, *with_secret, *duplicates, 7]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean, *with_secret]
    )
    expected_texts = clean | {50: with_secret[50].replace("madeup1234", "[REDACTED]")}
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert (
        sample_counts[4] > 1
        and len(sample_counts) < len(expected_texts)
        and set(mixed) <= set(redacted)
    )
    assert Counter(row.doc_id for row in encoded) == sample_counts
    assert all(
        row.ids == library_bpe.encode_ordinary(expected_texts[row.doc_id])
        for row in encoded
    )


def test_each_stage_handles_edge_cases_in_isolation(spark):
    docs = edge_case_documents(spark)
    rows = docs.collect()
    filtered, deduplicated, redacted, mixed, encoded = (
        stage(spark, docs, "unused").collect() for _, stage in corpus_pipeline.STAGES
    )
    assert filtered == [row for row in rows if row.doc_id in (9, 10, 11)]
    assert Counter(deduplicated) == Counter({row for row in rows if row.doc_id != 10})
    assert [row.text for row in redacted] == [row.text for row in rows]
    assert set() < set(mixed) <= {row for row in rows if row.text}
    assert [bool(row.ids) for row in encoded] == [bool(row.text) for row in rows]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(documents(spark, []), tmp_path) == [[]] * 5
