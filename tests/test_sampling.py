import pandas as pd
import pytest

from oddsmith import census
from oddsmith.operators import joins
from oddsmith.operators.sampling import (
    oversample_minority,
    exact_sample_conditions,
    is_skewed,
    explode_copies,
)
from oddsmith.plans import resampling
from oddsmith.sources import folders
from tests import dense

# (positive, negative) counts covering large ratios, no remainder, a ratio below 2, and a tie.
CLASS_SIZES = [
    (7841, 24720),
    (3846, 12435),
    (2, 5),
    (6, 2),
    (3, 4),
    (3, 3),
    (1, 25_001),
]


def make_labelled_df(spark, class_sizes):
    groups_df = spark.createDataFrame(
        [(f"g{i}", *sizes) for i, sizes in enumerate(class_sizes)],
        "part string, p int, n int",
    )
    exploded_df = groups_df.selectExpr("*", "explode(sequence(1, p + n)) AS id")
    return exploded_df.selectExpr("part", "id", "int(id <= p) AS label")


def assert_balanced(pdf: pd.DataFrame) -> None:
    class_sizes = pdf.groupby("label").size()
    base_copies, remainder = divmod(class_sizes.max(), class_sizes.min())
    assert list(pdf.groupby("label").copies.sum()) == [class_sizes.max()] * 2
    minority = pdf[pdf.label == class_sizes.idxmin()]
    assert (
        sorted(minority.copies)
        == [base_copies] * (class_sizes.min() - remainder)
        + [base_copies + 1] * remainder
    )


@pytest.mark.parametrize("few_groups", [True, False])
def test_oversampling_is_exact_and_independent_of_partitioning(
    spark, monkeypatch, few_groups
):
    if not few_groups:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(folders, "SETTLED_ROWS", 1)
    df = make_labelled_df(spark, CLASS_SIZES)
    balanced_df, counts_df = oversample_minority(df, "id", by="part")
    for _, group in balanced_df.toPandas().groupby("part"):
        assert_balanced(group)
    assert [row[1:] for row in sorted(counts_df.collect())] == [
        (*s, max(s)) for s in CLASS_SIZES
    ]
    assert is_skewed(counts_df)
    assert explode_copies(balanced_df, few_groups).count() == sum(
        2 * max(sizes) for sizes in CLASS_SIZES
    )
    assert (
        oversample_minority(df.repartition(5), "id", by="part")[0]
        .exceptAll(balanced_df)
        .isEmpty()
    )


def test_oversampling_error_names_group_with_missing_class(spark):
    with pytest.raises(
        ValueError, match="'g1' lacks a class: it has 0 positive and 3 negative"
    ):
        oversample_minority(make_labelled_df(spark, [(2, 5), (0, 3)]), "id", by="part")


@pytest.mark.parametrize("key", ["id", "concat('é', id)"])
def test_samples_have_exact_sizes_and_are_nested(spark, key):
    df = spark.range(5000).selectExpr(f"{key} AS key")
    sample_sizes = [0, 1, 777, 778, 4999, 5000]
    sample_masks = (
        df.select(exact_sample_conditions(df, "key", sample_sizes, 5000))
        .toPandas()
        .to_numpy()
    )
    assert list(sample_masks.sum(axis=0)) == sample_sizes
    assert (sample_masks[:, :-1] <= sample_masks[:, 1:]).all()
    with pytest.raises(ValueError, match="without replacement"):
        exact_sample_conditions(df, "key", [5001], 5000)


def test_samples_and_splits_are_unbiased_across_groups(spark, medium_dir):
    people = dense.read_people(medium_dir).fillna({"income": "?"})
    sample = resampling.sample_exact(spark, medium_dir).toPandas()
    splits = resampling.train_test_split(spark, medium_dir).toPandas()
    assert sample.record_id.nunique() == len(sample) == len(people) // 10
    assert sorted(splits.record_id) == sorted(people.record_id)
    people = people.merge(splits).assign(stretch=lambda pdf: pdf.record_id // 1000)
    for group_col in ("income", "district", "stretch"):
        for _, group in people.groupby(group_col):
            group_size = len(group)
            num_sampled = group.record_id.isin(sample.record_id).sum()
            assert abs(num_sampled - group_size / 10) <= 1.5 * group_size**0.5 + 3
            assert (
                abs((group.side == "train").sum() - 0.8 * group_size)
                <= 2 * group_size**0.5 + 3
            )


def test_oversample_writes_one_row_per_copy(spark, awkward_dir, tmp_path):
    result = resampling.oversample(spark, awkward_dir, str(tmp_path)).toPandas()
    people = dense.read_people(awkward_dir).dropna(subset="income")
    assert dict(zip(result.record_id, result.label)) == dict(
        zip(people.record_id, people.label)
    )
    for _, subset in result.groupby("subset"):
        assert_balanced(subset)
    written = pd.read_parquet(tmp_path / "balanced")
    assert set(census.ATTRIBUTE_NAMES) < set(written.columns)
    assert dict(written.record_id.value_counts()) == dict(
        zip(result.record_id, result.copies)
    )
    assert 2 * pd.read_parquet(
        tmp_path / "class_counts"
    ).balanced_class_rows.sum() == len(written)


def test_no_record_leaks_between_train_and_holdout(spark, awkward_dir, tmp_path):
    result = resampling.split_and_balance(spark, awkward_dir, str(tmp_path)).toPandas()
    train, holdout = (
        pd.read_parquet(tmp_path / split) for split in ("train", "holdout")
    )
    assert_balanced(result[result.side == "train"])
    assert (
        set(train.record_id).isdisjoint(holdout.record_id)
        and holdout.record_id.is_unique
    )
    written_counts = pd.concat([train.record_id, holdout.record_id]).value_counts()
    assert dict(written_counts) == dict(zip(result.record_id, result.copies))
