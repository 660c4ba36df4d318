"""Check the training methods against each other and against a dense reference implementation."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from oddsmith import census
from oddsmith.kernels import search
from oddsmith.kernels.groups import fit_group
from oddsmith.model import Model
from oddsmith.operators.encoding import encode
from oddsmith.operators.layout import Layout
from oddsmith.operators.levels import LevelDictionary
from oddsmith.operators.sampling import explode_copies
from oddsmith.operators.scoring import score
from oddsmith.sources.descriptor import Field
from oddsmith.training import fits, passes
from oddsmith.training import trainer as training
from oddsmith.training.estimator import spark_estimator
from oddsmith.training.grouped import fit_per_group
from oddsmith.training.multiclass import fit_one_vs_rest
from oddsmith.training.online import Posterior, update_posterior
from oddsmith.training.trainer import TrainingTask, trainer_for
from oddsmith.training.wide import fit_wide
from tests import dense

FIELDS = (Field("size", True), Field("colour", False), Field("shape", False))
LAYOUT = Layout(FIELDS, LevelDictionary.of({"colour": "abcd", "shape": "xyz"}))


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic labelled rows with known effects.

    The log-odds increase with size, for some shops, and for the interaction of colour b with
    shape z. Colour d never occurs.
    """
    features_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id",
        "1e6 + randn(1) AS size",
        "elt(int(rand(2) * 3) + 1, 'a', 'b', 'c') AS colour",
        "elt(int(rand(30) * 3) + 1, 'x', 'y', 'z') AS shape",
        "string(IF(id % 3 = 0, 7, id % 151)) AS shop",
    )
    margin = "size - 1e6 - 1 + IF(colour = 'b' AND shape = 'z', 3, 0) + hash(shop) % 2"
    return features_df.selectExpr(
        "*", f"int(rand(400) < 1 / (1 + exp(-({margin})))) AS label"
    ).cache()


def test_both_solvers_recover_known_interaction(rows):
    layout = LAYOUT.crossed([("colour", "shape")])
    examples = encode(
        rows, layout, "label", F.expr("1 + 3 * label * (id % 2) AS copies")
    )
    newton_model = fits.fit_model(explode_copies(examples), layout, 0.02)
    spark_model = fits.fit_model(examples, layout, 0.02, spark_estimator)
    assert newton_model.weights.argmax() == layout.cross_blocks[0].first_slot + 1
    assert newton_model.weights == pytest.approx(spark_model.weights, abs=5e-3)
    assert newton_model.losses[-1] == pytest.approx(spark_model.losses[-1], abs=3e-7)


def test_default_fit_with_many_features_reaches_minimum_loss(rows):
    shops_df = rows.withColumn("shop", F.expr("string(id % 331)"))
    layout = Layout.discover(shops_df, (*FIELDS, Field("shop", False)))
    model = fits.fit_model(encode(shops_df, layout, "label"), layout)
    pdf = shops_df.toPandas()
    x = np.c_[pdf["size"], dense.design(pdf, pdf, columns=["colour", "shape", "shop"])]
    assert layout.width > 330
    objective = dense.objective(
        x, pdf.label, model.weights, model.intercept, model.penalty
    )
    assert objective == pytest.approx(dense.min_log_loss(x, pdf.label), abs=1e-4)


@pytest.mark.parametrize("solver", [fits.newton, spark_estimator])
@pytest.mark.parametrize("kept", ["label = 1", "FALSE"])
def test_missing_class_raises_error(rows, solver, kept):
    with pytest.raises(ValueError, match="lacks a class"):
        fits.fit_model(encode(rows.where(kept), LAYOUT, "label"), LAYOUT, solver=solver)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("solver", [fits.newton, spark_estimator])
def test_overflow_error_identifies_offending_row(rows, solver):
    invalid_df = rows.withColumn("size", F.expr("IF(id = 17, -1e200, size)"))
    with pytest.raises(ValueError, match="too large.*'id': 17"):
        fits.fit_model(encode(invalid_df, LAYOUT, "id", "label"), LAYOUT, solver=solver)


@pytest.mark.parametrize("name", ["label", "size", "colour"])
def test_null_label_or_feature_raises_error(rows, name):
    invalid_df = rows.withColumn(name, F.when(F.col("id") != 5, F.col(name)))
    with pytest.raises(
        PythonException, match="null label, a null number or an unknown level"
    ):
        fits.fit_model(encode(invalid_df, LAYOUT, "label"), LAYOUT)


def test_rejects_layout_exceeding_max_model_width(rows):
    oversized_layout = Layout(
        FIELDS, LevelDictionary({"colour": 10**5, "shape": 10**5}, {})
    ).crossed()
    with pytest.raises(ValueError, match="a model holds at most"):
        fits.fit_model(encode(rows, LAYOUT, "label"), oversized_layout)


@pytest.mark.parametrize(
    ("weights", "probability"),
    [
        ([1, 0, 0, 0, 0, 0], 0),
        ([0, 0, 0, 1, 1, 0], 0.5),
        ([0, 0, 0, 2, 1, 0], 1),
        ([0] * 6, 0.5),
    ],
)
def test_scoring_respects_relative_weights_when_crosses_overflow(
    spark, weights, probability
):
    layout = Layout(
        [Field(name, True) for name in "abc"], LevelDictionary.of({})
    ).crossed()
    extreme_df = spark.sql("SELECT -1e200 AS a, -1e200 AS b, 1e200 AS c")
    model = Model(layout, np.array(weights, float), 0.0)
    assert score(extreme_df, model).first() == (
        "scored",
        probability,
        probability > 0.5,
    )


def test_large_partial_sums_are_reduced_on_executors(rows):
    aggregator = passes.BatchAggregator(
        passes.pack(encode(rows, LAYOUT, "id"), LAYOUT.geometry)
    )
    for length, on_executor in {10: False, 1025**2: True}.items():
        result = aggregator.total(
            lambda _: [(0, 1)],
            1,
            length,
            finish=lambda *_: TaskContext.get() is not None,
        )
        assert result == {0: on_executor}


def test_tree_aggregation_sums_across_many_partitions(rows, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    batches = passes.pack(encode(rows, LAYOUT, "id").repartition(20), LAYOUT.geometry)
    for num_keys in (2, 9):
        totals = passes.BatchAggregator(batches).total(
            lambda batch: [(key, key * batch["id"].sum()) for key in range(num_keys)],
            num_keys,
            1,
        )
        assert totals == {key: key * sum(range(4000)) for key in range(num_keys)}


def test_fit_recovers_from_cache_eviction(spark, rows):
    def unpersist_all_rdds(_) -> None:
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    with trainer_for(encode(rows, LAYOUT, "label"), LAYOUT) as trainer:
        expected = trainer.fit(TrainingTask(0.01))
        actual = trainer.fit(TrainingTask(0.01), on_pass=unpersist_all_rdds)
    assert actual.weights == pytest.approx(expected.weights)


def test_distributed_group_fits_match_single_task_fits(rows, monkeypatch):
    group = F.expr(
        "CASE WHEN label = 1 AND id < 20 THEN 'pure' ELSE string(least(id % 9, 3)) END"
    )
    examples = encode(rows, LAYOUT, "label", group.alias("part"))
    single_task_fits = sorted(fit_per_group(examples, LAYOUT, "part", 0.01).collect())
    monkeypatch.setattr(training, "MODELS_PER_PASS", 3)
    distributed_fits = sorted(
        fit_per_group(examples, LAYOUT, "part", 0.01, task_rows=5).collect()
    )
    assert [row.part for row in single_task_fits] == ["0", "1", "2", "3", "pure"]
    assert (
        single_task_fits[-1].objective is None
        and distributed_fits[-1] == single_task_fits[-1]
    )
    for expected, actual in zip(single_task_fits[:-1], distributed_fits):
        assert actual.objective == pytest.approx(expected.objective)
        assert actual.feature_idxs == expected.feature_idxs
        assert actual.weights == pytest.approx(expected.weights)


@pytest.mark.parametrize(
    "batch_rows", [8, 500], ids=["all levels large", "one level large"]
)
def test_wide_fit_with_distributed_level_weights_matches_standard_fit(
    rows, monkeypatch, batch_rows
):
    train = rows.where("id < 3000 AND shop != '99'")
    layout = Layout.discover(rows, (*FIELDS, Field("shop", False)))
    baseline = fits.fit_model(encode(train, layout, "label"), layout, 0.005)
    monkeypatch.setattr(search, "MAX_WORKING", 5)
    wide = fit_wide(
        train, rows, Layout.discover(rows, FIELDS), "shop", "id", 0.005, batch_rows
    )
    assert wide.width == layout.width
    assert wide.shared.losses[-1] == pytest.approx(baseline.losses[-1], abs=1e-6)
    actual, expected = (
        scored.orderBy("id").toPandas().probability
        for scored in (wide.score(rows, "id"), score(rows, baseline, "id"))
    )
    assert np.allclose(actual, expected, atol=5e-3)


def test_wide_fit_with_rare_levels_converges_quickly_and_reports_non_convergence(rows):
    df = rows.withColumn("shop", F.expr("id DIV 2"))
    assert (
        fit_wide(df, df, LAYOUT, "shop", "id", 1e-3, max_passes=15).offsets.count()
        > 1500
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_wide(df, df, LAYOUT, "shop", "id", 1e-3, max_passes=1)


def test_one_vs_rest_predicts_highest_probability_class(rows):
    layout = Layout((Field("label", True), FIELDS[2]), LAYOUT.dictionary)
    predictions = fit_one_vs_rest(rows, layout, "colour", 1e-7).predict(rows, "id")
    b_model = fits.fit_model(
        encode(rows, layout, F.expr("int(colour = 'b') AS label")), layout
    )
    joined = predictions.toPandas().merge(
        score(rows, b_model, "id").toPandas(), on="id"
    )
    is_b = joined.predicted == "b"
    assert (
        np.allclose(joined.probability_x[is_b], joined.probability_y[is_b])
        and is_b.any()
    )
    assert (joined.probability_x > joined.probability_y)[~is_b].all()


def test_online_updates_approximate_full_batch_fit(rows):
    examples = encode(rows, LAYOUT, "id", "label")
    posterior = Posterior.blank(LAYOUT)
    for batch_filter in [
        "id < 20 AND label = 0",
        "id < 0",
        "id BETWEEN 20 AND 1999",
        "id >= 2000",
    ]:
        posterior = update_posterior(posterior, examples.where(batch_filter), LAYOUT)
    seen_df = examples.where("id >= 20 OR label = 0")
    assert posterior.examples_seen == seen_df.count()
    expected = fits.fit_model(seen_df, LAYOUT).weights
    assert posterior.model(LAYOUT).weights == pytest.approx(expected, abs=0.02)


def test_fit_converges_when_nonzero_weights_exceed_working_set_size(
    small_dir, monkeypatch
):
    people = dense.read_people(small_dir)
    train = dense.complete_rows(people, "train")
    x = dense.design(train, people, columns=census.ATTRIBUTE_NAMES[:7])
    y = train.label.to_numpy()
    layout = Layout(
        [Field(str(i), True) for i in range(x.shape[1])], LevelDictionary.of({})
    )
    batch = {"codes": x, "label": y, "copies": np.ones(len(y))}
    expected = fit_group(batch, layout.geometry, 0.002)
    monkeypatch.setattr(search, "MIN_WORKING", 16)
    monkeypatch.setattr(search, "MAX_WORKING", 16)
    assert len(expected[2]) > 30
    assert fit_group(batch, layout.geometry, 0.002)[0] == pytest.approx(
        expected[0], abs=1e-6
    )
