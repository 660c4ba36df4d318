"""Fit models with Spark ML's ``LogisticRegression``, or just its optimiser for crossed layouts."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row

from oddsmith.frames import cached
from oddsmith.kernels.search import MAX_ITERATIONS
from oddsmith.model import Model, validate_model_width
from oddsmith.operators.encoding import feature_vector
from oddsmith.operators.layout import Layout
from oddsmith.operators.sampling import require_both_classes
from oddsmith.session import run_concurrently
from oddsmith.training.crossed import fit_from_codes

MAX_CONCURRENT_FITS = 6
# About 40 MB of vectors. With much smaller partitions, scheduling overhead dominates an iteration.
PARTITION_ENTRIES = 3_500_000
# Caps a partition at about 380 MB of vectors, since it is cached or spilled as a unit.
MAX_PARTITION_ENTRIES = 32_000_000
# Each cached code takes one to eight bytes, usually one.
MAX_PARTITION_CODES = 96_000_000
# Prevents overflow: the variance of a feature cross sums fourth powers of the input values.
MAX_ABS_VALUE = 1e70
MAX_ABS_CODE_EXPR = "greatest(array_max(codes), -array_min(codes), 0D)"


def _totals_sql(flag: str) -> str:
    exprs = {
        "count": "copies",
        "positives": "copies * label",
        "squares": "copies * copies",
    }
    sums = [
        f"zeroifnull(sum(IF({flag}, {expr}, 0))) AS {name}"
        for name, expr in exprs.items()
    ]
    return f"struct({', '.join(sums)}) AS {flag}"


def partition_count(num_entries: int, num_cores: int) -> int:
    """Choose a partition count for feature vectors with ``num_entries`` entries in total.

    Each partition costs a task and a result sent to the driver in every iteration. Once every core
    has a partition, partitions therefore grow to their size limit before more are added, in
    multiples of the core count.
    """
    task_waves = num_entries // (num_cores * MAX_PARTITION_ENTRIES) + 1
    return min(num_entries // PARTITION_ENTRIES + 1, task_waves * num_cores)


def code_partition_count(rows: int, layout: Layout, num_cores: int) -> int:
    """Like ``partition_count``, but compute scales with blocks and memory only with attributes."""
    task_waves = rows * len(layout.attributes) // (num_cores * MAX_PARTITION_CODES) + 1
    return min(
        rows * len(layout.blocks) // PARTITION_ENTRIES + 1, task_waves * num_cores
    )


def _stddev_correction(totals: Row) -> float:
    """Return the ratio of the frequency-weighted standard deviation to Spark's weighted one.

    Spark's variance divides by count - sum_squares / count; frequency weights use count - 1.
    """
    count, _, sum_squares = totals
    return math.sqrt((count - sum_squares / count) / (count - 1))


def _fit(vectors: DataFrame, layout: Layout, penalty: float, totals: Row) -> Model:
    count, positives, _ = totals
    if not layout.width:
        intercept = math.log(positives / (count - positives))
        loss = math.log1p(math.exp(intercept)) - intercept * positives / count
        return Model(layout, np.zeros(0), intercept, penalty, losses=[loss])
    lr_model = LogisticRegression(
        family="binomial",
        regParam=penalty * _stddev_correction(totals),
        elasticNetParam=1.0,
        maxIter=MAX_ITERATIONS,
        weightCol="copies",
    ).fit(vectors)
    weights = np.array(lr_model.coefficients.toArray())
    losses = lr_model.summary.objectiveHistory
    return Model(layout, weights, lr_model.intercept, penalty, losses=losses)


def spark_estimator(
    examples: DataFrame,
    layout: Layout,
    penalties: Mapping[str, float],
    on_fitted: Callable[[str, Model], None],
) -> None:
    """Fit one model per boolean column in ``penalties``, on the examples where it is true.

    Feature crosses are never materialised, and their fits share each pass over the data. Fits on
    uncrossed layouts run concurrently only if a single fit would leave cores idle, so large fits
    never compete for memory.
    """
    validate_model_width(layout)
    spark = examples.sparkSession
    global_aggs = ["count(*) AS rows", f"max({MAX_ABS_CODE_EXPR}) AS largest"]
    totals = examples.selectExpr(*global_aggs, *map(_totals_sql, penalties)).first()
    for count, positives, _ in totals[len(global_aggs) :]:
        require_both_classes(positives, count - positives, "The training set")
    if totals.largest > MAX_ABS_VALUE:
        raise OverflowError(f"Numbers must not exceed {MAX_ABS_VALUE}")

    num_cores = spark.sparkContext.defaultParallelism
    if layout.pairs and layout.width:
        repartitioned = examples.repartition(
            code_partition_count(totals.rows, layout, num_cores)
        )
        corrections = {flag: _stddev_correction(totals[flag]) for flag in penalties}
        fit_from_codes(repartitioned, layout, penalties, corrections, on_fitted)
        return

    # Vectors are larger than their codes, so shuffle the codes into partitions sized for vectors.
    num_entries = totals.rows * len(layout.blocks)
    repartitioned = examples.repartition(partition_count(num_entries, num_cores))
    vectors = repartitioned.withColumn("features", feature_vector(layout)).drop("codes")
    fit_capacity = math.ceil(2 * num_cores / (num_entries // PARTITION_ENTRIES + 1))
    concurrency = min(len(penalties), MAX_CONCURRENT_FITS, fit_capacity)

    def fit(flag: str) -> None:
        on_fitted(
            flag, _fit(vectors.filter(flag), layout, penalties[flag], totals[flag])
        )

    # Each fit evaluates its input twice. Large fits share codes cached on disk, because the
    # estimator needs all available memory for its own copy of the vectors.
    with (
        cached(vectors)
        if concurrency > 1
        else cached(repartitioned, StorageLevel.DISK_ONLY)
    ):
        run_concurrently(spark, [partial(fit, flag) for flag in penalties], concurrency)
