"""Find highly correlated feature pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import array_literal
from oddsmith.kernels.expansion import codes_to_matrix
from oddsmith.kernels.products import compute_pair_sums, rebatch_matrices
from oddsmith.operators.catalog import with_feature_names
from oddsmith.operators.joins import lookup
from oddsmith.operators.layout import Layout
from oddsmith.training.statistics import slot_statistics

# Each task aggregates about this many codes (64 MB) before emitting one row per feature pair.
CODES_PER_CHUNK = 8_000_000


def _pairwise_product_sums(examples: DataFrame, layout: Layout) -> DataFrame:
    """Compute partial sums of products for features ``a`` < ``b`` that co-occur in an example."""
    geometry = layout.geometry
    chunk_rows = CODES_PER_CHUNK // max(len(layout.attributes), 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in rebatch_matrices(
            (codes_to_matrix(batch["codes"], geometry) for batch in batches), chunk_rows
        ):
            yield from compute_pair_sums(codes, geometry)

    schema = "a long, b long, x_count long, x_sum double"
    return examples.select("codes").mapInArrow(sum_products, schema)


def find_correlated_slots(
    examples: DataFrame, layout: Layout, threshold: float
) -> DataFrame:
    """Return named pairs of non-constant features with absolute Pearson correlation >= threshold.

    Features that never co-occur can reach the threshold, with a negative correlation, only if one
    is nonzero in at least threshold / (1 + threshold) of the examples. Each block has few such
    frequent features, so only those are paired with every other feature.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The limit must be above 0 and at most 1")
    stats = slot_statistics(examples, layout)
    non_constant = stats.table(examples.sparkSession).filter("deviation > 0")
    features = non_constant.selectExpr("feature_idx AS slot", "mean", "deviation")
    frequent = np.flatnonzero(
        stats.nonzero_rows >= max(stats.rows * threshold / (1 + threshold), 1)
    )
    candidates = features.withColumn(
        "other", F.explode(array_literal(frequent.tolist(), "array<bigint>"))
    )
    zero_sums = candidates.selectExpr(
        "least(slot, other)", "greatest(slot, other)", "0", "0D"
    )
    pairs = (
        _pairwise_product_sums(examples, layout)
        .union(zero_sums)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("x_count").alias("shared_rows"), F.sum("x_sum").alias("products"))
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            features.toDF(side, f"mean_{side}", f"sd_{side}"),
            [side],
            layout.width,
        )
    covariance = (
        f"(products - {stats.rows} * mean_a * mean_b) / {max(stats.rows - 1, 1)}"
    )
    correlated = pairs.withColumn("r", F.expr(f"{covariance} / sd_a / sd_b")).filter(
        F.abs("r") >= threshold
    )
    for side in "ab":
        named = with_feature_names(
            correlated.withColumn("feature_idx", F.col(side)), layout
        )
        correlated = named.withColumnRenamed("feature", f"feature_{side}")
    return correlated.selectExpr(
        *(
            "a AS feature_idx_a",
            "b AS feature_idx_b",
            "feature_a",
            "feature_b",
            "shared_rows",
        ),
        "least(greatest(r, -1D), 1D) AS correlation",
    )
