"""Logistic regression with a one-hot encoded category whose cardinality grows with the data.

The optimizer only sees the weights of the other features; the per-level weights (offsets) are
profiled out. Each pass solves for the optimal offset of every level given the current weights.
A small level is solved in the task that holds all its rows. A large level is split across batches
and solved from its binned margins, aggregated by level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.frames import cached, group_without_coalescing
from oddsmith.functions.literals import column
from oddsmith.functions.text import to_category_level
from oddsmith.kernels.expansion import LayoutArrays, batch_to_arrays
from oddsmith.kernels.loss import EvaluationPoint
from oddsmith.kernels.offsets import (
    batch_margins,
    batch_offsets,
    aggregate_margin_bins,
    compute_offset_penalties,
    compute_profiled_loss_terms,
    solve_offsets,
)
from oddsmith.kernels.packing import packed, deserialize
from oddsmith.kernels.search import MAX_ITERATIONS, StoppingCriteria
from oddsmith.model import Model
from oddsmith.operators.encoding import encode
from oddsmith.operators.joins import lookup
from oddsmith.operators.layout import Layout
from oddsmith.operators.scoring import add_predictions, compute_margin
from oddsmith.session import run_concurrently, get_shuffle_partitions
from oddsmith.sources.folders import materialize_summary, stage
from oddsmith.training.trainer import TrainingTask, Trainer

BATCH_ROWS = 100_000
_BIN_SUMS = ("rows", "labels", "margins")


@dataclass(frozen=True)
class WideModel:
    """A shared model plus per-level offsets for the high-cardinality column ``wide``.

    ``offsets`` holds the ``level`` and ``offset`` of each level with a non-zero weight.
    """

    shared: Model
    wide: str
    offsets: DataFrame
    width: int

    def score(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Score the rows that the shared layout can encode.

        Returns ``keep_cols``, ``probability`` and ``prediction``.
        """
        level_col = to_category_level(column(self.wide)).alias("level")
        encoded_df = encode(df, self.shared.layout, *keep_cols, level_col)
        shared_margin_df = encoded_df.withColumn(
            "margin", compute_margin(self.shared)
        ).drop("codes")
        joined_df = lookup(shared_margin_df, self.offsets, ["level"])
        total_margin_df = joined_df.withColumn(
            "margin", F.col("margin") + F.zeroifnull("offset")
        )
        return add_predictions(total_margin_df, self.shared.threshold).drop(
            "level", "offset", "margin"
        )


def _map_batches(batches_df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's deserialized batches, merged with their rows' columns."""

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for record_batch in record_batches for row in record_batch.to_pylist()
        )
        return map(
            pa.record_batch, func(row | deserialize(row["packed"]) for row in rows)
        )

    return batches_df.mapInArrow(map_partition, schema)


class _LevelBatches:
    """Serialized batches of examples, holding complete small levels or one split of a large one."""

    def __init__(
        self,
        examples: DataFrame,
        geometry: LayoutArrays,
        penalty_fn: Callable[[pa.Array, np.ndarray], np.ndarray],
        num_partitions: int,
        has_large_levels: bool,
    ):
        def serialize_batch(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("level").combine_chunks().to_batches()[0]
            levels = rows["level"].dictionary_encode()
            level_indices = np.asarray(levels.indices)
            batch = batch_to_arrays(rows.select(["codes", "label"]), geometry)
            batch |= {
                "copies": np.ones(len(level_indices)),
                "member": level_indices,
                "levels": levels.dictionary,
            }
            # Prorate a large level's penalty across its splits by row count.
            batch_counts = np.bincount(level_indices)
            total_counts = np.maximum(batch_counts, rows["level_rows"][0].as_py() or 0)
            batch["cost"] = (
                penalty_fn(levels.dictionary, total_counts)
                * batch_counts
                / total_counts
            )
            batch_keys = rows.select(["large", "batch", "pieces"])[:1]
            return pa.table(batch_keys.append_column("packed", [packed(batch)]))

        schema = "large string, batch bigint, pieces bigint, packed binary"
        batches_df = group_without_coalescing(examples, "large", "batch").applyInArrow(
            serialize_batch, schema
        )
        # Partition by the join keys so that joining the offsets does not shuffle the cached batches.
        self.rows = batches_df.repartition(num_partitions, "large", "batch")
        self._geometry = geometry
        self._costs = penalty_fn
        self._any_large = has_large_levels

    def _with_large_offsets(self, point: EvaluationPoint) -> DataFrame:
        """Return the batches, with each large level's optimal ``offset`` joined to its splits."""
        geometry, penalty_fn = self._geometry, self._costs

        def bin_margins(batches: Iterable[dict]) -> Iterator[dict]:
            for batch in batches:
                bins = aggregate_margin_bins(
                    batch, batch_margins(batch, point, geometry)
                )
                level_keys = {
                    name: [batch[name]] * len(bins["bin"])
                    for name in ("large", "pieces")
                }
                yield level_keys | bins

        def solve_level_offset(bins: pa.Table) -> pa.Table:
            counts, label_sums, margin_sums = (
                bins[name].to_numpy() for name in _BIN_SUMS
            )
            level_batch = {
                "member": np.zeros(len(counts), int),
                "copies": counts,
                "label": label_sums / counts,
            }
            level_batch["cost"] = penalty_fn(
                bins["large"][:1], counts.sum(keepdims=True)
            )
            offsets = solve_offsets(level_batch, margin_sums / counts)
            return bins.select(["large", "pieces"])[:1].append_column(
                "offset", [offsets]
            )

        if not self._any_large:
            return self.rows
        schema = "large string, pieces long, bin long, rows long, labels double, margins double"
        offsets_df = (
            _map_batches(self.rows.filter("large IS NOT NULL"), bin_margins, schema)
            .groupBy("large", "pieces", "bin")
            .agg(*(F.sum(name).alias(name) for name in _BIN_SUMS))
            .groupBy("large")
            .applyInArrow(
                solve_level_offset, "large string, pieces bigint, offset double"
            )
            .selectExpr("large", "explode(sequence(0, pieces - 1)) AS batch", "offset")
        )
        return self.rows.join(
            offsets_df.hint("shuffle_hash"), ["large", "batch"], "left"
        )

    def terms(self, point: EvaluationPoint) -> np.ndarray:
        """Sum the loss terms over all examples, with every level at its optimal offset."""
        geometry = self._geometry

        def sum_loss_terms(batches: Iterable[dict]) -> Iterator[dict]:
            terms = np.atleast_1d(
                sum(
                    compute_profiled_loss_terms(batch, point, geometry)
                    for batch in batches
                )
            )
            yield {"term": np.arange(len(terms)), "amount": terms.astype(float)}

        partial_sums_df = _map_batches(
            self._with_large_offsets(point), sum_loss_terms, "term long, amount double"
        )
        return (
            partial_sums_df.groupBy("term")
            .sum("amount")
            .toArrow()
            .sort_by("term")[1]
            .to_numpy()
        )

    def offsets(self, point: EvaluationPoint) -> DataFrame:
        geometry = self._geometry

        def compute_offsets(batches: Iterable[dict]) -> Iterator[dict]:
            for batch in batches:
                yield {
                    "level": batch["levels"],
                    "offset": batch_offsets(batch, point, geometry),
                }

        offsets_df = _map_batches(
            self._with_large_offsets(point),
            compute_offsets,
            "level string, offset double",
        )
        return offsets_df.filter("offset != 0").dropDuplicates(["level"])


def fit_wide(
    train_df: DataFrame,
    full_df: DataFrame,
    layout: Layout,
    wide_col: str,
    key_col: str,
    penalty: float,
    batch_rows: int = BATCH_ROWS,
    max_passes: int = MAX_ITERATIONS,
) -> WideModel:
    """Fit a model on the features in ``layout`` and the high-cardinality column ``wide_col``.

    The levels of ``wide_col`` are taken from ``full_df``. ``train_df`` holds the raw attributes,
    ``label`` and a unique ``key_col``. Raises if the fit has not converged after ``max_passes``.
    """
    spark = train_df.sparkSession
    level_col = to_category_level(column(wide_col)).alias("level")
    level_stats_df = (
        full_df.select(level_col).distinct().agg(F.count("*"), F.min("level"))
    )
    row_count, (level_count, reference_level) = run_concurrently(
        spark, [train_df.count, level_stats_df.first]
    )
    level_sizes_df = train_df.groupBy(level_col).agg(F.count("*").alias("level_rows"))
    level_sizes_df = level_sizes_df.withColumn(
        "pieces", F.ceil(F.col("level_rows") / batch_rows)
    )
    large_levels_df, large_count = materialize_summary(
        level_sizes_df.filter("pieces > 1"), "large-levels"
    )

    num_buckets = max(
        math.ceil(row_count / batch_rows), spark.sparkContext.defaultParallelism
    )
    salt = F.pmod(F.xxhash64(key_col), "pieces")
    bucket = F.pmod(F.hash("level"), num_buckets)
    batch_keys = {
        "batch": F.coalesce(salt, bucket),
        "large": F.expr("nvl2(pieces, level, NULL)"),
    }
    examples = lookup(
        encode(train_df, layout, key_col, "label", level_col),
        large_levels_df,
        ["level"],
        large_count,
    )
    examples = examples.withColumns(batch_keys).drop(key_col)

    def compute_penalties(levels: pa.Array, counts: np.ndarray) -> np.ndarray:
        return compute_offset_penalties(
            counts, row_count, penalty, np.asarray(levels) == reference_level
        )

    num_partitions = min(num_buckets, get_shuffle_partitions(spark))
    batches = _LevelBatches(
        examples, layout.geometry, compute_penalties, num_partitions, large_count > 0
    )
    with cached(batches.rows):
        optimizer = Trainer(batches.rows, layout).begin(
            {0: TrainingTask(penalty, stop=StoppingCriteria(max_passes))}
        )[0]
        while not optimizer.finished():
            optimizer.advance(batches.terms(optimizer.probe()))
        shared_model = Model(
            layout, *optimizer.best(), penalty, losses=optimizer.losses
        )
        best_point = optimizer.probe()._replace(
            weights=shared_model.weights, intercept=shared_model.intercept
        )
        offsets_df = stage(batches.offsets(best_point), "level-weights")
    return WideModel(shared_model, wide_col, offsets_df, layout.width + level_count - 1)
