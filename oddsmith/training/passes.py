"""Repeated aggregation passes over cached examples, each summing a few small arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from oddsmith.kernels.expansion import LayoutArrays, valid_row_mask, batch_to_arrays
from oddsmith.kernels.loss import Batch
from oddsmith.kernels.packing import packed, deserialize

# Approximate maximum number of partitions merged by one node of the tree aggregation.
FAN_IN = 16
# Above either limit, partial sums are reduced and finalised by key on executors, not the driver.
MAX_COLLECTED_KEYS = 4
MAX_COLLECTED_BYTES = 32 << 20
# Task overhead recurs on every pass, so coalesce smaller partitions, keeping at least one per core.
MIN_TASK_BYTES = 4 << 20

PartialSums = Iterable[tuple[int, np.ndarray]]
BatchMapper = Callable[[Batch], PartialSums]
Finalizer = Callable[[int, np.ndarray], Any]


def pack(examples: DataFrame, geometry: LayoutArrays) -> DataFrame:
    """Serialise each Arrow batch of numeric columns into a single row, so that passes avoid
    per-row overhead when converting their input to NumPy."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch_to_arrays(batch, geometry)
            has_null = any(column.null_count for column in batch.columns)
            if has_null or not valid_row_mask(arrays["codes"], geometry).all():
                raise ValueError(
                    "An example has a null label, a null number or an unknown level"
                )
            yield pa.record_batch({"packed": [packed(arrays)]})

    return examples.mapInArrow(pack_batches, "packed binary")


class BatchAggregator:
    """Tree aggregation over ``packed`` batches. The caller is responsible for caching them."""

    def __init__(self, batches_df: DataFrame):
        self.batches = batches_df.selectExpr("0L AS key", "packed", "0L AS sender")
        self.partitions = self.batches.rdd.getNumPartitions()
        self.cores = batches_df.sparkSession.sparkContext.defaultParallelism
        if self.partitions > self.cores:
            total_bytes = batches_df.selectExpr(
                "zeroifnull(sum(length(packed)))"
            ).first()[0]
            self.partitions = min(
                max(total_bytes // MIN_TASK_BYTES, self.cores), self.partitions
            )
            self.batches = self.batches.coalesce(self.partitions)

    def total(
        self,
        map_batch: BatchMapper,
        num_keys: int,
        array_length: int,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
        finish: Finalizer | None = None,
    ) -> dict[int, Any]:
        """Apply ``map_batch`` to every batch, reduce by key, and apply ``finish`` to each sum.

        Expects at most ``num_keys`` sums, each with roughly ``array_length`` elements.
        """

        def reduce_by_key(
            partial_sums: PartialSums, finalizer: Finalizer | None
        ) -> dict[int, Any]:
            sums = {}
            for key, value in partial_sums:
                sums[key] = combine(sums[key], value) if key in sums else value
            return (
                {key: finalizer(key, sums[key]) for key in sums} if finalizer else sums
            )

        def aggregate_partitions(
            df: DataFrame,
            mapper: BatchMapper | None = None,
            finalizer: Finalizer | None = None,
        ):
            def iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> PartialSums:
                for row in (row for batch in batches for row in batch.to_pylist()):
                    payload = deserialize(row["packed"])
                    yield from mapper(payload) if mapper else [(row["key"], payload)]

            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for key, total in reduce_by_key(
                    iter_partial_sums(batches), finalizer
                ).items():
                    row = [[key], [packed(total)], [TaskContext.get().partitionId()]]
                    yield pa.record_batch(row, names=["key", "packed", "sender"])

            return df.mapInArrow(sum_partition, self.batches.schema)

        sums_df, num_partitions = (
            aggregate_partitions(self.batches, mapper=map_batch),
            self.partitions,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            # Partition by source partition ID, not by value: a sum's low bits can change on retry.
            sums_df = aggregate_partitions(
                sums_df.repartition(num_partitions, "sender")
            )
        if (
            num_keys <= MAX_COLLECTED_KEYS
            and 8 * array_length * num_keys * num_partitions <= MAX_COLLECTED_BYTES
        ):
            return reduce_by_key(
                ((key, deserialize(value)) for key, value, _ in sums_df.collect()),
                finish,
            )
        results_df = aggregate_partitions(
            sums_df.repartition(min(num_keys, self.cores), "key"), finalizer=finish
        )
        return {key: deserialize(result) for key, result, _ in results_df.collect()}
