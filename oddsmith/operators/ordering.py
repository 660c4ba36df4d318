"""Running totals, row numbers and ranks over groups too large to sort in one task.

Rows are range-partitioned using boundaries from a bounded sample of the sort key. Each range is
summed independently and then offset by the totals of the preceding ranges. The boundaries are
literals in the query plan, so a retried task sees the same ranges, and the result does not depend
on the sample. A sort key that ends in a row counter is split at fixed intervals of that counter,
which avoids the sampling scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddsmith.functions.literals import count_at_most
from oddsmith.session import get_shuffle_partitions

# Inputs up to this many rows use a single range. Larger ones use several per task to balance load.
MIN_TASK_ROWS = 10_000
RANGES_PER_TASK = 4
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 8
COUNTER_STEP = MIN_TASK_ROWS // RANGES_PER_TASK


def range_bucket_id(
    rows: DataFrame, order: Column, size: int, counter: str | None = None
) -> Column:
    """Return the range bucket ID for each row's sort key. Bucket IDs preserve the key order."""
    if counter:
        return order.withField(counter, F.floor(order[counter] / COUNTER_STEP))
    keys_df = rows.select(order.alias("key"))
    boundaries_json, num_boundaries = "[]", 0
    if size > MIN_TASK_ROWS:
        num_tasks = min(size / MIN_TASK_ROWS, get_shuffle_partitions(rows.sparkSession))
        num_ranges = min(RANGES_PER_TASK * num_tasks, MAX_RANGES)
        sample_df = keys_df.sample(
            min(1.0, SAMPLES_PER_RANGE * num_ranges / size), seed=0
        )
        boundaries = F.filter(
            F.sort_array(F.collect_list("key")),
            lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0,
        )
        boundaries_json, num_boundaries = sample_df.agg(
            F.to_json(boundaries), F.size(boundaries)
        ).first()
    return count_at_most(
        F.from_json(F.lit(boundaries_json), ArrayType(keys_df.schema[0].dataType)),
        num_boundaries,
        order,
    )


def running_totals(
    rows: DataFrame,
    order: Column,
    sum_cols: Mapping[str, Column],
    by: Sequence[str] = (),
    size: int | None = None,
    like: DataFrame | None = None,
    counter: str | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum within each ``by`` group for every entry in ``sum_cols``.

    The group total is added as ``<name>_total``. ``order`` must be unique within a group. Pass an
    approximate row count as ``size`` to skip the count. ``rows`` is scanned several times, so stage
    it if it is expensive to compute, or pass a similar, cheaper DataFrame as ``like`` to count and
    sample instead. If ``order`` is a struct whose last field is a row counter, pass that field's
    name as ``counter`` to skip sampling.
    """
    like = rows if like is None else like
    size = like.count() if size is None else size
    # A struct is never null, so groups with a null key still match in the join below.
    partition_key = F.struct(
        *by, range_bucket_id(like, order, size, counter).alias("_range")
    )
    bucketed_df = rows.withColumn("_part", partition_key)

    range_window = Window.partitionBy("_part")
    # With a counter, the range ID already holds the other sort key fields, so don't shuffle them twice.
    local_order = order[counter] if counter else order
    cumulative_window = range_window.orderBy(local_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # An explicit partition count stops AQE from coalescing ranges ahead of heavier downstream work.
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession), size // MIN_TASK_ROWS + 2
    )
    partitioned_df = bucketed_df.repartition(num_partitions, "_part")
    local_sums_df = partitioned_df.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in sum_cols.items()}
    )
    if size <= MIN_TASK_ROWS and not counter:
        totals = {
            f"{name}_total": F.sum(value).over(range_window)
            for name, value in sum_cols.items()
        }
        return local_sums_df.withColumns(totals).drop("_part")

    group_window = Window.partitionBy(*(f"_part.{name}" for name in by))
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy("_part")
        .agg(*(F.sum(value).alias(name) for name, value in sum_cols.items()))
        .select(
            "_part",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    return (
        local_sums_df.join(offsets_df, "_part")
        .withColumns(
            {name: F.col(name) + F.col(f"_before_{name}") for name in sum_cols}
        )
        .drop("_part", *(f"_before_{name}" for name in sum_cols))
    )


def add_row_numbers(
    rows: DataFrame,
    order: Column,
    name: str,
    by: Sequence[str] = (),
    size: int | None = None,
    like: DataFrame | None = None,
    start: int = 0,
    counter: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` within each ``by`` group, sorted by ``order``."""
    numbered_df = running_totals(rows, order, {name: F.lit(1)}, by, size, like, counter)
    return numbered_df.withColumn(name, F.col(name) + (start - 1)).drop(f"{name}_total")
