"""A lookup join that handles data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from oddsmith.functions.literals import column
from oddsmith.operators.sketches import estimate_frequent_items
from oddsmith.session import get_shuffle_partitions

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20
# A key is hot if it has at least HOT_PARTITION_SHARE of an average partition's rows and at least
# MIN_HOT_ROWS. The sketch cannot detect shares below MIN_HOT_KEY_SHARE, reached at 16,000 partitions.
HOT_PARTITION_SHARE = 0.25
MIN_HOT_ROWS = 10_000
MIN_HOT_KEY_SHARE = 1.5e-5
# A stream's hot keys are not known in advance, so every key is salted into up to this many buckets.
STREAM_SALTS = 32


def compute_hot_key_salts(
    rows: DataFrame, keys: Sequence[Column | str]
) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, which is a power of two."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_share = max(HOT_PARTITION_SHARE / num_partitions, MIN_HOT_KEY_SHARE)
    frequent_keys_df = estimate_frequent_items(
        rows.select(F.xxhash64(*keys).alias("hash")), "hash", min_share
    )
    return {
        row.hash: 1
        << math.ceil(8 * num_partitions * row.estimate / row.total).bit_length()
        for row in frequent_keys_df.collect()
        if row.estimate >= MIN_HOT_ROWS
    }


def _salt_counts(rows: DataFrame, keys: Sequence[Column]) -> Column | None:
    """Return the number of salt buckets for each key, or ``None`` if no key needs salting."""
    if rows.isStreaming:
        return F.lit(min(STREAM_SALTS, 4 * get_shuffle_partitions(rows.sparkSession)))
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_salts in compute_hot_key_salts(rows, keys).items():
        hashes_by_salt_count[num_salts].append(key_hash)
    cases = [
        F.when(F.xxhash64(*keys).isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def _estimate_size_bytes(
    lookup_df: DataFrame, rows: int, text_bytes: int | None
) -> int:
    fixed_width_types = (BooleanType, NumericType)
    text_cols = [
        column(field.name)
        for field in lookup_df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    size_bytes = rows * (8 * len(lookup_df.columns) + (text_bytes or 0))
    if rows and text_cols and text_bytes is None:
        size_bytes += (
            lookup_df.agg(
                F.sum(F.octet_length(F.struct(*text_cols).cast("string")))
            ).first()[0]
            or 0
        )
    return size_bytes


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int | None = None,
    like: DataFrame | None = None,
    text_bytes: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup table onto ``rows``, with the same result as a plain left join.

    The table is broadcast if ``lookup_row_count`` and its estimated size are within the broadcast
    thresholds. Its variable-width columns are measured unless ``text_bytes`` gives a per-row upper
    bound. Otherwise both sides are shuffled and hot keys, including null, are salted. Hot keys are
    detected in ``rows``, or in ``like``, a cheaper DataFrame with a similar key distribution.
    """
    keys = list(keys)
    within_row_limit = (
        lookup_row_count is not None and lookup_row_count <= BROADCAST_ROWS
    )
    if (
        within_row_limit
        and _estimate_size_bytes(lookup_df, lookup_row_count, text_bytes)
        <= BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), keys, "left")
    # Both sides must hash each join key using the common type that the join coerces it to.
    left_typed_nulls = [
        F.lit(None).cast(field.dataType) for field in rows.select(keys).schema
    ]
    common_key_schema = (
        lookup_df.select(keys).union(lookup_df.select(left_typed_nulls)).schema
    )
    typed_keys = [F.col(key.name).cast(key.dataType) for key in common_key_schema]
    num_salts = _salt_counts(rows if like is None else like, typed_keys)
    if num_salts is None:
        return rows.join(lookup_df, keys, "left")
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable on task retry.
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
