"""Deterministic pseudo-random values derived from a seed and a row key.

Results do not depend on storage layout or partitioning, and are stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seeds for train/holdout splits and fold assignment, and for sampling.
SPLIT_SEED = 11
SAMPLE_SEED = 13
TRAIN_FRACTION = 0.8


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and key."""
    return F.xxhash64(F.lit(seed), key)


def hash_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(key, seed), 11) / float(1 << 53)


def side(
    key: Column | str, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``holdout``."""
    return F.when(hash_uniform(key, seed) < train_fraction, "train").otherwise(
        "holdout"
    )


def assign_fold(key: Column | str, num_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Assign a fold from 0 to ``num_folds - 1`` with equal probability."""
    return F.floor(hash_uniform(key, seed) * num_folds).cast("int")
