"""Stability selection (Meinshausen and Bühlmann, 2010): how often a penalty selects each feature."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.frames import create_df_from_columns
from oddsmith.functions.draws import SAMPLE_SEED, seeded_hash
from oddsmith.kernels.views import random_half
from oddsmith.operators.layout import Layout
from oddsmith.training.trainer import TrainingTask, trainer_for

# Each bit of a row's 64-bit hash (the ``ticket`` column) defines two complementary half-samples.
MAX_HALF_SAMPLES = 128


def selection_stability(
    examples: DataFrame,
    layout: Layout,
    key_col: str,
    penalty: float,
    num_samples: int,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Fit on the full dataset and on ``num_samples`` random half-samples in complementary pairs.

    Returns one row per feature with its ``weight`` on the full dataset; the number of ``halves``;
    the count (``selected``) and fraction (``selection_share``) of halves that selected it; the
    count in which its weight was ``positive``; and the ``mean_weight`` and ``weight_deviation``
    across all halves, including zeros.
    """
    if not 2 <= num_samples <= MAX_HALF_SAMPLES:
        raise ValueError(
            f"The number of halves must be from 2 to {MAX_HALF_SAMPLES}: {num_samples}"
        )
    hashed_df = examples.select(
        "codes", "label", seeded_hash(key_col, seed).alias("ticket")
    )
    with trainer_for(hashed_df, layout) as trainer:
        full_model = trainer.fit(TrainingTask(penalty))
        tasks = {
            i: TrainingTask(penalty, partial(random_half, i), full_model)
            for i in range(num_samples)
        }
        fitted_weights = (model.weights for _, model in trainer.fit_all(tasks))
        sums = sum(np.array([w != 0, w > 0, w, w**2]) for w in fitted_weights)
    return create_df_from_columns(
        examples.sparkSession,
        [np.arange(layout.width), full_model.weights, *sums],
        "feature_idx bigint, weight double, picks double, ups double, total double, squares double",
    ).selectExpr(
        "feature_idx",
        "weight",
        f"{num_samples} AS halves",
        "int(picks) AS selected",
        f"picks / {num_samples} AS selection_share",
        "int(ups) AS positive",
        f"total / {num_samples} AS mean_weight",
        f"sqrt(greatest(squares - total * total / {num_samples}, 0) / {num_samples - 1}) AS weight_deviation",
    )
