"""Reproduce Spark's estimator on crossed layouts using codes instead of feature vectors.

Fully crossed feature vectors are dozens of times larger than their codes, and the estimator scans
them in every iteration of every fit. This module caches only the codes and shares each pass over
the data across fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from oddsmith.kernels.loss import standard_deviations, merge_moments
from oddsmith.kernels.packing import deserialize
from oddsmith.kernels.tables import (
    compact_batch,
    moments_by_fit,
    compute_loss_terms_by_model,
)
from oddsmith.model import Model
from oddsmith.operators.layout import Layout
from oddsmith.training.optimiser import Problem, Solution, minimise_in_lockstep
from oddsmith.training.passes import FAN_IN, pack
from oddsmith.training.trainer import models_per_pass

# Maximum partial sums collected to the driver per pass. For so few, a shuffle is not worth the cost.
MAX_COLLECTED_SUMS = 4


class _Scaling(NamedTuple):
    """Scaling that gives the optimiser the mean loss of ``count`` rows on standardised features."""

    count: float
    mean: np.ndarray
    factors: np.ndarray

    def line(self, point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * self.factors
        return np.append(weights, point[-1] - weights @ self.mean)

    def terms(self, sums: np.ndarray) -> np.ndarray:
        terms = sums / self.count
        terms[1:-1] = (terms[1:-1] - self.mean * terms[-1]) * self.factors
        return terms


def _reduce_by_key(partials: RDD, combine: Callable) -> dict[str, np.ndarray]:
    """Merge partial aggregates by key in a deterministic order, regardless of task timing.

    Each partial is as large as all the models combined, so when there are many, they are reduced
    to one on the executors before being collected.
    """

    def merge(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {key: combine(left[key], right[key]) for key in left if key in right}
        )

    def merge_in_order(indexed_parts: Iterable[tuple[int, dict]]) -> dict:
        return reduce(merge, (part for _, part in sorted(indexed_parts)), {})

    def reduce_partitions(rdd: RDD) -> RDD:
        return rdd.mapPartitionsWithIndex(
            lambda idx, items: [(idx, merge_in_order(items))]
        )

    sums = partials.mapPartitionsWithIndex(
        lambda idx, items: [(idx, reduce(merge, items, {}))]
    )
    if (num_partitions := partials.getNumPartitions()) > MAX_COLLECTED_SUMS:
        # Match ``treeReduce`` grouping: other groupings round differently and can change the model.
        if (num_groups := num_partitions // math.ceil(math.sqrt(num_partitions))) > 1:
            sums = reduce_partitions(sums.partitionBy(num_groups))
        sums = reduce_partitions(sums.repartition(1))
    return merge_in_order(sums.collect())


def fit_from_codes(
    examples: DataFrame,
    layout: Layout,
    penalties: Mapping[str, float],
    corrections: Mapping[str, float],
    on_fitted: Callable[[str, Model], None],
) -> None:
    """Fit one model per boolean column in ``penalties``, on the examples where it is true.

    ``corrections`` holds, for each fit, the ratio of the frequency-weighted standard deviation
    (by ``copies``) to the weighted standard deviation used by Spark's estimator.
    """
    if min(penalties.values()) < 0:
        raise ValueError(f"A penalty cannot be negative: {min(penalties.values())}")
    geometry, flags = layout.geometry, list(penalties)
    batches = pack(examples, geometry).rdd.map(
        lambda row: compact_batch(deserialize(row.packed), flags)
    )
    scalings, problems = {}, {}

    def compute_loss_terms(points: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        coefs = {flag: scalings[flag].line(point) for flag, point in points.items()}
        partials = batches.mapPartitions(
            lambda items: [compute_loss_terms_by_model(items, coefs, geometry)]
        )
        return {
            flag: scalings[flag].terms(sums)
            for flag, sums in _reduce_by_key(partials, np.add).items()
        }

    def on_solved(flag: str, solution: Solution) -> None:
        coefs = scalings[flag].line(solution.point)
        losses = solution.losses
        on_fitted(
            flag,
            Model(layout, coefs[:-1], float(coefs[-1]), penalties[flag], losses=losses),
        )

    batches.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = _reduce_by_key(
            batches.map(partial(moments_by_fit, geometry=geometry)), merge_moments
        )
        for flag in flags:
            (count, positive_rate), stddev = moments[flag][:2, -1], standard_deviations(
                moments[flag]
            )
            factors = corrections[flag] / np.where(stddev > 0, stddev, np.inf)
            scalings[flag] = _Scaling(count, moments[flag][1, :-1], factors)
            initial_point = np.append(
                np.zeros(layout.width), math.log(positive_rate / (1 - positive_rate))
            )
            problems[flag] = Problem(initial_point, penalties[flag] * corrections[flag])
        for problem_batch in batched(problems.items(), models_per_pass(layout)):
            minimise_in_lockstep(
                examples.sparkSession,
                dict(problem_batch),
                compute_loss_terms,
                on_solved,
            )
    finally:
        batches.unpersist()
