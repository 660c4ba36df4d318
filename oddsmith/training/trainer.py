"""Train models in shared passes over compressed feature codes.

Unlike Spark's estimator, this trains many models in the same scan, supports warm starts from given
weights, and never materialises the expanded features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.frames import cached
from oddsmith.kernels.loss import (
    Batch,
    EvaluationPoint,
    batch_moments,
    compute_batch_loss_terms,
    get_class_counts,
    merge_moments,
)
from oddsmith.kernels.search import UNTIL_CONVERGED, Optimizer, StoppingCriteria
from oddsmith.kernels.views import all_rows
from oddsmith.model import MAX_WIDTH, Model, validate_model_width
from oddsmith.operators.layout import Layout
from oddsmith.operators.sampling import require_both_classes, with_copies
from oddsmith.training.passes import Finalizer, BatchAggregator, pack

MODELS_PER_PASS = 32

BatchTransform = Callable[[Batch], Batch]


class TrainingTask(NamedTuple):
    """Settings for one fit: its penalty, its view of the examples, an optional warm-start model,
    an optional mask of the features allowed a non-zero weight, and the stopping criteria.
    """

    penalty: float
    view: BatchTransform = all_rows
    start: Model | None = None
    slots: np.ndarray | None = None
    stop: StoppingCriteria = UNTIL_CONVERGED


def models_per_pass(layout: Layout) -> int:
    """Return how many models can share a pass with at most ``MAX_WIDTH`` weights in total."""
    return min(MODELS_PER_PASS, MAX_WIDTH // max(layout.width, 1))


class Trainer:
    """Runs training passes over one set of packed, cached examples."""

    def __init__(self, batches_df: DataFrame, layout: Layout):
        validate_model_width(layout)
        self.passes = BatchAggregator(batches_df)
        self.layout = layout

    def moments(self, views: Mapping[int, BatchTransform]) -> dict[int, np.ndarray]:
        """Compute the feature and label moments of each non-empty view in a single pass."""
        geometry = self.layout.geometry

        def compute_moments(batch: Batch):
            for key, view in views.items():
                if (view_batch := view(batch))["copies"].any():
                    yield key, batch_moments(view_batch, geometry)

        return self.passes.total(
            compute_moments, len(views), 3 * geometry.width, merge_moments
        )

    def terms(
        self,
        eval_points: Mapping[int, tuple[BatchTransform, EvaluationPoint]],
        finish: Finalizer | None = None,
    ) -> dict[int, Any]:
        """Compute the loss terms at each evaluation point, on its own view, in a single pass."""
        geometry = self.layout.geometry

        def compute_loss_terms(batch: Batch):
            for key, (view, point) in eval_points.items():
                if (view_batch := view(batch))["copies"].any():
                    yield key, compute_batch_loss_terms(view_batch, point, geometry)

        hessian_size = (
            max(len(point.working) + 1 for _, point in eval_points.values()) ** 2
        )
        return self.passes.total(
            compute_loss_terms,
            len(eval_points),
            geometry.width + hessian_size,
            finish=finish,
        )

    def fit_all(
        self,
        tasks: Mapping[int, TrainingTask],
        on_pass: Callable[[Model], None] | None = None,
    ) -> Iterator[tuple[int, Model]]:
        """Fit one model per task. ``on_pass`` receives each task's best model after every pass."""
        for wave_tasks in map(
            dict, batched(tasks.items(), models_per_pass(self.layout))
        ):
            optimizers = self.begin(wave_tasks)
            while optimizers:
                self._advance(optimizers, wave_tasks)
                for key, optimizer in list(optimizers.items()):
                    penalty = wave_tasks[key].penalty
                    model = Model(
                        self.layout, *optimizer.best(), penalty, losses=optimizer.losses
                    )
                    if on_pass is not None:
                        on_pass(model)
                    if optimizer.finished():
                        del optimizers[key]
                        yield key, model

    def fit(
        self, task: TrainingTask, on_pass: Callable[[Model], None] | None = None
    ) -> Model:
        return dict(self.fit_all({0: task}, on_pass))[0]

    def begin(self, tasks: Mapping[int, TrainingTask]) -> dict[int, Optimizer]:
        moments = self.moments({key: task.view for key, task in tasks.items()})
        optimizers = {}
        for key, task in tasks.items():
            require_both_classes(
                *get_class_counts(moments.get(key)), "The training set"
            )
            warm_start = task.start and (task.start.weights, task.start.intercept)
            optimizers[key] = Optimizer(
                moments[key], task.penalty, task.slots, warm_start, task.stop
            )
        return optimizers

    def _advance(
        self, optimizers: Mapping[int, Optimizer], tasks: Mapping[int, TrainingTask]
    ) -> None:
        """Run one pass and advance each optimiser by one step.

        Steps are expensive and optimiser state is small, so a step may run on an executor's copy
        of the optimiser, whose state is then copied back to the driver.
        """

        def run_step(key: int, terms: np.ndarray) -> dict:
            optimizers[key].advance(terms)
            return vars(optimizers[key])

        eval_points = {
            key: (tasks[key].view, optimizer.probe())
            for key, optimizer in optimizers.items()
        }
        for key, state in self.terms(eval_points, run_step).items():
            vars(optimizers[key]).update(state)


@contextmanager
def trainer_for(examples: DataFrame, layout: Layout) -> Iterator[Trainer]:
    """Pack and cache the examples, and yield a trainer over them.

    Expects ``codes``, ``label``, optional ``copies``, and any numeric columns used by the views.
    """
    with cached(pack(with_copies(examples), layout.geometry)) as batches_df:
        yield Trainer(batches_df, layout)
