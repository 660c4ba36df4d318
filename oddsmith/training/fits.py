"""Fit one or more models on the same examples using the solver specified by the job.

The solver is never inferred from the data or cluster, so a job yields the same model at any scale.

``newton``            Converges or raises. For plain layouts, few crosses, or sparse models.
``bounded_newton``    Same algorithm, for experiments that specify a 100-iteration limit.
``spark_estimator``   Spark's estimator, up to 100 iterations. For all crosses with a light penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.kernels.search import (
    FIXED_ITERATION_BUDGET,
    UNTIL_CONVERGED,
    StoppingCriteria,
)
from oddsmith.kernels.views import rows_flagged
from oddsmith.model import Model
from oddsmith.operators.layout import Layout
from oddsmith.operators.sampling import with_copies
from oddsmith.training.estimator import MAX_ABS_CODE_EXPR
from oddsmith.training.trainer import TrainingTask, trainer_for

# Minimal regularisation for prediction; stronger regularisation for a sparse, interpretable model.
LIGHT_PENALTY = 1e-7
SPARSE_PENALTY = 1e-2

# A solver maps boolean columns to penalties and fits one model per column, on its true rows.
Solver = Callable[
    [DataFrame, Layout, Mapping[str, float], Callable[[str, Model], None]], None
]


class FitSpec(NamedTuple):
    """Specification of one model: its penalty and an optional filter on the examples."""

    penalty: float
    rows: Column | None = None


def newton(
    examples: DataFrame,
    layout: Layout,
    penalties: Mapping[str, float],
    on_fitted: Callable[[str, Model], None],
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> None:
    flag_cols = list(penalties)
    tasks = [
        TrainingTask(penalties[flag], partial(rows_flagged, flag), stop=stop)
        for flag in flag_cols
    ]
    with trainer_for(examples, layout) as trainer:
        for task_idx, model in trainer.fit_all(dict(enumerate(tasks))):
            on_fitted(flag_cols[task_idx], model)


bounded_newton = partial(newton, stop=FIXED_ITERATION_BUDGET)


def fit_models(
    examples: DataFrame,
    layout: Layout,
    specs: Sequence[FitSpec],
    solver: Solver = newton,
    on_fitted: Callable[[Model], None] | None = None,
) -> list[Model]:
    """Fit one model per spec on examples with ``codes``, ``label`` and optional ``copies`` columns.

    ``on_fitted`` is called with each model as soon as it is ready and may run on any thread. If a
    large value causes an overflow, the error reports the example that contains it.
    """
    flag_cols = [f"in{i}" for i in range(len(specs))]
    conditions = [
        F.lit(True) if spec.rows is None else spec.rows.eqNullSafe(True)
        for spec in specs
    ]
    flagged_df = with_copies(examples).withColumns(dict(zip(flag_cols, conditions)))
    models: dict[str, Model] = {}

    def store_model(flag: str, model: Model) -> None:
        models[flag] = model
        if on_fitted is not None:
            on_fitted(model)

    penalties = {flag: spec.penalty for flag, spec in zip(flag_cols, specs)}
    try:
        solver(
            flagged_df.select("codes", "label", "copies", *flag_cols),
            layout,
            penalties,
            store_model,
        )
    except OverflowError as error:
        overflow_row = (
            examples.orderBy(F.expr(MAX_ABS_CODE_EXPR).desc())
            .first()
            .asDict(recursive=True)
        )
        raise ValueError(
            f"A number is too large to fit a model on, in {overflow_row}"
        ) from error
    return [models[flag] for flag in flag_cols]


def fit_model(
    examples: DataFrame,
    layout: Layout,
    penalty: float = LIGHT_PENALTY,
    solver: Solver = newton,
) -> Model:
    return fit_models(examples, layout, [FitSpec(penalty)], solver)[0]
