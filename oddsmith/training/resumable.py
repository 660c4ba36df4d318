"""Training that checkpoints weights after every pass and resumes from the latest checkpoint."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from oddsmith.model import Model
from oddsmith.operators.layout import Layout
from oddsmith.sources.steps import StepLog
from oddsmith.training.trainer import TrainingTask, trainer_for


def fit_resumably(
    examples: DataFrame, layout: Layout, penalty: float, checkpoint_dir: str
) -> Model:
    """Fit a sparse or low-dimensional model, saving progress to ``checkpoint_dir``."""
    step_log = StepLog(examples.sparkSession, checkpoint_dir)
    completed_passes = list(step_log.finished())
    initial_model = None
    if completed_passes:
        checkpoint = step_log.load_arrays(completed_passes[-1])
        if len(checkpoint["weights"]) != layout.width:
            raise ValueError(
                f"The progress in {checkpoint_dir} belongs to another layout"
            )
        initial_model = Model(layout, **checkpoint)
    pass_counter = count(len(completed_passes))

    def save_checkpoint(model: Model) -> None:
        step_name = f"pass-{next(pass_counter):06d}"
        step_log.save_arrays(
            step_name, weights=model.weights, intercept=model.intercept
        )

    with trainer_for(examples, layout) as trainer:
        return trainer.fit(
            TrainingTask(penalty, start=initial_model), on_pass=save_checkpoint
        )
