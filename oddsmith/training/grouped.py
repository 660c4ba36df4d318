"""Fit a separate model per group, handling both many small groups and a few very large ones."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.frames import create_df_from_rows, group_without_coalescing
from oddsmith.kernels.expansion import batch_to_arrays
from oddsmith.kernels.groups import fit_group, to_sparse_fit
from oddsmith.kernels.search import UNTIL_CONVERGED, StoppingCriteria
from oddsmith.kernels.views import rows_of_group
from oddsmith.model import validate_model_width
from oddsmith.operators.joins import lookup
from oddsmith.operators.layout import Layout
from oddsmith.operators.ordering import add_row_numbers
from oddsmith.operators.sampling import with_copies
from oddsmith.sources.folders import create_scratch_folder, materialize_summary, stage
from oddsmith.training.trainer import TrainingTask, models_per_pass, trainer_for

# Groups with at most this many rows are fitted within a single Spark task.
MAX_TASK_ROWS = 100_000
_FIT_SCHEMA = "objective double, intercept double, feature_idxs array<bigint>, weights array<double>"


def _fit_in_tasks(
    examples: DataFrame, layout: Layout, group_col: str, task: TrainingTask
) -> DataFrame:
    geometry = layout.geometry
    penalty = task.penalty
    stop = task.stop
    spark_schema = StructType(
        [examples.schema[group_col], *StructType.fromDDL(_FIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def fit_arrow_group(key: tuple, table: pa.Table) -> pa.Table:
        batch = batch_to_arrays(
            table.drop_columns(group_col).combine_chunks().to_batches()[0], geometry
        )
        values = (key[0].as_py(), *fit_group(batch, geometry, penalty, stop))
        return pa.table([[value] for value in values], schema=arrow_schema)

    return group_without_coalescing(examples, group_col).applyInArrow(
        fit_arrow_group, spark_schema
    )


def _fit_in_passes(
    examples: DataFrame,
    groups_df: DataFrame,
    num_groups: int,
    layout: Layout,
    group_col: str,
    task: TrainingTask,
) -> DataFrame:
    """Fit large groups in waves, leaving each group's rows distributed across input partitions."""
    spark = examples.sparkSession
    wave_size = models_per_pass(layout)
    group_ids_df, _ = materialize_summary(
        add_row_numbers(groups_df, F.col(group_col), "group", size=num_groups),
        "large-groups",
    )
    matched_df = (
        lookup(examples, group_ids_df, [group_col], num_groups)
        .where(F.col("group").isNotNull())
        .drop(group_col)
    )
    matched_df = matched_df.withColumn("wave", F.expr(f"group DIV {wave_size}"))
    if num_groups > wave_size:
        matched_df = stage(matched_df, "waves", "wave")

    fits_path = create_scratch_folder(spark, "group-fits")
    for wave, first_id in enumerate(range(0, num_groups, wave_size)):
        group_ids = range(first_id, min(first_id + wave_size, num_groups))
        tasks = {
            group_id: task._replace(view=partial(rows_of_group, group_id))
            for group_id in group_ids
        }
        wave_df = (
            matched_df.where(F.col("wave") == wave)
            .drop("wave")
            .sortWithinPartitions("group")
        )
        with trainer_for(wave_df, layout) as trainer:
            fit_rows = [
                (
                    group_id,
                    *to_sparse_fit(model.losses[-1], model.weights, model.intercept),
                )
                for group_id, model in trainer.fit_all(tasks)
            ]
        create_df_from_rows(spark, fit_rows, f"group bigint, {_FIT_SCHEMA}").write.mode(
            "append"
        ).parquet(fits_path)
    return group_ids_df.join(spark.read.parquet(fits_path), "group").drop("group")


def fit_per_group(
    examples: DataFrame,
    layout: Layout,
    group_col: str,
    penalty: float,
    task_rows: int = MAX_TASK_ROWS,
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> DataFrame:
    """Fit one model per value of the non-null ``group_col``, using per-group standard deviations.

    Returns one row per group with ``rows``; ``records`` and ``positives``, weighted by ``copies``;
    and the model's ``objective``, ``intercept``, and non-zero ``feature_idxs`` and ``weights``.
    The model columns are null for single-class groups. Raises if a fit does not converge.
    """
    validate_model_width(layout)
    examples = with_copies(examples).select(group_col, "codes", "label", "copies")
    group_sizes_df, num_groups = materialize_summary(
        examples.groupBy(group_col).agg(
            F.count("*").alias("rows"),
            F.expr("bigint(rint(sum(copies))) AS records"),
            F.expr("bigint(rint(sum(copies * label))) AS positives"),
        ),
        "group-sizes",
    )
    trainable_groups_df = group_sizes_df.where("0 < positives AND positives < records")
    small_groups_df = trainable_groups_df.where(F.col("rows") <= task_rows).select(
        group_col, "rows"
    )
    large_groups_df = trainable_groups_df.where(F.col("rows") > task_rows).select(
        group_col
    )

    small_group_examples = (
        lookup(examples, small_groups_df, [group_col], num_groups)
        .where("rows IS NOT NULL")
        .drop("rows")
    )
    task = TrainingTask(penalty, stop=stop)
    fits_df = _fit_in_tasks(small_group_examples, layout, group_col, task)
    if not large_groups_df.isEmpty():
        fits_df = fits_df.unionByName(
            _fit_in_passes(
                examples,
                large_groups_df,
                large_groups_df.count(),
                layout,
                group_col,
                task,
            )
        )
    return group_sizes_df.join(fits_df, group_col, "left")
