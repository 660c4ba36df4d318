"""Shared Spark helpers for reading text columns and adding result columns.

Row-wise operators preserve every input row and column. A result column replaces an input column
with the same name; no other names can collide.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from oddsmith.functions.draws import SAMPLE_SEED, hash_uniform
from oddsmith.functions.literals import column
from oddsmith.llm.arrays import iter_text_slices

# Below Spark's 64 MB default, since the JVM and each of a task's workers hold copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def clean_text_column(name: str) -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator so that later filters and projections cannot recompute it.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct)))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by content hash, independently of partitioning.

    The scan prefilters to about twice that many rows, which keeps the sort input bounded.
    """
    sample_key = hash_uniform(F.struct(*map(column, df.columns)), SAMPLE_SEED)
    sampled_df = df.filter(sample_key < 2 * limit / max(df.count(), 1))
    return sampled_df.distinct().orderBy(sample_key).limit(limit)


class _PickledValue:
    """Wrap a value for cloudpickle. Broadcasts use plain pickle, which does not serialize code."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size once per Python worker. Its caches persist across tasks.

    To leave memory for those caches, cap the session's Arrow batch size unless it is already set.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or BATCH_BYTES)
    return spark.sparkContext.broadcast(_PickledValue(value))


def map_texts(
    docs: DataFrame,
    text: str,
    func: Callable[[pa.Array], pa.Array],
    data_type: DataType | str,
) -> Column:
    """Return a column that applies ``func`` to whole texts, in slices of about one megabyte."""
    broadcast_func = broadcast_object(docs.sparkSession, func)

    @F.arrow_udf(data_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield broadcast_func.value(texts[text_slice])

    return map_slices(clean_text_column(text))


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
