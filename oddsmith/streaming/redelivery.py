"""Deduplicate stream messages, regardless of how late or how often they are redelivered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null ``key``. Rows that share a key must be identical."""

    # Streaming dropDuplicates has no map-side deduplication. Without this step, a burst of
    # redeliveries of one message would all be shuffled to the same task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(np.asarray(batch[key]), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
