"""Checkpoint completed steps so that an interrupted job can resume."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.folders import list_names, read_bytes, write_bytes


class StepLog:
    """An append-only commit log of job steps.

    Each attempt writes to a unique folder and then commits by creating an empty marker file.
    Nothing is renamed, overwritten or deleted, so committed steps remain readable after any
    interruption, including on object stores. Only one application may write to a log at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def finished(self) -> dict[str, str]:
        """Map each committed step to its output folder, ordered by step name."""
        markers = list_names(self.spark, f"{self.folder}/_finished")
        return {
            marker.rpartition(".")[0]: f"{self.folder}/{marker}" for marker in markers
        }

    @contextmanager
    def attempt(self, step: str) -> Iterator[str]:
        """Yield a unique output path and commit the step if the block exits without an error."""
        attempt_name = f"{step}.{uuid.uuid4().hex}"
        yield f"{self.folder}/{attempt_name}"
        write_bytes(self.spark, f"{self.folder}/_finished/{attempt_name}", b"")

    def save_arrays(self, step: str, **arrays: np.ndarray | float | str) -> None:
        """Save and commit a step whose entire output is a few model-sized arrays or scalars."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **arrays)
        with self.attempt(step) as path:
            write_bytes(self.spark, f"{path}/arrays.npz", buffer.getvalue())

    def load_arrays(self, step: str) -> dict[str, np.ndarray | float | str]:
        content = read_bytes(self.spark, f"{self.finished()[step]}/arrays.npz")
        arrays = np.load(io.BytesIO(content))
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }

    def require_same_input(self, df: DataFrame) -> None:
        """Record a checksum of the input on the first run, and raise if it differs on a rerun."""
        digest = str(df.selectExpr("sum(CAST(xxhash64(*) AS decimal(38)))").first()[0])
        if "input" not in self.finished():
            self.save_arrays("input", digest=digest)
        if self.load_arrays("input")["digest"] != digest:
            raise ValueError(
                f"The steps in {self.folder} belong to other input; use a new output"
            )
