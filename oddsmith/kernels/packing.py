"""Serialize arrays to one binary value, for caching or shuffling within a single application."""

from __future__ import annotations

import pickle
from typing import Any

import pyarrow as pa


def packed(arrays: Any) -> bytes:
    """Pickle and compress arrays. Codes are mostly small integers, so they compress about 5x."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        pickle.dump(arrays, stream)
    return sink.getvalue().to_pybytes()


def deserialize(payload: bytes) -> Any:
    return pickle.loads(
        pa.input_stream(pa.py_buffer(payload), compression="zstd").read()
    )
