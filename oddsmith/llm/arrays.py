"""Utilities for text batches stored as flat NumPy arrays: ragged arrays, spans and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process this many bytes of text at a time, to bound the size of temporary arrays.
SLICE_BYTES = 1 << 20
NUM_CODE_POINTS = 0x110000

# Lookup tables that map word separator bytes to 1 and all other bytes to 0.
ASCII_WHITE_SPACE = bytes(bytes([value]).isspace() for value in range(256))
ASCII_NON_ALPHANUMERIC = bytes(
    value < 128 and not chr(value).isalnum() for value in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for ``queries``; return the matches' indices there and in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values, queries)
    matches = np.flatnonzero(sorted_values.take(indices, mode="clip") == queries)
    return matches, indices[matches]


class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        _, offsets, data = array.buffers()
        offset_dtype = (
            np.int64
            if array.type in (pa.large_binary(), pa.large_string())
            else np.int32
        )
        bounds = np.frombuffer(offsets, offset_dtype, array.offset + len(array) + 1)[
            array.offset :
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]).astype(np.int64) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls(pc.list_flatten(array).to_numpy(), lengths_to_bounds(lengths))

    def as_binary(self) -> pa.Array:
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(row_values, self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.each(self.bounds[:-1])

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def keep(self, indices: np.ndarray) -> RaggedArray:
        """Keep only the values at the given sorted flat indices, preserving all rows."""
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def joined(self, group_bounds: np.ndarray) -> RaggedArray:
        """Concatenate adjacent rows into one row per group, as delimited by ``group_bounds``."""
        return RaggedArray(self.values, self.bounds[group_bounds])

    def sums(self) -> np.ndarray:
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])

    def sorted(self) -> RaggedArray:
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def is_first(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        return is_run_start[:-1]

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.keep(np.flatnonzero(sorted_rows.is_first()))


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of rows whose sizes sum to about ``target_size``. Rows are never split."""
    return (
        slice(*pair)
        for pair in pairwise(
            run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist()
        )
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def translate_bytes(values: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes through a 256-entry lookup table, without upcasting them to indices first."""
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def word_spans(texts: RaggedArray, separators: bytes) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of words between ``separators``."""
    is_separator = translate_bytes(texts.values, separators).view(bool)
    is_boundary = np.zeros(len(is_separator) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
    ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.bounds)), ends


def _character_bounds(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))


def code_points_where(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Return code points matching an Arrow predicate. Arrow has newer Unicode tables than Python."""
    code_points = np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    utf8 = np.frombuffer(str(code_points.data, "utf-32-le").encode(), np.uint8)
    characters = (
        RaggedArray(utf8, _character_bounds(utf8)).as_binary().view(pa.large_string())
    )
    return code_points[predicate(characters).to_numpy(zero_copy_only=False)]


def decode_code_points(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Decode UTF-8 texts, returning their code points and the byte bounds of each code point."""
    code_points = np.frombuffer(
        str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    byte_bounds = _character_bounds(texts.values)
    return (
        RaggedArray(code_points, np.searchsorted(byte_bounds, texts.bounds)),
        byte_bounds,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[long_spans].repeat(n_tail_chunks) + tail_offsets,
        lengths[long_spans].repeat(n_tail_chunks) - tail_offsets,
    )
    hashes[long_spans] += RaggedArray(
        tail_hashes, lengths_to_bounds(n_tail_chunks)
    ).sums()
    return hashes


def hash_words(texts: RaggedArray, separators: bytes) -> RaggedArray:
    starts, ends = word_spans(texts, separators)
    return RaggedArray(hash_spans(texts.values, starts.values, ends), starts.bounds)


def hash_rows(rows: RaggedArray) -> np.ndarray:
    """Combine each row of hashes into one order-sensitive 64-bit hash."""
    return RaggedArray(
        mix64(rows.values + rows.positions().view(np.uint64)), rows.bounds
    ).sums()


class PieceCache:
    """Memoizes the row that ``compute`` returns for each distinct piece of text.

    Entries are added until the cache holds about ``capacity`` bytes, and are never evicted. Frequent
    pieces tend to appear early, so eviction would gain little.
    """

    _ENTRY_BYTES = 130

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        dtype: type,
        capacity: int = 1 << 26,
    ):
        self._compute = compute
        self._dtype = dtype
        self._room = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, pieces: pa.Array) -> RaggedArray:
        encoded = pieces.dictionary_encode()
        keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        rows = pa.array(list(map(self._known.get, keys)), pa.large_binary())
        if rows.null_count:
            is_miss = rows.is_null()
            new_pieces = encoded.dictionary.filter(is_miss)
            computed = self._compute(new_pieces).as_binary()
            rows = pc.replace_with_mask(rows, is_miss, computed)
            n_bytes = (
                new_pieces.nbytes
                + computed.nbytes
                + self._ENTRY_BYTES * len(new_pieces)
            )
            if n_bytes <= self._room:
                self._room -= n_bytes
                new_keys = keys[is_miss.to_numpy(zero_copy_only=False)]
                self._known.update(
                    zip(new_keys, computed.to_numpy(zero_copy_only=False))
                )
        return RaggedArray.of_bytes(rows.take(encoded.indices), self._dtype)
