"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is replaced by its frequency rank within the file and split into one-byte chunks.
Level 0 holds every token's lowest chunk, level 1 the next chunk of the tokens that have one, and so
on. A continuation bitmap marks the entries that have another chunk, and a rank directory counts the
set bits before each 512-bit block, so locating a token in the next level takes two small reads.

The file starts with ``MAGIC``, a four-byte header length, and a JSON header that gives the dtype,
offset and length of each section. Numbers are little-endian.

    doc_ids, has_id, doc_bounds      document ids, their validity mask, and their token offsets
    symbols                          the token id for each frequency rank
    chunks<n>, more<n>, ranks<n>     level n; the last level has only chunks
"""

from __future__ import annotations

import json
from itertools import count

import numpy as np
import pyarrow as pa

from oddsmith.llm.arrays import RaggedArray, lengths_to_bounds

MAGIC = b"DAC1"
BLOCK_BYTES = 64


def _encode_dac_levels(codes: np.ndarray) -> dict[str, np.ndarray]:
    sections = {}
    for level in count():
        sections[f"chunks{level}"] = codes.astype(np.uint8)
        has_more = codes > 0xFF
        if not has_more.any():
            return sections
        bitmap = np.packbits(has_more, bitorder="little")
        sections[f"more{level}"] = bitmap = np.pad(
            bitmap, (0, -len(bitmap) % BLOCK_BYTES)
        )
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, BLOCK_BYTES)
            .sum(axis=1, dtype=np.int64)
        )
        sections[f"ranks{level}"] = lengths_to_bounds(popcounts)[:-1].astype("<u4")
        codes = codes[has_more] >> 8


def write_token_file(
    sink: pa.NativeFile, doc_ids: pa.Array, token_ids: RaggedArray
) -> None:
    frequencies = np.bincount(token_ids.values)
    symbols = np.argsort(-frequencies, kind="stable")
    sections = {
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8"),
        "has_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
        "doc_bounds": token_ids.bounds.astype("<i8"),
        "symbols": symbols[: np.count_nonzero(frequencies)].astype("<u4"),
        **_encode_dac_levels(np.argsort(symbols).astype(np.uint32)[token_ids.values]),
    }
    layout, offset = {}, 0
    for name, values in sections.items():
        layout[name] = (values.dtype.str, offset, len(values))
        offset += values.nbytes
    header = json.dumps(layout).encode()
    sink.write(MAGIC + len(header).to_bytes(4, "little") + header)
    for values in sections.values():
        sink.write(values.view(np.uint8))


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the bytes each request needs."""

    def __init__(self, source: pa.NativeFile):
        preamble = source.read_at(8, 0)
        if preamble[:4] != MAGIC:
            raise ValueError("This is not a token file")
        header_length = int.from_bytes(preamble[4:], "little")
        self._source = source
        self._origin = 8 + header_length
        self._layout = json.loads(source.read_at(header_length, 8))
        self._last_level = sum(name.startswith("more") for name in self._layout)
        self.n_tokens = self._layout["chunks0"][2]

    def _read(
        self, section: str, start: int = 0, length: int | None = None
    ) -> np.ndarray:
        dtype, offset, section_length = self._layout[section]
        length = section_length if length is None else length
        itemsize = np.dtype(dtype).itemsize
        data = self._source.read_at(
            itemsize * length, self._origin + offset + itemsize * start
        )
        return np.frombuffer(data, dtype, length)

    def token_at(self, index: int) -> int:
        """Return the token id at ``index`` without decoding any other token."""
        if not 0 <= index < self.n_tokens:
            raise IndexError(f"The file has no token {index}")
        code = 0
        for level in range(self._last_level + 1):
            code |= self._read(f"chunks{level}", index, 1).item() << 8 * level
            if level == self._last_level:
                break
            block, bit = divmod(index, 8 * BLOCK_BYTES)
            bitmap = self._read(f"more{level}", block * BLOCK_BYTES, BLOCK_BYTES)
            block_bits = int.from_bytes(bitmap, "little")
            if not block_bits >> bit & 1:
                break
            index = (
                self._read(f"ranks{level}", block, 1).item()
                + (block_bits % (1 << bit)).bit_count()
            )
        return self._read("symbols", code, 1).item()

    def documents(self) -> tuple[pa.Array, RaggedArray]:
        """Return all document ids and their token ids."""
        codes = self._read(f"chunks{self._last_level}").astype(np.uint32)
        for level in reversed(range(self._last_level)):
            high_bits = codes << 8
            codes = self._read(f"chunks{level}").astype(np.uint32)
            has_more = np.unpackbits(
                self._read(f"more{level}"), count=len(codes), bitorder="little"
            )
            codes[has_more.view(bool)] |= high_bits
        doc_ids = pa.array(self._read("doc_ids"), mask=~self._read("has_id"))
        return doc_ids, RaggedArray(
            self._read("symbols")[codes], self._read("doc_bounds")
        )
