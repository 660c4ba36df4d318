"""Byte-level BPE encoding and decoding using a rank file.

``PreTokenizer`` splits a batch into pieces by scanning code point classes. Each worker caches the
token ids of the pieces it has seen, and runs BPE merges only on cache misses.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.llm.arrays import (
    PieceCache,
    RaggedArray,
    lengths_to_bounds,
    slice_by_size,
)
from oddsmith.llm.columns import (
    map_texts,
    broadcast_object,
    struct_array,
    expand_struct,
)
from oddsmith.llm.merging import BpeMerger
from oddsmith.llm.pretokens import PreTokenizer

DECODE_BATCH_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, which has one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Return the pair that merges into ``token``, found by replaying the merges ranked before it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The ranks are not those of a trained BPE: no merge makes {token!r}"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table, with nulls for unused ids and a trailing null sentinel."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
    )


class BytePairEncoder:
    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        merged_tokens = sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        )
        self._merge = BpeMerger(
            ranks, [_find_last_merge(token, ranks) for token in merged_tokens]
        )
        self._split = PreTokenizer()
        self._ids = PieceCache(self._merge_new, np.int32)
        self._widths = (
            pc.binary_length(_build_decode_table(ranks)).fill_null(0).to_numpy()
        )

    def _merge_new(self, pieces: pa.Array) -> RaggedArray:
        return self._merge(RaggedArray.of_bytes(pieces))

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        pieces, text_bounds = self._split(RaggedArray.of_bytes(texts))
        return self._ids(pieces.as_binary()).joined(text_bounds)

    def ids_and_offsets(self, texts: pa.Array) -> pa.Array:
        ids = self(texts)
        starts = lengths_to_bounds(self._widths.take(ids.values))
        offsets = (starts[:-1] - ids.each(starts[ids.bounds[:-1]])).astype(np.int32)
        return struct_array(
            ids=ids.as_lists(), offsets=RaggedArray(offsets, ids.bounds).as_lists()
        )


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Tokenize each text, adding columns for the token ``ids`` and their starting byte ``offsets``.

    Tokens ``i`` up to ``j`` decode to the bytes from ``offsets[i]`` up to ``offsets[j]``. There are
    no special tokens. Null or empty text yields no ids. Rows, even duplicates, are encoded separately.

    Long texts are not truncated, an empty DataFrame stays empty, and existing columns with the same
    names as the outputs are overwritten.
    """
    encode_batch = BytePairEncoder(ranks_path).ids_and_offsets
    return expand_struct(
        docs, map_texts(docs, text, encode_batch, "ids array<int>, offsets array<int>")
    )


def _decode_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    sentinel_id = len(decode_table) - 1
    ids = pc.list_flatten(id_lists).fill_null(sentinel_id).to_numpy()
    tokens = decode_table.take(np.minimum(ids.view(np.uint32), sentinel_id))
    bounds = lengths_to_bounds(pc.list_value_length(id_lists).to_numpy())
    decoded = RaggedArray.of_bytes(tokens).joined(bounds).as_binary().cast(pa.binary())
    if not tokens.null_count:
        return decoded
    unknown_counts = RaggedArray(
        tokens.is_null().cast(pa.int64()).to_numpy(), bounds
    ).sums()
    return pc.if_else(unknown_counts > 0, None, decoded)


def decode(
    docs: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each list of token ids to a binary column, since partial text may not be valid UTF-8.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    broadcast_table = broadcast_object(
        docs.sparkSession, _build_decode_table(read_ranks(ranks_path))
    )

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(id_lists).to_numpy(), DECODE_BATCH_SIZE
            ):
                yield _decode_ids(id_lists[row_slice], broadcast_table.value)

    ids_col = F.coalesce(
        column(ids).try_cast("array<int>"), F.array().cast("array<int>")
    )
    return docs.withColumn(output, decode_udf(ids_col))
