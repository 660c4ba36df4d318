"""Token counting with vectorized BPE merges.

The distinct pre-tokens of a batch are stored in one ragged array. ``BpeMerger`` merges the
lowest-ranked pair of every pre-token in lockstep until no merge applies, and the remaining symbols
are counted.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddsmith.llm.arrays import PieceCache, RaggedArray
from oddsmith.llm.columns import map_texts
from oddsmith.llm.merging import BpeMerger
from oddsmith.llm.pretokens import PreTokenizer

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        (spec["model"].get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(spec["model"].get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in _ADDED_TOKEN_OPTIONS
        )
    )


def _build_merger(model: dict) -> BpeMerger:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    token_bytes = {
        token: token.translate(byte_decoder).encode("latin-1", "ignore")
        for token in model["vocab"]
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    vocab = {token_bytes[token]: token_id for token, token_id in model["vocab"].items()}
    return BpeMerger(
        vocab, [(token_bytes[left], token_bytes[right]) for left, right in pairs]
    )


class TokenCounter:
    """Count tokens as the ``tokenizers`` library would for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = "|".join(map(re.escape, added_tokens))
        self._split = PreTokenizer()
        self._merge = _build_merger(spec["model"])
        self._counts = PieceCache(self._count_survivors, np.int64)

    def _count_survivors(self, pieces: pa.Array) -> RaggedArray:
        return RaggedArray(
            self._merge(RaggedArray.of_bytes(pieces)).lengths,
            np.arange(len(pieces) + 1),
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces, text_bounds = self._split(RaggedArray.of_bytes(texts))
        return self._counts(pieces.as_binary()).joined(text_bounds).sums()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._added:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(texts, self._added)
        counts_with_separator = self._count_ordinary(parts.flatten()) + 1
        return pa.array(
            RaggedArray(counts_with_separator, parts.offsets.to_numpy()).sums() - 1
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each text, excluding BOS and EOS tokens.

    A special token that appears in the text counts as one token. Null or empty text has a count of
    zero. Rows are counted independently, including duplicates, and no shuffle is needed.

    Long texts are not truncated, empty input gives empty output, and an existing column with the
    output name is overwritten.
    """
    return docs.withColumn(
        output, map_texts(docs, text, TokenCounter(tokenizer_path), "bigint")
    )
