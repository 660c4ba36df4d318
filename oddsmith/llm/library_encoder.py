"""Text encoding with the tokenizers library, using a word-level cache."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from oddsmith.llm.arrays import (
    ASCII_WHITE_SPACE,
    PieceCache,
    RaggedArray,
    lengths_to_bounds,
    translate_bytes,
)

# Latin-1 letters. No Unicode normalization form combines any two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_ASCII_LETTERS = bytes(bytes([value]).isalpha() for value in range(256))
_PUNCTUATION_TABLE = bytes(value in b".," for value in range(256))
_PROBE_TEXT = f"One two,  it's\tthree.\nFour\vfive\fsix\r7 8 . ! a.b,c., d.'s camelCase {_LETTERS}"


def _to_ragged_array(ids: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_bounds(list(map(len, ids))),
    )


class LibraryEncoder:
    """Encode texts with a ``tokenizers`` tokenizer file, without adding special tokens.

    Many tokenizers discard whitespace and encode each word independently. If a probe text confirms
    this behavior, texts are split into words and only cache misses are encoded. Words made up of
    Latin-1 letters need no further splitting and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._prepared = {ord(letter): self._prepare(letter) for letter in _LETTERS}
        self._words = PieceCache(self._encode_words, np.int32, capacity=1 << 27)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        self.by_words = np.array_equal(
            self._whole(probe).values, self._word_by_word(probe).values
        )

    def _prepare(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        parts = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, pieces: pa.Array) -> RaggedArray:
        words = [
            piece.lstrip().decode() for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        mixed_words = [word for word in words if word.strip(_LETTERS)]
        mixed_word_ids = dict(zip(mixed_words, self._encode(mixed_words)))
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if word in mixed_word_ids:
                return mixed_word_ids[word]
            return [token.id for token in tokenize(word.translate(self._prepared))]

        return _to_ragged_array(list(map(encode_word, words)))

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        is_start = np.append(
            translate_bytes(text_bytes.values, ASCII_WHITE_SPACE), np.uint8(1)
        )
        follows_letter = translate_bytes(text_bytes.values[:-1], _ASCII_LETTERS)
        is_start[1:-1] |= follows_letter & translate_bytes(
            text_bytes.values[1:], _PUNCTUATION_TABLE
        )
        is_start[text_bytes.bounds] = 1
        word_bounds = np.flatnonzero(is_start.view(bool))
        ids = self._words(RaggedArray(text_bytes.values, word_bounds).as_binary())
        return ids.joined(word_bounds.searchsorted(text_bytes.bounds))

    def _whole(self, texts: pa.Array) -> RaggedArray:
        return _to_ragged_array(self._encode(texts.to_pylist()))

    def __call__(self, texts: pa.Array) -> RaggedArray:
        return self._word_by_word(texts) if self.by_words else self._whole(texts)
