"""Deobfuscate words with a noisy channel model.

The channel replaces letters with homoglyphs ("1d10t"), inserts separators ("i d i o t") and repeats
letters ("idiooot"). Each potentially obfuscated span becomes a lattice of candidate decodings per
character, and Viterbi decoding finds the lowest-cost path under the channel costs and a character
language model. All other text is unambiguous and is copied through.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.arrays import (
    NUM_CODE_POINTS,
    PieceCache,
    RaggedArray,
    decode_code_points,
    code_points_where,
    run_bounds,
    iter_text_slices,
)
from oddsmith.llm.columns import map_texts, clean_text_column

# The model predicts one of 32 symbols from the previous three in the same word. Symbols 1 to 26
# are a to z; other letters are bucketed into the range from OTHER_LETTERS up to DIGIT.
SYMBOLS, ORDER = 32, 4
BOUNDARY, OTHER_LETTERS, DIGIT = 0, 27, 31

# Maps each substitute character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
}
# Homoglyphs that are treated as ordinary punctuation at the end of a word.
INNER_HOMOGLYPHS = {"!": "i", "|": "il", "+": "t", "*": "aeiou"}
# Separators inserted into words: punctuation, the soft hyphen and zero-width characters.
SEPARATORS = ".-_~\u00ad\u200b\u200c\u200d\u2060"

# Channel edit costs, in nats. Doubling is expensive because many real words have double letters.
LOOK_ALIKE_COST = 2.0
SEPARATOR_COST = 1.5
DOUBLING_COST = 6.0
STRETCHING_COST = 0.5

_PLAIN, _LETTER, _LOOK_ALIKE, _INNER, _SEPARATOR, _SPACE = range(6)


def _build_symbol_table() -> np.ndarray:
    symbols = np.zeros(NUM_CODE_POINTS, np.uint8)
    letters = code_points_where(pc.utf8_is_alpha)
    symbols[letters] = OTHER_LETTERS + letters % (DIGIT - OTHER_LETTERS)
    symbols[list(string.ascii_lowercase.encode())] = range(1, OTHER_LETTERS)
    symbols[list(string.digits.encode())] = DIGIT
    return symbols


def _to_lowercase_lines(texts: pa.Array) -> RaggedArray:
    """Lowercase each text and append a newline so that no n-gram or span crosses two texts."""
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, newline)
    )


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return probabilities over the last axis, Witten-Bell interpolated with shorter contexts."""
    if counts.ndim == 1:
        return (counts + 1) / (counts.sum() + SYMBOLS)
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    lower_order = _witten_bell_smooth(counts.sum(axis=0))
    return (counts + n_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )


def train_character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Train a character n-gram model on all texts in full, and return its costs in nats.

    The table holds the cost of each symbol after each context and has a fixed size,
    ``SYMBOLS ** ORDER``. With no training text, all symbols have the same cost.
    """
    symbol_table = docs.sparkSession.sparkContext.broadcast(_build_symbol_table())

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                symbols = symbol_table.value.take(
                    decode_code_points(_to_lowercase_lines(batch["text"][text_slice]))[
                        0
                    ].values
                )
                ngrams, in_word = symbols.astype(np.int32), True
                for lag in range(1, ORDER):
                    previous = np.roll(symbols, lag) * in_word
                    ngrams += previous * np.int32(SYMBOLS**lag)
                    in_word = previous != BOUNDARY
                counts += np.bincount(ngrams, minlength=len(counts))
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select(clean_text_column(text).alias("text")).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    ngram_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        ngram_counts["gram"].to_numpy(), ngram_counts["n"].to_numpy(), SYMBOLS**ORDER
    )
    return (
        -np.log(_witten_bell_smooth(totals.reshape((SYMBOLS,) * ORDER)))
        .astype(np.float32)
        .ravel()
    )


def _candidate_decodings(span: str, pos: int) -> Iterator[tuple[str, float]]:
    """Yield each candidate decoding of the character at ``pos`` with its channel cost."""
    character = span[pos]
    yield character, 0.0
    for letter in HOMOGLYPHS.get(character) or INNER_HOMOGLYPHS.get(character, ""):
        yield letter, LOOK_ALIKE_COST
    if character == " " or character in SEPARATORS:
        yield "", SEPARATOR_COST
    elif pos and span[pos - 1] == character:
        is_elongated = character * 3 in span[max(pos - 2, 0) : pos + 2]
        yield "", STRETCHING_COST if is_elongated else DOUBLING_COST


class Deobfuscator:
    """Lowercase texts and restore their obfuscated words."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._symbols = _build_symbol_table()
        self._roles = np.where(self._symbols == BOUNDARY, _PLAIN, _LETTER).astype(
            np.uint8
        )
        role_chars = {
            _LOOK_ALIKE: HOMOGLYPHS,
            _INNER: INNER_HOMOGLYPHS,
            _SEPARATOR: SEPARATORS,
        }
        for role, characters in (role_chars | {_SPACE: " "}).items():
            self._roles[list(map(ord, characters))] = role
        self._restored = PieceCache(self._decode_all, np.uint8)

    def decode(self, span: str) -> str:
        """Return the Viterbi path through a span's lattice, using n-gram contexts as states."""
        costs = self._costs.data
        symbols = self._symbols.data
        num_contexts = SYMBOLS ** (ORDER - 1)
        paths = {0: (0.0, None)}
        for pos in range(len(span)):
            next_paths = {}
            for candidate, edit_cost in _candidate_decodings(span, pos):
                for context, (cost, backpointer) in paths.items():
                    if candidate:
                        ngram = SYMBOLS * context + symbols[ord(candidate)]
                        cost = cost + costs[ngram]
                        backpointer = (backpointer, candidate)
                        context = (
                            ngram % num_contexts if ngram % SYMBOLS != BOUNDARY else 0
                        )
                    if (
                        context not in next_paths
                        or cost + edit_cost < next_paths[context][0]
                    ):
                        next_paths[context] = (cost + edit_cost, backpointer)
            paths = next_paths
        _, backpointer = paths[
            min(paths, key=lambda state: paths[state][0] + costs[SYMBOLS * state])
        ]
        reversed_chars = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def _decode_all(self, spans: pa.Array) -> RaggedArray:
        return RaggedArray.of_bytes(
            pa.array([self.decode(raw.decode()) for raw in spans.tolist()])
        )

    def _stretches(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of ambiguous words that contain at least one letter."""

        def is_between(mask: np.ndarray) -> np.ndarray:
            return np.roll(mask, 1) & np.roll(mask, -1)

        roles = self._roles.take(code_points)
        is_letter = roles == _LETTER
        is_inner = roles == _INNER
        in_word = is_letter | (roles == _LOOK_ALIKE)
        for _ in range(2):
            in_word |= is_inner & np.roll(in_word, -1)
        is_isolated = in_word & is_between(~in_word)
        is_gap = (roles == _SPACE) & is_between(is_isolated)
        in_word |= (roles == _SEPARATOR) & is_between(in_word)
        in_word |= is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2))
        ambiguous = np.flatnonzero(
            in_word & (~is_letter | (code_points == np.roll(code_points, 1)))
        )
        words = RaggedArray(is_letter, run_bounds(in_word))
        selected = np.unique(words.bounds.searchsorted(ambiguous, "right") - 1)
        letter_masks = words.take(selected)
        selected = selected[
            letter_masks.keep(np.flatnonzero(letter_masks.values)).lengths > 0
        ]
        return words.bounds[selected], words.bounds[selected + 1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        lines = _to_lowercase_lines(texts)
        code_points, byte_bounds = decode_code_points(lines)
        starts, ends = (
            byte_bounds[offsets] for offsets in self._stretches(code_points.values)
        )
        splits = np.unique(np.concatenate([lines.bounds, starts, ends]))
        segments = RaggedArray(lines.values, splits).as_binary()
        is_ambiguous = np.isin(splits[:-1], starts)
        restored = self._restored(segments.filter(is_ambiguous)).as_binary()
        segments = RaggedArray.of_bytes(
            pc.replace_with_mask(segments, is_ambiguous, restored)
        )
        restored_lines = segments.joined(splits.searchsorted(lines.bounds)).as_binary()
        return pc.binary_slice(restored_lines, 0, -1).cast(pa.string())


def deobfuscate(
    docs: DataFrame,
    deobfuscator: Deobfuscator,
    text: str = "text",
    output: str = "restored",
) -> DataFrame:
    """Add a column with the full text lowercased and deobfuscated. Nulls become empty strings."""
    return docs.withColumn(output, map_texts(docs, text, deobfuscator, "string"))
