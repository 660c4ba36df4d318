"""License detection by fuzzy matching of short notices.

Texts are split into words of digits, letters and non-ASCII characters, with ASCII letters
lowercased, so case, punctuation and line breaks do not count as edits. A notice that allows k edits
is split into k + 1 seeds, so every match contains at least one exact seed. An Aho-Corasick
automaton finds all seeds in one pass, and only the surrounding text is verified with the regex
library's fuzzy matching.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from oddsmith.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    RaggedArray,
    lengths_to_bounds,
    translate_bytes,
    word_spans,
)
from oddsmith.llm.columns import map_texts, expand_struct

CHARACTERS_PER_EDIT = 10
MAX_EDITS = 3
_SPAN_FIELDS = {
    "label": pa.string(),
    "phrase": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "word": pa.int64(),
    "edits": pa.int32(),
}
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(pa.struct(_SPAN_FIELDS))}
)


class Notice(NamedTuple):
    """A ``phrase`` that identifies a license. By default, allows one edit per ten characters."""

    label: str
    phrase: str
    max_edits: int | None = None


# The names of the three most common license families.
COMMON_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Additional names, identifiers and opening phrases of public licenses.
NOTICES = (
    *COMMON_NOTICES,
    Notice("mit", "permission is hereby granted, free of charge"),
    Notice("mit", "SPDX-License-Identifier: MIT", 1),
    Notice("apache", "apache.org/licenses/LICENSE-2.0"),
    Notice("apache", "SPDX-License-Identifier: Apache", 1),
    Notice("gpl", "GNU GPL"),
    Notice("gpl", "SPDX-License-Identifier: GPL", 0),
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("bsd", "BSD license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("bsd", "SPDX-License-Identifier: BSD", 0),
    Notice("isc", "ISC license"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "attribution-noncommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "attribution-noderivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "attribution-sharealike"),
    Notice("public-domain", "CC0 1.0"),
    Notice("public-domain", "released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)


class _WordBuffer:
    """The words of a batch of texts, joined into one ``line`` with a space around each word."""

    def __init__(self, texts: pa.Array):
        self.source = RaggedArray.of_bytes(pc.ascii_lower(texts))
        self.starts, self.ends = word_spans(self.source, ASCII_NON_ALPHANUMERIC)
        self.places = lengths_to_bounds(self.ends - self.starts.values + 1) + 1
        in_word = np.ones(self.places[-1], bool)
        in_word[self.places - 1] = False
        line = np.full(len(in_word), ord(" "), np.uint8)
        separators = translate_bytes(self.source.values, ASCII_NON_ALPHANUMERIC)
        line[in_word] = self.source.values[separators == 0]
        # Latin-1 decodes each byte to one character, which preserves offsets.
        self.line = str(line.data, "latin-1")
        self.text_places = self.places[self.starts.bounds]


class _NoticeMatcher:
    """Fuzzy matcher for a single notice, with one pattern per allowed edit distance."""

    def __init__(self, notice: Notice):
        self.label = notice.label
        self.phrase = _WordBuffer(pa.array([notice.phrase])).line[1:-1]
        default_max_edits = min(len(self.phrase) // CHARACTERS_PER_EDIT, MAX_EDITS)
        self.max_edits = (
            default_max_edits if notice.max_edits is None else notice.max_edits
        )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{notice} must have more characters than it allows edits")
        self._patterns = [
            regex.compile(rf"(?:{regex.escape(self.phrase)}){{e<={edits}}}")
            for edits in range(self.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and its end offset in the phrase."""
        num_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)
        ):
            yield self.phrase[start:end], end

    def verify(
        self, words: _WordBuffer, text_idx: int, offset: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, first word, last word) for whole-word matches starting near ``offset``."""
        tolerance, (text_start, text_end) = (
            self.max_edits,
            words.starts.bounds[text_idx : text_idx + 2],
        )

        def find_words_near(pos: int) -> range:
            return range(
                *words.places.searchsorted(
                    (pos - tolerance, pos + tolerance + 1)
                ).tolist()
            )

        for start in find_words_near(offset):
            for end in find_words_near(words.places[start] + len(self.phrase) + 1):
                if text_start <= start < end <= text_end:
                    candidate = words.line[words.places[start] : words.places[end] - 1]
                    if self._patterns[-1].fullmatch(candidate):
                        is_match = [
                            bool(pattern.fullmatch(candidate))
                            for pattern in self._patterns
                        ]
                        yield is_match.index(True), start, end - 1


def _best_matches(matches: set[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Yield a notice's exact matches, plus fuzzy matches that do not overlap a better match."""
    covered_words: set[int] = set()
    for edits, first, last in sorted(matches):
        if edits == 0 or covered_words.isdisjoint(range(first, last + 1)):
            covered_words.update(range(first, last + 1))
            yield edits, first, last


class NoticeFinder:
    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("Give at least one notice")
        self._searches = [_NoticeMatcher(notice) for notice in dict.fromkeys(notices)]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, matcher in enumerate(self._searches):
            for seed, end in matcher.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
        self._seeds.make_automaton()

    def _matches(self, words: _WordBuffer) -> dict[tuple[int, int], set]:
        """Return verified matches, keyed by (text index, notice index)."""
        candidates = {
            (
                int(words.text_places.searchsorted(last_pos, "right")) - 1,
                notice_idx,
                last_pos + 1 - seed_end,
            )
            for last_pos, seed_entries in self._seeds.iter(words.line, 1)
            for notice_idx, seed_end in seed_entries
        }
        matches = defaultdict(set)
        for text_idx, notice_idx, offset in candidates:
            matches[text_idx, notice_idx].update(
                self._searches[notice_idx].verify(words, text_idx, offset)
            )
        return matches

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _WordBuffer(texts)
        continuation_offsets = np.flatnonzero(words.source.values & 0xC0 == 0x80)
        spans = [[] for _ in range(len(texts))]
        for (text_idx, notice_idx), matches in self._matches(words).items():
            matcher = self._searches[notice_idx]
            phrase = matcher.phrase.encode("latin-1").decode()
            for edits, first, last in _best_matches(matches):
                byte_offsets = (
                    words.source.bounds[text_idx],
                    words.starts.values[first],
                    words.ends[last],
                )
                text_start, start, end = (
                    byte_offsets - continuation_offsets.searchsorted(byte_offsets)
                ).tolist()
                word_idx = first - words.starts.bounds[text_idx]
                span = (
                    matcher.label,
                    phrase,
                    start - text_start,
                    end - text_start,
                    word_idx,
                    edits,
                )
                spans[text_idx].append(span)
        sorted_spans = [
            sorted(text_spans, key=lambda span: (span[2:4], span))
            for text_spans in spans
        ]
        return pa.array(zip(words.starts.lengths.tolist(), sorted_spans), _RESULT_TYPE)


def distinct_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels of an array of spans."""
    return F.sort_array(F.array_distinct(spans["label"]))


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Scan each text and add ``n_words``, ``notices``, ``licenses`` and ``license_score`` columns.

    Each span in ``notices`` covers whole words. It holds the notice's ``label`` and ``phrase``,
    ``start`` and ``end`` offsets in code points, the index of its first ``word``, and ``edits``, the
    byte-level edit distance. The score is the fraction of unedited characters in the best span.
    Null or empty texts have no spans and score 0. Rows are scanned independently, without
    deduplication or a shuffle.

    When fuzzy matches of a notice overlap, the one with the fewest edits is kept, with ties going
    to the earliest. Long texts are not truncated, empty input produces empty output, and existing
    columns with the same name as an output column are overwritten.
    """
    spans = F.col("notices")
    similarities = F.transform(
        spans, lambda span: 1 - span.edits / F.octet_length(span.phrase)
    )
    scan_result = map_texts(
        docs, text_col, NoticeFinder(notices), from_arrow_type(_RESULT_TYPE)
    )
    return expand_struct(docs, scan_result).withColumns(
        {
            "licenses": distinct_labels(spans),
            "license_score": F.zeroifnull(F.array_max(similarities)),
        }
    )
