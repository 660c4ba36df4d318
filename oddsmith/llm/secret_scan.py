"""Finding and redacting secrets, in built-in functions only.

Three patterns find the well-known shapes. Beyond them, every long run of key characters is put to
a ``RandomnessModel``, and reported if a random source explains it far better than ordinary naming.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.llm.columns import let, clean_text_column, expand_struct
from oddsmith.llm.randomness import (
    ALPHABET_PATTERN,
    RandomnessModel,
    sample_corpus_words,
    generate_synthetic_samples,
    train_randomness_model,
)

SECRET_KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = SECRET_KINDS[:3]
MIN_ASSIGNED_LENGTH = 8
MIN_RANDOM_LENGTH = 16
# A random string must be likelier than an ordinary one by this many nats, and by this many more
# for each of its characters.
MIN_LOG_RATIO = 8.0
LOG_RATIO_PER_CHARACTER = 0.5
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PREFIX = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX + "[A-Za-z0-9+/_.=-]+"
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{32,}"
_CANDIDATE_PATTERN = (
    f"(?<!{ALPHABET_PATTERN}){ALPHABET_PATTERN}{{{MIN_RANDOM_LENGTH},}}"
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by doubling strides, in n log n steps."""

    def widen(so_far: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda own, at: F.when(at < stride, own).otherwise(
                combine(so_far[at - stride], own)
            ),
        )

    def scan(start: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(start) + 1).cast("int"))
        return F.aggregate(powers, start, widen)

    return let(values, scan)


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    passes: Callable[[Column], Column] = lambda secret: F.lit(True),
    secret_of: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """The spans of the leftmost, non-overlapping matches whose secret, at their end, ``passes``."""

    def span(match: Column, end: Column) -> Column:
        found = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("order"),
            end.alias("end"),
            (end - F.length(secret_of(match))).alias("secret_start"),
        )
        return F.when(passes(secret_of(match)), found)

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(F.zip_with(matches, _prefix_scan(lengths, add), span))
        any_passes = F.exists(matches, lambda match: passes(secret_of(match)))
        return F.when(any_passes, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    def looks_random(value: Column) -> Column:
        return model.log_ratio(
            value
        ) > MIN_LOG_RATIO + LOG_RATIO_PER_CHARACTER * F.length(value)

    spans = F.concat(
        _find_pattern_spans(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            passes=lambda value: F.length(value) >= MIN_ASSIGNED_LENGTH,
            secret_of=lambda match: F.regexp_replace(
                match, "^" + _ASSIGNMENT_PREFIX, ""
            ),
        ),
        _find_pattern_spans(text, "access", _ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", _HEX_PATTERN),
        _find_pattern_spans(text, "random", _CANDIDATE_PATTERN, looks_random),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span["order"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "secret_start")),
        ),
    )


def train_secret_model(
    docs: DataFrame, max_documents: int = 2000, text: str = "text"
) -> RandomnessModel:
    """Train on generated keys and identifiers, and on words of at most ``max_documents``."""
    own = sample_corpus_words(docs, max_documents, text)
    return train_randomness_model(
        generate_synthetic_samples(docs.sparkSession).union(own)
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, text: str = "text"
) -> DataFrame:
    """Add the ``secrets`` of each whole text, by ``start`` and then in the order of ``KINDS``.

    A span has a ``kind``, and a ``start`` and an exclusive ``end`` in code points. That of an
    assignment takes in the name; the value begins at ``secret_start``. Spans of different kinds may
    overlap. A null or empty text has none. Every row is scanned on its own, repeated or not.

    A very long text is taken whole, an empty table stays empty, and a column that is named like the
    result is replaced.
    """
    spans = let(clean_text_column(text), lambda whole: _find_secret_spans(whole, model))
    return expand_struct(docs, F.struct(spans.alias("secrets")))


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """A text with one placeholder for each group of touching spans, which are sorted by start."""

    def pieces(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder drops a leading byte order mark, so it is given one to drop.
            part = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def before(span: Column, at: Column) -> Column:
            reached = F.coalesce(F.get(reach, at - 1), F.lit(0))
            return F.when(
                (at == 0) | (span.start > reached), between(reached, span.start)
            )

        rest = between(F.element_at(reach, -1), F.length(text))
        return F.array_append(F.transform(spans, before), rest)

    # With four bytes for each code point, a cut does not have to walk the text from its start.
    reach = _prefix_scan(spans["end"], F.greatest)
    kept = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(reach, lambda ends: pieces(wide, ends)),
    )
    return F.array_join(kept, placeholder)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every secret by a placeholder. Texts without one, null included, stay as they are."""

    def redacted(whole: Column) -> Column:
        secrets = F.transform(
            _find_secret_spans(whole, model),
            lambda span: F.struct(
                span.secret_start.alias("start"), span.end.alias("end")
            ),
        )
        return let(
            F.sort_array(secrets),
            lambda spans: F.when(
                F.size(spans) > 0, _redact_spans(whole, spans, placeholder)
            ),
        )

    cleaned = F.coalesce(let(clean_text_column(text), redacted), column(text))
    return expand_struct(docs, F.struct(cleaned.alias(text)))
