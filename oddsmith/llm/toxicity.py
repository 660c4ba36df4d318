"""Toxicity scoring of deobfuscated text.

Each text is deobfuscated with a character language model trained on the whole corpus. Its distinct
words and word prefixes are the features ("cues") of a sparse logistic regression model. Weights are
constrained to be non-negative, so padding an insult with harmless text cannot lower its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.literals import column
from oddsmith.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    RaggedArray,
    lengths_to_bounds,
    find_sorted,
    hash_spans,
    iter_text_slices,
    word_spans,
)
from oddsmith.llm.columns import (
    bounded_sample,
    map_texts,
    struct_array,
    clean_text_column,
    expand_struct,
)
from oddsmith.llm.deobfuscation import Deobfuscator, deobfuscate, train_character_model
from oddsmith.sources.folders import stage

STEM_BYTES = (5, 7)
MAX_EXAMPLES = 50_000
# Feature selection thresholds: the toxic example count, and its z-score against the base rate.
MIN_TOXIC_EXAMPLES, MIN_SURPLUS = 2, 2.5
MAX_FEATURES = 2000
LASSO, RIDGE = 0.1, 0.02
SWEEPS, LONGEST_STEP = 25, 1.5


def _extract_features(deobfuscated: pa.Array) -> RaggedArray:
    """Hash each text's words and their ``STEM_BYTES`` prefixes. A repeat also emits hash + 1."""
    texts = RaggedArray.of_bytes(deobfuscated)
    starts, ends = word_spans(texts, ASCII_NON_ALPHANUMERIC)
    hashes = np.zeros((len(ends), 1 + len(STEM_BYTES)), np.uint64)
    hashes[:, 0] = hash_spans(texts.values, starts.values, ends)
    for col_idx, length in enumerate(STEM_BYTES, 1):
        long_words = np.flatnonzero(ends - starts.values >= length)
        stem_starts = starts.values[long_words]
        hashes[long_words, col_idx] = ~hash_spans(
            texts.values, stem_starts, stem_starts + length
        )
    features = RaggedArray(
        (hashes.ravel() << 1).view(np.int64), hashes.shape[1] * starts.bounds
    )
    features = features.keep(np.flatnonzero(features.values)).sorted()
    features.values += ~features.is_first()
    return features.keep(np.flatnonzero(features.is_first()))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class ToxicityModel(NamedTuple):
    """Sorted feature hashes (``cues``), their ``weights``, and the deobfuscator applied first."""

    restorer: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        indices = _known(_extract_features(self.restorer(texts)), self.cues)
        rows = indices.each(np.arange(len(indices)))
        margins = self.intercept + np.bincount(
            rows, self.weights[indices.values], len(indices)
        )
        return struct_array(score=_sigmoid(margins), n_cues=indices.lengths)


def _known(features: RaggedArray, vocab: np.ndarray) -> RaggedArray:
    """Map each text's features to indices into the sorted ``vocab``, dropping unknown ones."""
    positions, indices = find_sorted(vocab, features.values)
    return RaggedArray(indices.astype(np.int16), features.keep(positions).bounds)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["restored"].filter(pc.equal(batch["toxic"], is_toxic))
            if chunks := [
                _extract_features(texts[part]).values
                for part in iter_text_slices(texts)
            ]:
                features, counts = np.unique(np.concatenate(chunks), return_counts=True)
                yield pa.record_batch(
                    {"cue": features, "examples": counts, "toxic": counts * is_toxic}
                )


def _select_features(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Return up to ``MAX_FEATURES`` features, by descending z-score of their toxic count."""
    stddev = F.sqrt((F.col("examples") + 2) * base_rate * (1 - base_rate))
    return (
        examples.mapInArrow(_count_features, "cue long, examples long, toxic long")
        .groupBy("cue")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "surplus", (F.col("toxic") - base_rate * F.col("examples")) / stddev
        )
        .filter(
            (F.col("toxic") >= MIN_TOXIC_EXAMPLES) & (F.col("surplus") >= MIN_SURPLUS)
        )
        .orderBy(F.desc("surplus"), "cue")
        .limit(MAX_FEATURES)
        .toArrow()["cue"]
        .to_numpy()
    )


def _collect_training_sample(
    examples: DataFrame, vocab: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Collect the bounded sample's feature indices and labels in a deterministic order."""

    def to_indices(texts: pa.Array) -> pa.Array:
        return _known(_extract_features(texts), vocab).as_lists()

    indices = map_texts(examples, "restored", to_indices, "array<smallint>").alias(
        "known"
    )
    table = examples.select(
        F.xxhash64("restored").alias("order"), indices, "toxic"
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("toxic", "ascending")])
    return RaggedArray.of_lists(table["known"]), table["toxic"].to_numpy()


def _fit_nonnegative_logistic(
    features: RaggedArray, labels: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative elastic net logistic regression by coordinate descent in ``order``."""
    rows = features.each(np.arange(len(features), dtype=np.int32))[
        features.values.argsort(kind="stable")
    ]
    rows_by_feature = RaggedArray(
        rows, lengths_to_bounds(np.bincount(features.values, minlength=len(order)))
    )
    intercept = math.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    weights, margins = np.zeros(len(order)), np.full(len(labels), intercept)

    def newton_step(row_idx: np.ndarray | slice, penalty_grad: float) -> float:
        probs = _sigmoid(margins[row_idx])
        step = ((labels[row_idx] - probs).sum() - penalty_grad) / (
            probs @ (1 - probs) + RIDGE
        )
        return min(max(step, -LONGEST_STEP), LONGEST_STEP)

    for _ in range(SWEEPS if len(order) else 0):
        for j in order.tolist():
            delta = max(
                newton_step(rows_by_feature[j], LASSO + RIDGE * weights[j]), -weights[j]
            )
            weights[j] += delta
            margins[rows_by_feature[j]] += delta
        delta = newton_step(slice(None), 0.0)
        intercept += delta
        margins += delta
    return weights, float(intercept)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the classifier to 0/1 ``labels``.

    The fit uses a deterministic sample of at most ``max_examples`` labels. Texts are deduplicated,
    and a text counts as toxic if any of its labels is. Rows with a null key or label are dropped.
    Unless both classes are present, no features are selected and every text is scored at the
    smoothed base rate.
    """
    deobfuscator = Deobfuscator(train_character_model(docs, text))
    is_toxic = (column(label).cast("int") == 1).alias("toxic")
    valid_labels = labels.select(column(key).alias("key"), is_toxic).dropna()
    labelled = (
        docs.select(column(key).alias("key"), clean_text_column(text).alias("text"))
        .join(F.broadcast(bounded_sample(valid_labels, max_examples)), "key")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = stage(
        deobfuscate(labelled, deobfuscator).drop("text"), "toxicity-examples"
    )
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    ranked_features = _select_features(examples, (n_toxic + 0.5) / (n_examples + 1))
    vocab, update_order = np.unique(ranked_features, return_inverse=True)
    weights, intercept = _fit_nonnegative_logistic(
        *_collect_training_sample(examples, vocab), update_order
    )
    return ToxicityModel(
        deobfuscator, vocab[weights > 0], weights[weights > 0], intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``n_cues``, the number of matched features.

    Null or empty text matches no features and gets the minimum score. Rows are scored
    independently.

    Long texts are not truncated, empty input gives empty output, and existing columns with the
    output names are overwritten.
    """
    return expand_struct(
        docs, map_texts(docs, text, model, "score double, n_cues bigint")
    )
