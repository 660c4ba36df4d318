"""Word shingle sets of a corpus, pruned to what a similarity join needs.

A shingle is a 58-bit hash and a set is identified by a 64-bit content hash, so duplicate texts map
to one set. Each shingle is shuffled to the task that counts it and is returned only if another set
also contains it, as a ``token`` whose top bits hold its frequency tier. Sorting tokens therefore
puts rare ones first. Shingles are shuffled in packed form, one row per batch and target bucket.

Most texts have no near-duplicate, and a subset of their shingles is enough to prove it. A prefilter
therefore first counts only the shingles with low hashes, and drops any set that has more unshared
ones than the similarity threshold allows. Only the remaining sets are counted in full, using one
representative text each.

Very frequent shingles would skew the shuffle. They are detected up front by sampling and salted
across all tasks. Sampling affects only work distribution and token order, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.arrays import (
    ASCII_WHITE_SPACE,
    SLICE_BYTES,
    RaggedArray,
    lengths_to_bounds,
    find_sorted,
    hash_rows,
    hash_words,
    mix64,
    concat_ranges,
    run_bounds,
    iter_text_slices,
)
from oddsmith.llm.columns import (
    map_texts,
    broadcast_object,
    struct_array,
    expand_struct,
)
from oddsmith.operators.joins import lookup
from oddsmith.session import get_shuffle_partitions
from oddsmith.sources.folders import stage

HASH_BITS = 58
BUCKET_SHINGLES = 2_000_000
# The prefilter covers the fraction of shingles a matching set may leave unshared, plus this margin.
PREFILTER_MARGIN = Fraction(15, 100)
# Each shingle of a set is sampled with probability 1 / LOTTERY_ODDS. Must be a power of two.
LOTTERY_ODDS = 256
MIN_SAMPLE_HITS = 4
MAX_FREQUENT_SHINGLES = 1_000_000
_PACKED_SCHEMA = "bucket long, shingles binary, owners binary"
_SET_SCHEMA = "set_id long, size long, copies long"


def _shingle_sets(texts: pa.Array, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's sorted, distinct shingles and its set id.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts)), ASCII_WHITE_SPACE)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = lengths_to_bounds(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    shingles = hashes[concat_ranges(starts[:-1], counts)] >> (64 - HASH_BITS)
    sets = RaggedArray(shingles, lengths_to_bounds(counts)).distinct()
    return RaggedArray(sets.values.view(np.int64), sets.bounds), hash_rows(sets).view(
        np.int64
    )


def _prefilter_hash_limit(threshold: Fraction) -> int:
    return int((1 - threshold + PREFILTER_MARGIN) * (1 << HASH_BITS))


def summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Replace ``text`` with its ``set_id`` (null if empty), ``n_shingles``, the number of shingles
    the prefilter covers (``screened``), and a sample for frequency estimation (``winners``).
    """

    def summarize(batch: pa.Array) -> pa.Array:
        sets, ids = _shingle_sets(batch, width)
        sample_keys = (sets.values ^ sets.each(ids)) & (LOTTERY_ODDS - 1)
        sampled = sets.keep(np.flatnonzero(sample_keys == 0))
        return struct_array(
            set_id=pa.array(ids, mask=sets.lengths == 0),
            n_shingles=sets.lengths,
            screened=sets.keep(
                np.flatnonzero(sets.values < _prefilter_hash_limit(threshold))
            ).lengths,
            winners=sampled.as_lists(),
        )

    schema = "set_id long, n_shingles long, screened long, winners array<long>"
    return expand_struct(texts, map_texts(texts, "text", summarize, schema)).drop(
        "text"
    )


class _FrequentShingles(NamedTuple):
    """Very frequent shingles in ascending order, with their estimated document frequencies."""

    shingles: np.ndarray
    holders: np.ndarray


def _find_frequent_shingles(summaries: DataFrame, n_sampled: int) -> _FrequentShingles:
    """Find the most frequent shingles in the sample.

    Each must make up at least 1 / ``MAX_FREQUENT_SHINGLES`` of it, which bounds the result size.
    """
    counts = (
        summaries.select(F.explode("winners").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent = counts.filter(
        F.col("count") >= max(MIN_SAMPLE_HITS, n_sampled / MAX_FREQUENT_SHINGLES)
    ).toArrow()
    frequent = frequent.sort_by("shingle")
    return _FrequentShingles(
        frequent["shingle"].to_numpy(), LOTTERY_ODDS * frequent["count"].to_numpy()
    )


def _pack_postings(
    shingles: np.ndarray, owners: np.ndarray, by: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (by % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "shingles": RaggedArray(shingles[order], bounds)
            .as_binary()
            .cast(pa.binary()),
            "owners": RaggedArray(owners[order], bounds).as_binary().cast(pa.binary()),
        }
    )


def _unpack_postings(table: pa.Table) -> Iterator[np.ndarray]:
    for name in ("shingles", "owners"):
        yield RaggedArray.of_bytes(table[name].combine_chunks(), np.int64).values


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hash_limit: int,
    common: _FrequentShingles,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Emit bucketed postings for the shingles below ``hash_limit`` in a task's distinct sets."""
    seen_ids: set[int] = set()

    def build_new_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets, ids = _shingle_sets(texts, width)
        new_rows = {
            set_id: row
            for row, set_id in enumerate(ids.tolist())
            if set_id not in seen_ids
        }
        seen_ids.update(new_rows)
        rows = np.fromiter(new_rows.values(), np.int64)
        selected = sets.keep(np.flatnonzero(sets.values < hash_limit)).take(rows)
        return selected.values, selected.each(ids[rows])

    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 8 * SLICE_BYTES):
            texts = batch["text"][chunk]
            postings = [
                build_new_postings(texts[part]) for part in iter_text_slices(texts)
            ]
            shingles, owners = map(np.concatenate, zip(*postings))
            partition_keys = shingles.copy()
            skewed_idx = find_sorted(common.shingles, shingles)[0]
            partition_keys[skewed_idx] ^= owners[skewed_idx]
            yield _pack_postings(shingles, owners, partition_keys, n_buckets)


def _find_shared_tokens(
    table: pa.Table, common: _FrequentShingles, n_buckets: int
) -> pa.Table:
    """Convert shingles that occur in multiple sets to tokens, bucketed by set id."""

    def get_frequencies(sorted_shingles: np.ndarray) -> np.ndarray:
        run_lengths = np.diff(run_bounds(sorted_shingles))
        counts = run_lengths.repeat(run_lengths)
        positions, common_idx = find_sorted(common.shingles, sorted_shingles)
        counts[positions] = common.holders[common_idx]
        return counts

    shingles, owners = _unpack_postings(table)
    rows = np.argsort(shingles)
    rows = rows[get_frequencies(shingles[rows]) > 1]
    # Deduplicate postings: copies of a text in different tasks each emit the same set.
    rows = rows[np.lexsort((owners[rows], shingles[rows]))]
    rows = rows[run_bounds(shingles[rows], owners[rows])[:-1]]
    tiers = np.minimum(np.log2(get_frequencies(shingles[rows])).astype(np.int64), 31)
    rows, tiers = rows[tiers > 0], tiers[tiers > 0]
    tokens = tiers << HASH_BITS | shingles[rows]
    return pa.table(_pack_postings(tokens, owners[rows], owners[rows], n_buckets))


def _group_tokens_by_set(set_stats: pa.Table, postings: pa.Table) -> RaggedArray:
    """Return the tokens in ``postings`` for each set in ``set_stats``."""
    tokens, owners = _unpack_postings(postings)
    order = np.argsort(owners)
    owners = owners[order]
    ids = set_stats["set_id"].to_numpy()
    starts = owners.searchsorted(ids)
    lengths = owners.searchsorted(ids, "right") - starts
    return RaggedArray(
        tokens[order[concat_ranges(starts, lengths)]], lengths_to_bounds(lengths)
    )


def _min_overlaps(set_stats: pa.Table, threshold: Fraction) -> np.ndarray:
    return -(
        set_stats["size"].to_numpy() * threshold.numerator // -threshold.denominator
    )


def _apply_prefilter(
    postings: pa.Table, set_stats: pa.Table, threshold: Fraction
) -> pa.Table:
    unshared = (
        set_stats["screened"].to_numpy()
        - _group_tokens_by_set(set_stats, postings).lengths
    )
    is_candidate = set_stats["size"].to_numpy() - unshared >= _min_overlaps(
        set_stats, threshold
    )
    return set_stats.select(["set_id", "size", "copies", "row_hash"]).filter(
        is_candidate
    )


def _build_linkable_sets(
    postings: pa.Table, set_stats: pa.Table, threshold: Fraction
) -> pa.Table:
    sets = _group_tokens_by_set(set_stats, postings)
    min_overlaps = _min_overlaps(set_stats, threshold)
    rows = np.flatnonzero(sets.lengths >= min_overlaps)
    sets = sets.take(rows).distinct()
    min_overlaps = min_overlaps[rows]
    tiers = sets.values[sets.bounds[1:] - min_overlaps] >> HASH_BITS
    n_rarer = sets.keep(
        np.flatnonzero(sets.values >> HASH_BITS < sets.each(tiers))
    ).lengths
    return pa.table(
        {
            **{
                name: set_stats[name].take(rows)
                for name in ("set_id", "size", "copies")
            },
            "tokens": sets.as_lists(),
            "weight": sets.lengths,
            "prefix": sets.lengths - min_overlaps + 1,
            "family": sets.values[sets.bounds[:-1] + n_rarer],
        }
    )


def linkable_sets(
    texts: DataFrame,
    summaries: DataFrame,
    sets: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``sets`` with enough shared shingles to possibly meet the similarity threshold.

    Input sets have ``set_id``, ``size``, ``copies``, the ``screened`` shingle count and the
    ``row_hash`` of a representative text. The output keeps the first three and adds the sorted
    ``tokens`` and their count, ``weight``. Matching sets share at least one of their first
    ``prefix`` tokens. ``family`` is the first token of the frequency tier in which that prefix
    ends. It acts as a MinHash of the shingles a set shares with its near-duplicates, so most of
    them have the same value.
    """
    spark = texts.sparkSession
    n_screened, n_sampled = summaries.agg(
        F.sum("screened"), F.sum(F.size("winners"))
    ).first()
    common = broadcast_object(spark, _find_frequent_shingles(summaries, n_sampled or 0))

    def cogroup_tokens(
        set_stats: DataFrame,
        set_texts: DataFrame,
        hash_limit: int,
        shingles: int | None,
    ):
        n_buckets = max(
            get_shuffle_partitions(spark), (shingles or 0) // BUCKET_SHINGLES
        )
        return (
            set_texts.select("text")
            .mapInArrow(
                lambda batches: _emit_postings(
                    batches, width, hash_limit, common.value, n_buckets
                ),
                _PACKED_SCHEMA,
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda table: _find_shared_tokens(table, common.value, n_buckets),
                _PACKED_SCHEMA,
            )
            .groupBy("bucket")
            .cogroup(
                set_stats.withColumn(
                    "bucket", F.pmod("set_id", F.lit(n_buckets))
                ).groupBy("bucket")
            )
        )

    prefiltered = cogroup_tokens(
        sets, texts, _prefilter_hash_limit(threshold), n_screened
    ).applyInArrow(
        lambda postings, set_stats: _apply_prefilter(postings, set_stats, threshold),
        f"{_SET_SCHEMA}, row_hash long",
    )
    candidates = stage(prefiltered, "screened-sets")
    n_sets, n_shingles = candidates.agg(F.count("*"), F.sum("size")).first()
    joined = lookup(
        texts,
        candidates.select("row_hash", "set_id"),
        ["row_hash"],
        n_sets,
        like=summaries,
    )
    candidate_texts = joined.dropna(subset="set_id")
    linkable = cogroup_tokens(
        candidates, candidate_texts, 1 << HASH_BITS, n_shingles
    ).applyInArrow(
        lambda postings, set_stats: _build_linkable_sets(
            postings, set_stats, threshold
        ),
        f"{_SET_SCHEMA}, tokens array<long>, weight long, prefix long, family long",
    )
    return stage(linkable, "linkable-sets")
