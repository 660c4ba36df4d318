"""I-Match fingerprints over randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency lies within a band, so neither stop
words nor rare noise affect a fingerprint. A signature hashes a text's sorted, distinct terms within
one random subset of the lexicon. The subsets shrink geometrically: large ones match only for near
duplicates, while small ones tolerate larger edits, so the fraction of equal signatures measures
similarity.

A term is a lowercased run of digits, letters and non-ASCII characters, stored as a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    RaggedArray,
    find_sorted,
    hash_rows,
    hash_words,
    mix64,
    iter_text_slices,
)
from oddsmith.llm.columns import map_texts, temp_column_name, clean_text_column
from oddsmith.operators.joins import lookup
from oddsmith.session import shuffle_cleanup
from oddsmith.sources.folders import stage

# Document frequencies from 1 in 10 to 1 in 20,000. This bounds the lexicon at 20,000 times the
# distinct terms of an average document, regardless of corpus size.
IDF_BAND = (math.log(10), math.log(20_000))
NUM_SIGNATURES = 48
# The subset size halves every this many signatures. The first subset is the whole lexicon.
SIGNATURES_PER_HALVING = 5
# Texts with fewer lexicon terms would cause false matches, so all of their terms are used instead.
MIN_TERMS = 5
BROADCAST_TERMS = 8_000_000


def _hash_distinct_terms(texts: pa.Array) -> RaggedArray:
    words = hash_words(
        RaggedArray.of_bytes(pc.utf8_lower(texts)), ASCII_NON_ALPHANUMERIC
    )
    return RaggedArray(words.values.view(np.int64), words.bounds).distinct()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            _hash_distinct_terms(batch["text"][text_slice]).values
            for text_slice in iter_text_slices(batch["text"])
        ]
        terms, doc_counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"term": terms, "documents": doc_counts})


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, text: str = "text"
) -> DataFrame:
    """Stage and return each ``term`` whose ``idf``, ln(rows / rows with the term), is in the band.

    All rows count, including duplicates and rows without text. An empty table yields no terms.
    """
    lexicon = (
        docs.select(clean_text_column(text).alias("text"))
        .mapInArrow(_count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.log(docs.count() / F.sum("documents")).alias("idf"))
        .filter(F.col("idf").between(*idf_band))
    )
    with shuffle_cleanup(docs.sparkSession):
        return stage(lexicon, "lexicon")


def _compute_signatures(
    terms: RaggedArray, lexicon_indices: np.ndarray, seed: int
) -> pa.Array:
    """Compute signatures from sorted terms, given the indices of those found in the lexicon."""
    is_selected = terms.each(terms.keep(lexicon_indices).lengths < MIN_TERMS)
    is_selected[lexicon_indices] = True
    selected = RaggedArray(terms.values.view(np.uint64), terms.bounds).keep(
        np.flatnonzero(is_selected)
    )
    signatures = np.empty((len(terms), NUM_SIGNATURES), np.int64)
    for i, multiplier in enumerate(
        mix64(np.arange(NUM_SIGNATURES) + NUM_SIGNATURES * seed + 1) | 1
    ):
        max_hash = int(2 ** (64 - i / SIGNATURES_PER_HALVING)) - 1
        subset = selected.keep(np.flatnonzero(selected.values * multiplier <= max_hash))
        signatures[:, i] = hash_rows(subset).view(np.int64)
    return RaggedArray(
        signatures.ravel(), NUM_SIGNATURES * np.arange(len(terms) + 1)
    ).as_lists()


def _compute_text_signatures(
    texts: pa.Array, lexicon: np.ndarray, seed: int
) -> pa.Array:
    terms = _hash_distinct_terms(texts)
    return _compute_signatures(terms, find_sorted(lexicon, terms.values)[0], seed)


def _add_signatures_by_join(
    docs: DataFrame, lexicon: DataFrame, text: str, output: str, seed: int
) -> DataFrame:
    """Add signatures, computed once per distinct text, for a lexicon too large to broadcast."""

    @F.arrow_udf("array<bigint>")
    def signatures_udf(terms: pa.Array, in_lexicon: pa.Array) -> pa.Array:
        mask = in_lexicon.flatten().to_numpy(zero_copy_only=False)
        return _compute_signatures(
            RaggedArray.of_lists(terms), np.flatnonzero(mask), seed
        )

    digest_col = temp_column_name()
    signatures_col = temp_column_name()
    keyed = docs.withColumn(digest_col, F.unhex(F.md5(clean_text_column(text))))
    term_hashes = map_texts(
        docs,
        text,
        lambda texts: _hash_distinct_terms(texts).as_lists(),
        "array<bigint>",
    )
    texts = keyed.select(digest_col, term_hashes.alias("terms")).dropDuplicates(
        [digest_col]
    )
    postings = stage(texts, "terms").select(
        digest_col, F.explode("terms").alias("term")
    )
    flagged_terms = F.sort_array(
        F.collect_list(F.struct("term", F.isnotnull("idf").alias("known")))
    )
    signatures = (
        lookup(postings, lexicon, ["term"])
        .groupBy(digest_col)
        .agg(flagged_terms.alias("terms"))
        .select(
            digest_col,
            signatures_udf("terms.term", "terms.known").alias(signatures_col),
        )
    )
    zero_filled = F.coalesce(
        signatures_col, F.array_repeat(F.lit(0).cast("bigint"), NUM_SIGNATURES)
    )
    return (
        lookup(keyed, signatures, [digest_col])
        .withColumn(output, zero_filled)
        .drop(digest_col, signatures_col)
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    output: str = "signatures",
    seed: int = 0,
) -> DataFrame:
    """Add ``NUM_SIGNATURES`` signatures per text; a subset containing none of its terms yields 0.

    Equal texts get equal signatures, and null or empty texts get all zeros. All rows are preserved.
    Lexicons of up to ``BROADCAST_TERMS`` are broadcast and larger ones joined, with equal results.

    Long texts are not truncated, an empty table yields an empty result, and an existing column with
    the ``output`` name is replaced.
    """
    if lexicon.count() > BROADCAST_TERMS:
        return _add_signatures_by_join(docs, lexicon, text, output, seed)
    terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    signature_func = partial(_compute_text_signatures, lexicon=terms, seed=seed)
    return docs.withColumn(
        output, map_texts(docs, text, signature_func, "array<bigint>")
    )


def signature_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of equal signatures, ignoring pairs of zeros, or 1 if no pairs remain."""
    comparisons = F.zip_with(
        first, second, lambda a, b: F.when((a != 0) | (b != 0), a == b)
    )
    matches = F.array_compact(comparisons)
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches)),
        F.lit(1.0),
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format signatures as a hyphen-separated string of hexadecimal numbers."""
    return F.lower(F.array_join(F.transform(signatures, lambda x: F.hex(x)), "-"))
