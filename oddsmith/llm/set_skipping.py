"""Task-local set similarity search with the two skipping techniques of Wang et al. (2017).

Index-level skipping: each token's posting list is split into blocks of equal-sized sets, sorted by
the token's position. Once too few tokens remain after that position, the rest of the block is
skipped.

Answer-level skipping: a query set that is very similar to the previously searched one reuses its
results. The earlier search is relaxed to cover both, and the overlaps are updated incrementally
from the few tokens that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from oddsmith.llm.arrays import RaggedArray, find_sorted, concat_ranges, run_bounds


class _SetDelta(NamedTuple):
    """A set stored as a diff against its group's leader, whose search results it reuses."""

    row: int
    size: int
    added: np.ndarray
    removed: np.ndarray


def _group_similar_sets(
    sets: RaggedArray, sizes: np.ndarray, threshold: Fraction
) -> Iterator[list[_SetDelta]]:
    """Group consecutive similar sets so that any member's match shares a token with the first."""
    group: list[_SetDelta] = []
    for row, (tokens, size) in enumerate(zip(sets, sizes.tolist())):
        if group:
            leader = sets[group[0].row]
            token_idx, leader_idx = find_sorted(leader, tokens)
            if len(tokens) + len(leader) - 2 * len(token_idx) < threshold * size:
                group.append(
                    _SetDelta(
                        row,
                        size,
                        np.delete(tokens, token_idx),
                        np.delete(leader, leader_idx),
                    )
                )
                continue
            yield group
        group = [_SetDelta(row, size, tokens[:0], tokens[:0])]
    if group:
        yield group


class BlockIndex:
    """An inverted index over sets of sorted tokens.

    A set's size may exceed its token count, because tokens unique to that set can be omitted.
    """

    def __init__(self, sets: RaggedArray, sizes: np.ndarray, threshold: Fraction):
        self._sets = sets
        self._sizes = sizes
        self._threshold = threshold
        # Two sets match if _per_overlap * overlap >= _per_size * (size + other size).
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        set_ids = sets.each(np.arange(len(sets)))
        suffix_lengths = sets.each(sets.lengths) - sets.positions()
        order = np.lexsort(((sizes[set_ids] << 32) - suffix_lengths, sets.values))
        tokens = sets.values[order]
        set_ids = set_ids[order]
        self._blocks = RaggedArray(set_ids, run_bounds(tokens, sizes[set_ids]))
        block_starts = self._blocks.bounds[:-1]
        block_ids = np.arange(len(self._blocks))
        self._block_sizes = sizes[set_ids[block_starts]]
        self._skip_keys = self._blocks.each(block_ids << 32) - suffix_lengths[order]
        self._token_blocks = RaggedArray(block_ids, run_bounds(tokens[block_starts]))
        self._lists = self._blocks.joined(self._token_blocks.bounds)
        self._tokens = tokens[self._lists.bounds[:-1]]

    def _search(
        self, tokens: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find sets whose weighted overlap is at least ``min_score`` plus their weighted size."""
        positions, list_ids = find_sorted(self._tokens, tokens)
        blocks = self._token_blocks.take(list_ids)
        min_overlaps = -(
            (min_score + self._per_size * self._block_sizes[blocks.values])
            // -self._per_overlap
        )
        reachable = min_overlaps <= blocks.each(len(tokens) - positions)
        block_ids = blocks.values[reachable]
        min_overlaps = np.maximum(min_overlaps[reachable], 1)
        starts = self._blocks.bounds[block_ids]
        ends = self._skip_keys.searchsorted((block_ids << 32) - min_overlaps, "right")
        candidates = np.unique(
            self._blocks.values[concat_ranges(starts, ends - starts)]
        )
        candidate_sets = self._sets.take(candidates)
        overlaps = candidate_sets.keep(
            find_sorted(tokens, candidate_sets.values)[0]
        ).lengths
        is_match = (
            self._per_overlap * overlaps
            >= min_score + self._per_size * self._sizes[candidates]
        )
        return candidates[is_match], overlaps[is_match]

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        return self._lists.take(find_sorted(self._tokens, tokens)[1]).values

    def partners(self, sets: RaggedArray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield exactly the indexed sets that meet the similarity threshold for each query set.

        Similar query sets should be adjacent so that they can share a search.
        """
        slots = np.zeros(len(self._sets), np.int64)
        for group in _group_similar_sets(sets, sizes, self._threshold):
            min_score = min(
                self._per_size * m.size - self._per_overlap * len(m.added)
                for m in group
            )
            candidates, leader_overlaps = self._search(sets[group[0].row], min_score)
            slots[candidates] = np.arange(1, len(candidates) + 1)
            for member in group:
                overlaps = leader_overlaps.copy()
                for sign, tokens in ((1, member.added), (-1, member.removed)):
                    if len(tokens) and len(candidates):
                        hits = np.bincount(
                            slots[self._holders(tokens)], minlength=len(candidates) + 1
                        )
                        overlaps += sign * hits[1:]
                size_sums = member.size + self._sizes[candidates]
                yield candidates[
                    self._per_overlap * overlaps >= self._per_size * size_sums
                ]
            slots[candidates] = 0
