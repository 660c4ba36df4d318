"""Vectorized byte pair encoding (BPE) merges over a batch of pieces.

In each round, every piece merges all occurrences of its lowest-ranked pair, and pieces with no
mergeable pair are removed from the batch. In a trained vocabulary a merge only creates pairs of
higher rank, so the result is the same as merging one occurrence at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from oddsmith.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

# Sentinel for a pair whose rank must be recomputed because one of its symbols changed.
_STALE = -1


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class BpeMerger:
    """Apply a vocabulary's rank-ordered ``merges``, using a hash table keyed by pairs of ``ids``."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        left, right, self._merged = np.array(triples, np.int32).reshape(-1, 3).T.copy()
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        self._unranked = len(merges)
        self._keys = np.append(_pair_keys(left, right), -1)
        self._mask = (1 << (8 * len(merges)).bit_length()) - 1
        slots = [self._unranked] * (self._mask + 1 + len(merges))
        for rank, slot in enumerate(self._home(self._keys[:-1]).tolist()):
            slots[slots.index(self._unranked, slot)] = rank
        self._slots = np.array(slots, np.int32)
        self._bridged = np.zeros((256, 256), bool)
        for first, second in merges:
            self._bridged[first[-1], second[0]] = True

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys).view(np.int64) & self._mask

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = self._home(keys)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (ranks != self._unranked) & (self._keys[ranks] != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._slots[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._unranked)
                & (self._keys[probed_ranks] != keys[collisions])
            ]
        return ranks

    def _sequences(self, pieces: RaggedArray) -> np.ndarray:
        """Split pieces between bytes that no merge joins, so long pieces need fewer rounds."""
        is_boundary = np.ones(len(pieces.values) + 1, bool)
        is_boundary[1:-1] = ~self._bridged[pieces.values[:-1], pieces.values[1:]]
        is_boundary[pieces.bounds] = True
        return np.flatnonzero(is_boundary)

    def __call__(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token IDs of each piece after applying all merges."""
        symbols = self._byte_ids.take(pieces.values)
        keep_mask = np.ones(len(symbols), bool)
        # Each symbol is stored at the offset of its first byte; the batch holds the active offsets.
        batch = RaggedArray(np.arange(len(symbols)), self._sequences(pieces))
        ranks, stale_idx = np.empty(len(symbols), np.int32), np.arange(len(symbols) - 1)
        while len(batch):
            ranks[stale_idx] = self._ranks(
                *(symbols[batch.values[idx]] for idx in (stale_idx, stale_idx + 1))
            )
            ranks[batch.bounds[1:] - 1] = self._unranked
            min_ranks = np.minimum.reduceat(ranks, batch.bounds[:-1])
            can_merge = min_ranks != self._unranked
            merge_idx = np.flatnonzero(
                ranks == batch.each(np.where(can_merge, min_ranks, -1))
            )
            # When a pair overlaps itself, as in "aaa", merge every other occurrence from the left.
            run_lengths = np.diff(run_bounds(merge_idx - np.arange(len(merge_idx))))
            merge_idx = merge_idx[
                concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            symbols[batch.values[merge_idx]] = self._merged[ranks[merge_idx]]
            keep_mask[batch.values[merge_idx + 1]] = False

            ranks[merge_idx] = ranks[merge_idx - 1] = _STALE
            active_idx = np.flatnonzero(batch.each(can_merge) & keep_mask[batch.values])
            batch, ranks = batch.keep(active_idx), ranks[active_idx]
            batch = RaggedArray(
                batch.values, lengths_to_bounds(batch.lengths[can_merge])
            )
            stale_idx = np.flatnonzero(ranks[:-1] == _STALE)
        return RaggedArray(symbols, pieces.bounds).keep(np.flatnonzero(keep_mask))
