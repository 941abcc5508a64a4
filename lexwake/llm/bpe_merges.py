"""Vectorised byte-pair merging of batches of words, on contiguous arrays of parts and ranks."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from lexwake.llm.batches import lengths_to_offsets

SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules, given as ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._rank_of = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``_NO_MERGE`` if it has no merge rule."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, _NO_MERGE, indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def merge(
        self, parts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge per-byte ids, split into words by ``offsets``; return token ids and new offsets.

        Each part is stored at the index of its first byte. A merge overwrites the left part and
        marks the right one inactive; the parts that remain active are the output tokens.
        """
        parts = parts.astype(np.int32)
        is_active = np.ones(len(parts), bool)
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(parts, is_active, offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            span = slice(offsets[word_index], offsets[word_index + 1])
            parts[span], is_active[span] = self._merge_long(parts[span].tolist())
        return parts[is_active], lengths_to_offsets(is_active)[offsets]

    def _merge_short(
        self,
        parts: np.ndarray,
        is_active: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge short words in place, using one row of part boundaries and pair ranks per word.

        Each step finds every row's lowest rank, removes that boundary and recomputes the two
        adjacent ranks. The rows shrink by one column, and words of the new length are appended.
        """
        max_length = int(lengths.max(initial=1))
        bounds = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            new_bounds = (starts[lengths == width, None] + np.arange(width)).astype(
                np.int32
            )
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [ranks, self.ranks(parts[new_bounds[:, :-1]], parts[new_bounds[:, 1:]])]
            )

            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            bounds, ranks, pos, min_rank = (
                x[min_rank != _NO_MERGE] for x in (bounds, ranks, pos, min_rank)
            )
            rows = np.arange(len(pos))
            parts[bounds[rows, pos]] = self.merged[min_rank]
            is_active[bounds[rows, pos + 1]] = False

            is_before = np.arange(width - 1) <= pos[:, None]
            bounds = np.where(is_before, bounds[:, :-1], bounds[:, 1:])
            ranks = np.where(is_before[:, 1:], ranks[:, :-1], ranks[:, 1:])
            for neighbour in (pos - 1, pos):
                in_range = (neighbour >= 0) & (neighbour < width - 2)
                row, pair = rows[in_range], neighbour[in_range]
                left = parts[bounds[row, pair]]
                right = parts[bounds[row, pair + 1]]
                ranks[row, pair] = self.ranks(left, right)

    def _merge_long(self, parts: list[int]) -> tuple[list[int], list[bool]]:
        """Merge one long word using a min-heap, since repeated scans would take quadratic time."""
        size = len(parts)
        is_active = [True] * size
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(left: int) -> int | None:
            if left < 0 or not is_active[left] or next_pos[left] == size:
                return None
            return self._rank_of.get(parts[left] << 32 | parts[next_pos[left]])

        heap = sorted(
            (rank, pos) for pos in range(size) if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            parts[pos], is_active[next_pos[pos]] = int(self.merged[rank]), False
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return parts, is_active
