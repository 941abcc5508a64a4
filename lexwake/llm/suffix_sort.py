"""Suffix sorting by fixed-length prefix, using polynomial prefix hashes for comparisons."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexwake.llm.batches import find_run_bounds

HASH_BASE = 0x9E3779B97F4A7C15

_VERIFY_BATCH_SIZE = 16_384


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo 2**64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class HashedText:
    """A byte array with precomputed prefix hashes for constant-time substring hashing.

    A *window* is the first ``depth`` bytes of a suffix, identified by its start offset.
    """

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE) -> None:
        self.data, self.depth = data, depth
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers(base, len(data) + 1)[1:], out=self._prefix[1:])
        self._unshift = _powers(pow(base, -1, 2**64), len(data))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the ``length`` bytes at each start offset."""
        return (self._prefix[starts + length] - self._prefix[starts]) * self._unshift[
            starts
        ]

    def anchors(self, length: int) -> np.ndarray:
        """Return the start of each window's leftmost minimum-hash substring of ``length`` bytes.

        The choice depends only on the window, so equal windows have equal anchors at equal offsets.
        """
        packed_keys = self._prefix[length:] - self._prefix[:-length]
        packed_keys *= self._unshift[: len(packed_keys)]
        packed_keys &= np.uint64(0xFFFFFFFF << 32)
        packed_keys |= np.arange(len(packed_keys), dtype=np.uint64)
        n_covered = 1
        n_candidates = self.depth - length + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
            n_covered += step
        return packed_keys.astype(np.uint32)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each window pair's longest common prefix length, by binary search on hashes."""
        lcp = np.full(len(left), self.depth)
        mismatches = np.flatnonzero(
            self.hashes(left, self.depth) != self.hashes(right, self.depth)
        )
        left, right = left[mismatches], right[mismatches]
        left_scale = self._unshift[left]
        right_scale = self._unshift[right]
        start_diff = self._prefix[left] * left_scale - self._prefix[right] * right_scale
        matched_len = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            probe = np.minimum(matched_len + (1 << bit), self.depth)
            end_diff = (
                self._prefix[left + probe] * left_scale
                - self._prefix[right + probe] * right_scale
            )
            matched_len += (end_diff == start_diff) << bit
        lcp[mismatches] = matched_len
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left window is <= the right one, assuming no hash collisions."""
        offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.data[left + offset] <= self.data[right + offset]

    def spelled(self, starts: np.ndarray) -> np.ndarray:
        """Return the windows at ``starts`` as byte strings."""
        return (
            sliding_window_view(self.data, self.depth)[starts]
            .view(f"S{self.depth}")
            .ravel()
        )


def _merge_sort(text: HashedText, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sort each run of equal ``groups`` with a bottom-up merge sort, vectorised per level.

    Each suffix in a right run is positioned by binary search in the left run, and the left run's
    suffixes fill the remaining positions.
    """
    group_start, group_end = find_run_bounds(groups)
    group_offset = np.arange(len(starts)) - np.repeat(
        group_start, group_end - group_start
    )
    for level in range(int(group_offset.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = group_offset & width > 0
        right = np.flatnonzero(is_right)
        run_offset = group_offset[right] % width
        right_starts = starts[right]
        insert_pos = right - run_offset - width
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            insert_pos += step * text.in_order(
                starts[insert_pos + step - 1], right_starts
            )
        merged = np.full(len(starts), -1)
        # Positions are non-decreasing unless a hash collision made the comparisons inconsistent.
        merged[np.maximum.accumulate(insert_pos) + run_offset] = right_starts
        merged[merged < 0] = starts[~is_right]
        starts = merged
    return starts


def _verify_sort_order(
    text: HashedText, starts: np.ndarray, groups: np.ndarray
) -> tuple[bool, np.ndarray]:
    """Check bytewise that every group is sorted, and flag windows equal to their predecessor."""
    is_sorted = True
    equals_prev = np.zeros(len(starts), bool)
    successors = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for indices in np.array_split(
        successors, len(successors) // _VERIFY_BATCH_SIZE + 1
    ):
        previous = text.spelled(starts[indices - 1])
        current = text.spelled(starts[indices])
        is_sorted &= bool((previous <= current).all())
        equals_prev[indices] = previous == current
    return is_sorted, equals_prev


def build_suffix_array(
    text: HashedText, starts: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``starts`` by group and then by window, and flag windows equal to their predecessor.

    Adjacent windows are verified byte by byte. If a hash collision corrupted the order, this falls
    back to a bytewise sort, so the result never depends on the hash.
    """
    group_order = np.argsort(groups, kind="stable")
    groups = groups[group_order]
    starts = _merge_sort(text, starts[group_order], groups)
    is_sorted, equals_prev = _verify_sort_order(text, starts, groups)
    if not is_sorted:
        starts = starts[np.lexsort((text.spelled(starts), groups))]
        _, equals_prev = _verify_sort_order(text, starts, groups)
    return starts, equals_prev
