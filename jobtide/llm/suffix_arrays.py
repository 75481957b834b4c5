"""Find repeated byte strings by building a suffix array per shard and merging the results."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jobtide.llm.arrays import (
    slice_by_size,
    concatenated_ranges,
    sizes_to_offsets,
    run_start_mask,
)

# Two ranks and a position are packed into one 64-bit sort key, which limits a shard to 2 MiB.
_BITS = 21
_MASK = (1 << _BITS) - 1
# The initial sort key holds a five-byte prefix, plus three bits for its length without padding.
_INITIAL_DEPTH = 5
# Number of positions processed by each vectorized lane of Kasai's algorithm.
_LANE = 96
# Batch size for window lookups during a merge.
_LOOKUPS = 1 << 15


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-padded view with a ``dtype`` element at every byte offset, including the end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Each pass doubles the sorted prefix length (``depth``). Only groups that still contain ties are
    re-sorted, by the rank of the suffix that starts ``depth`` bytes later.
    """
    size = len(data)
    if size >= _MASK:
        raise ValueError(f"a shard must be smaller than {_MASK} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    slots = np.arange(size, dtype=np.uint64)
    prefix_lengths = np.minimum(size - slots, _INITIAL_DEPTH)
    keys = (
        _unaligned_view(data, ">u8")[:size] >> 24 << 24
        | prefix_lengths << _BITS
        | slots
    )

    depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        starts = (keys & _MASK).view(np.int64)
        is_group_start = run_start_mask(keys >> _BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots.view(np.int64)] = starts
        ranks[starts] = group_ranks

        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        starts = starts[unsorted]
        group_ranks = group_ranks[unsorted]
        next_ranks = ranks.take(starts + depth, mode="clip")
        keys = (group_ranks << _BITS | next_ranks) << _BITS | starts.view(np.uint64)
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Kasai's algorithm scans the text and resumes each comparison at the previous match length minus
    one. This version is vectorized over many lanes of the text and compares eight bytes per step.
    """
    size = len(data)
    words = _unaligned_view(data, "<u8")
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)

    positions = np.arange(0, size, _LANE)
    lane_ends = np.minimum(positions + _LANE, size)
    matched = np.zeros_like(positions)
    while len(positions):
        previous = predecessors[positions]
        max_lengths = np.minimum(size - np.maximum(positions, previous), limit)
        matched = np.minimum(matched, max_lengths)
        difference = words[positions + matched] ^ words[previous + matched]
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        matched = np.minimum(matched + equal_bytes, max_lengths)
        lcp[positions] = matched

        is_final = (equal_bytes < 8) | (matched == max_lengths)
        positions = positions + is_final
        matched = np.maximum(matched - is_final, 0)
        if not (is_active := positions < lane_ends).all():
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
            matched = matched[is_active]
    return lcp[suffix_array]


class Windows(NamedTuple):
    """Start offsets of all repeated windows, and of each distinct window's first occurrence."""

    repeated: np.ndarray
    distinct: np.ndarray


def _index_shard(data: np.ndarray, is_window_start: np.ndarray, length: int) -> Windows:
    """Find the repeated and distinct windows in one shard.

    Equal windows are adjacent in the suffix array. ``distinct`` is in lexicographic order.
    """
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    is_valid = is_window_start[suffix_array]
    starts = suffix_array[is_valid]
    is_group_start = run_start_mask(group_ids[is_valid])
    is_unique = is_group_start & np.append(is_group_start[1:], True)
    return Windows(
        starts[~is_unique], np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
    )


class _MergedShards:
    """A sorted index of the distinct windows in all shards merged so far."""

    def __init__(self, data: np.ndarray, length: int):
        self._windows = _unaligned_view(data, f"S{length}")
        self._first_word = _unaligned_view(data, ">u8")
        self._unused_bits = 8 * max(8 - length, 0)
        self._prefixes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)

    def _search(
        self, starts: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's insertion point and whether it is already indexed.

        The prefixes narrow the initial range of the binary search.
        """
        low = np.searchsorted(self._prefixes, prefixes, side="left")
        high = np.searchsorted(self._prefixes, prefixes, side="right")
        is_found = np.zeros(len(starts), dtype=bool)
        pending = np.flatnonzero(low < high)
        for active in np.split(pending, range(_LOOKUPS, len(pending), _LOOKUPS)):
            while len(active):
                middle = (low[active] + high[active]) // 2
                candidates = self._windows[self.starts[middle]]
                targets = self._windows[starts[active]]
                is_less = candidates < targets
                is_equal = candidates == targets
                low[active] = np.where(
                    is_less | is_equal, middle + is_less, low[active]
                )
                high[active] = np.where(is_less, high[active], middle)
                is_found[active] = is_equal
                active = active[low[active] < high[active]]
        return low, is_found

    def add(self, starts: np.ndarray) -> np.ndarray:
        """Merge a shard's sorted windows and return the new and existing offsets of duplicates."""
        prefixes = self._first_word[starts] >> self._unused_bits
        positions, is_found = self._search(starts, prefixes)
        matches = np.concatenate((starts[is_found], self.starts[positions[is_found]]))
        self.starts = np.insert(self.starts, positions[~is_found], starts[~is_found])
        self._prefixes = np.insert(
            self._prefixes, positions[~is_found], prefixes[~is_found]
        )
        return matches


def find_windows(
    data: np.ndarray, sizes: np.ndarray, length: int, shard_bytes: int
) -> Windows:
    """Find repeated and distinct ``length``-byte windows in concatenated texts of the given sizes.

    Windows never cross text boundaries, and every text must contain at least one. Both result
    arrays are sorted by offset.
    """
    offsets = sizes_to_offsets(sizes)
    is_window_start = np.zeros(len(data), dtype=bool)
    is_window_start[concatenated_ranges(offsets[:-1], sizes - length + 1)] = True
    is_repeated = np.zeros(len(data), dtype=bool)
    merged = _MergedShards(data, length)
    for text_slice in slice_by_size(sizes, shard_bytes):
        shard = slice(offsets[text_slice.start], offsets[text_slice.stop])
        windows = _index_shard(data[shard], is_window_start[shard], length)
        is_repeated[windows.repeated + shard.start] = True
        is_repeated[merged.add(windows.distinct + shard.start)] = True
    return Windows(np.flatnonzero(is_repeated), np.sort(merged.starts))
