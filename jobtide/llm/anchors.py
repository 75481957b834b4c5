"""Content-defined anchors, used to route identical spans of text to the same partition.

A window's anchor is its substring with the minimum rolling hash, taking the leftmost on ties
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's bytes, so
identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobtide.llm.arrays import (
    concatenated_ranges,
    get_string_buffers,
    run_start_mask,
    splitmix64,
)

_HASH_BASE = 0x9E3779B1
# Number of windows hashed per chunk; small enough for the working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class Excerpts(NamedTuple):
    """Runs of windows sharing an anchor, each with its fingerprint, source row and byte range.

    In periodic text, a single run contains multiple ``occurrences`` of its anchor.
    """

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    occurrences: np.ndarray


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)


def _find_anchor_offsets(data: np.ndarray, length: int, anchor_size: int) -> np.ndarray:
    """Return the anchor's start offset for each window of ``data``."""
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        data * _powers(_HASH_BASE, _CHUNK_SIZE + length)[: len(data)],
        out=prefix_sums[1:],
    )
    hashes = prefix_sums[anchor_size:] - prefix_sums[:-anchor_size]
    hashes *= _powers(pow(_HASH_BASE, -1, 2**32), _CHUNK_SIZE + length)[: len(hashes)]

    rolling_min = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_covered = 1
    num_candidates = length - anchor_size + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_covered += step
    return rolling_min.astype(np.uint32)


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    padded = np.zeros((len(starts), -(-size // 8) * 8), np.uint8)
    padded[:, :size] = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    words = padded.view(np.uint64)
    salts = splitmix64(np.arange(words.shape[1], dtype=np.uint64))
    return splitmix64(words + salts).sum(axis=1).view(np.int64)


def find_excerpts(texts: pa.Array, length: int, anchor_size: int) -> Iterator[Excerpts]:
    """Split texts into overlapping excerpts, so that each window belongs to exactly one.

    Memory usage is independent of text size. An excerpt contains at most ``2 * length`` windows,
    even in periodic text where the anchor never changes.
    """
    data, offsets = get_string_buffers(texts)
    row_starts = offsets[:-1]
    window_stops = offsets[1:] - length + 1
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        first_row, stop_row = np.searchsorted(
            row_starts, [chunk_start, chunk_start + _CHUNK_SIZE - 1], side="right"
        )
        rows = np.arange(first_row - 1, stop_row)
        range_starts = np.maximum(row_starts[rows], chunk_start)
        window_counts = np.maximum(
            np.minimum(window_stops[rows], chunk_start + _CHUNK_SIZE) - range_starts, 0
        )
        if not window_counts.any():
            continue
        window_offsets = concatenated_ranges(range_starts - chunk_start, window_counts)
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
        anchor_offsets = _find_anchor_offsets(chunk, length, anchor_size)[
            window_offsets
        ]

        run_starts = np.flatnonzero(run_start_mask(anchor_offsets))
        anchors = _compute_fingerprints(chunk, anchor_offsets[run_starts], anchor_size)
        rows = rows[np.searchsorted(np.cumsum(window_counts), run_starts, side="right")]
        is_excerpt_start = (
            run_start_mask(anchors)
            | run_start_mask(rows)
            | run_start_mask(run_starts // length)
        )
        run_starts = run_starts[is_excerpt_start]
        anchors = anchors[is_excerpt_start]
        rows = rows[is_excerpt_start]
        sizes = np.diff(run_starts, append=len(window_offsets)) + length - 1
        occurrences = np.diff(
            np.flatnonzero(is_excerpt_start), append=len(is_excerpt_start)
        )
        yield Excerpts(
            anchors,
            rows,
            window_offsets[run_starts] + chunk_start - row_starts[rows],
            sizes,
            occurrences,
        )
