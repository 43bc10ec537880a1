"""Minimizer-based substring sampling in which identical windows always get the same anchor.

A window's anchor is the hash of a substring two thirds its length, selected using only the
window's bytes. Adjacent windows usually share an anchor. Selection follows Groot Koerkamp and
Pibiri, "The mod-minimizer" (2024): take the position of the shorter substring (t-mer) with the
smallest hash, modulo the number of candidates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hash windows in batches small enough for their arrays to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 14
# Sort keys pack a hash into the upper 32 bits and a position into the lower 32 bits.
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, stored as starting byte offsets and window counts."""

    start: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> WindowRuns:
        return WindowRuns(self.start[selection], self.size[selection])

    def cut(self, max_size: np.ndarray | int) -> tuple[WindowRuns, np.ndarray]:
        """Split into runs of at most ``max_size`` windows, also returning parent run indices."""
        max_size = np.broadcast_to(max_size, self.size.shape)
        n_splits = -(-self.size // max_size)
        parent_indices = np.repeat(np.arange(len(n_splits)), n_splits)
        offsets = arrays.concat_ranges(0, n_splits) * max_size[parent_indices]
        size = np.minimum(self.size[parent_indices] - offsets, max_size[parent_indices])
        return WindowRuns(self.start[parent_indices] + offsets, size), parent_indices


def split_anchored_runs(
    texts: Texts, window_size: int
) -> tuple[WindowRuns, np.ndarray]:
    """Group all ``window_size``-byte windows into short runs; return the runs and their anchors."""
    anchor_length = max(1, 2 * window_size // 3)
    n_candidates = window_size - anchor_length + 1
    n_windows = len(texts.data) - window_size + 1
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
    is_boundary = np.zeros(len(padded), bool)
    is_boundary[texts.bounds] = is_boundary[
        np.maximum(texts.bounds[1:] - window_size + 1, texts.bounds[:-1])
    ] = True

    start_batches = [np.empty(0, np.int64)]
    anchor_batches = [np.empty(0, np.uint64)]
    prev_position = None
    for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - offset)
        positions = offset + _select_anchor_positions(
            uint64_view[offset:], batch_size, window_size, n_candidates
        )
        has_changed = np.concatenate(
            [[positions[0] != prev_position], positions[1:] != positions[:-1]]
        )
        run_starts = np.flatnonzero(
            has_changed | is_boundary[offset : offset + batch_size]
        )
        start_batches.append(offset + run_starts)
        anchor_batches.append(
            _hash_substrings(uint64_view, positions[run_starts], anchor_length)
        )
        prev_position = positions[-1]

    starts = np.concatenate(start_batches)
    anchors = np.concatenate(anchor_batches)
    # Merge runs in periodic text, where each window selects the same substring at a new position.
    is_new_run = is_boundary[starts] | (anchors != np.roll(anchors, 1))
    starts = starts[is_new_run]
    anchors = anchors[is_new_run]
    in_bounds = (
        starts + window_size
        <= texts.bounds[arrays.find_parent_indices(starts, texts.bounds) + 1]
    )
    runs, parent_indices = WindowRuns(
        starts[in_bounds], np.diff(starts, append=n_windows)[in_bounds]
    ).cut(n_candidates)
    return runs, anchors[in_bounds][parent_indices]


def _select_anchor_positions(
    uint64_view: np.ndarray, n_windows: int, window_size: int, n_candidates: int
) -> np.ndarray:
    """Return the anchor start position for each of the first ``n_windows`` windows."""
    span = min(2, window_size // n_candidates) * n_candidates
    keys = _hash_substrings(
        uint64_view, slice(n_windows + span - 1), window_size - span + 1
    )
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    argmin = (_sliding_min(keys, span) & _POSITION_MASK).view(np.int64)
    return np.where(
        argmin >= np.arange(n_candidates, n_candidates + n_windows),
        argmin - n_candidates,
        argmin,
    )


def _hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the substrings of ``length`` bytes at the given start offsets."""
    hashes = _HASH_MULTIPLIER
    last_offset = max(length - 8, 0)
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes = hashes ^ uint64_view[offset:][starts] << np.uint64(
            8 * max(8 - length, 0)
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
