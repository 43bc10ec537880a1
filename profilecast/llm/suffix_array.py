"""Find maximal repeats in a small set of texts using an enhanced suffix array.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). The longest common prefix (LCP)
interval tree is then traversed bottom-up with a stack (Abouelhoda, Kurtz and Ohlebusch, "Replacing
Suffix Trees with Enhanced Suffix Arrays", 2004). The suffixes in an interval differ right after
their common prefix, so that prefix is a maximal repeat if their preceding bytes also differ.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts

# Sentinel for the preceding byte when it differs between suffixes, or a suffix starts its text.
_LEFT_DIVERSE = -1


class Repeats(NamedTuple):
    """Repeat ``i`` is ``length[i]`` bytes long, with occurrences ``bounds[i]:bounds[i + 1]``."""

    length: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    offset: np.ndarray

    def per_occurrence(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.bounds))


def find_maximal_repeats(
    texts: Texts, copy_counts: np.ndarray, min_length: int
) -> Repeats:
    """Return the maximal repeats of at least ``min_length`` bytes, with all their occurrences.

    Text ``i`` represents ``copy_counts[i]`` identical texts; its occurrences are listed only once.
    """
    suffixes, lcp = build_enhanced_suffix_array(texts)
    lcp[lcp < min_length] = 0
    text_lengths = np.diff(texts.bounds)
    text_ids = np.repeat(np.arange(len(text_lengths)), text_lengths)[suffixes]
    offsets = suffixes - texts.bounds[text_ids]
    left_bytes = np.where(
        offsets > 0, texts.data[suffixes - 1].astype(np.int16), _LEFT_DIVERSE
    )

    # Most subtrees are inside a longer repeat and share one preceding byte, so the scan skips them.
    subtree_ids = np.cumsum(lcp[:-1] == 0) - 1
    left_differs = (lcp[1:-1] > 0) & (
        (left_bytes[1:] != left_bytes[:-1]) | (left_bytes[1:] == _LEFT_DIVERSE)
    )
    is_left_diverse = np.zeros(len(suffixes), bool)
    is_left_diverse[subtree_ids[1:][left_differs]] = True
    scan_indices = np.flatnonzero(is_left_diverse[subtree_ids])
    intervals = _iter_left_diverse_intervals(
        lcp[scan_indices + 1].tolist(), left_bytes[scan_indices].tolist()
    )
    lengths, starts, counts = np.array(list(intervals), np.int64).reshape(-1, 3).T

    # A duplicated text forms its own interval, unless it is a prefix of another suffix.
    full_text_indices = np.flatnonzero(
        (offsets == 0)
        & (copy_counts[text_ids] > 1)
        & (text_lengths[text_ids] >= min_length)
    )
    full_text_indices = full_text_indices[
        text_lengths[text_ids[full_text_indices]]
        > np.maximum(lcp[full_text_indices], lcp[full_text_indices + 1])
    ]

    counts = np.concatenate([counts, np.ones_like(full_text_indices)])
    occurrences = arrays.concat_ranges(
        np.concatenate([scan_indices[starts], full_text_indices]), counts
    )
    lengths = np.concatenate([lengths, text_lengths[text_ids[full_text_indices]]])
    return Repeats(
        lengths,
        arrays.lengths_to_offsets(counts),
        text_ids[occurrences],
        offsets[occurrences],
    )


def build_enhanced_suffix_array(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted bytewise, and its LCP array.

    Suffixes stop at text boundaries. ``lcp[i]`` is the common prefix length of suffixes ``i - 1``
    and ``i``; the first and last entries have no such pair and are 0.
    """
    n_bytes = len(texts.data)
    text_lengths = np.diff(texts.bounds)
    suffix_lengths = np.repeat(texts.bounds[1:], text_lengths) - np.arange(n_bytes)
    suffixes = np.arange(n_bytes)
    # Level k ranks every suffix by its first 2^k bytes; rank 0 marks the end of a text.
    rank_levels = [texts.data.astype(np.int32) + 1]
    width, n_distinct = 1, 0
    while n_bytes:
        rank_pairs = rank_levels[-1].astype(np.int64) << 32
        rank_pairs[:-width] += rank_levels[-1][width:] * (
            suffix_lengths[:-width] > width
        )
        rank_pairs = rank_pairs[suffixes]
        order = np.argsort(rank_pairs, kind="stable")
        suffixes = suffixes[order]
        run_lengths = np.diff(arrays.find_run_offsets(rank_pairs[order]))
        ranks = np.empty(n_bytes, np.int32)
        ranks[suffixes] = np.repeat(
            np.arange(1, len(run_lengths) + 1, dtype=np.int32), run_lengths
        )
        rank_levels.append(ranks)
        if len(run_lengths) in (n_distinct, n_bytes):
            break
        width, n_distinct = 2 * width, len(run_lengths)

    left, right = suffixes[:-1], suffixes[1:]
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    match_lengths = np.where(
        rank_levels[-1][left] == rank_levels[-1][right], max_lcp, 0
    )
    for level, ranks in reversed(list(enumerate(rank_levels[:-1]))):
        is_equal = ranks.take(left + match_lengths, mode="clip") == ranks.take(
            right + match_lengths, mode="clip"
        )
        match_lengths += is_equal * (1 << level)
    lcp = np.zeros(n_bytes + 1, np.int64)
    lcp[1:-1] = np.minimum(match_lengths, max_lcp)
    return suffixes, lcp


def _iter_left_diverse_intervals(
    lcp_with_next: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prefix length, start index and size of each left-diverse LCP interval."""
    stack = [[0, 0, _LEFT_DIVERSE]]
    for index, (depth, left_byte) in enumerate(zip(lcp_with_next, left_bytes)):
        start = index
        while depth < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = _LEFT_DIVERSE
            if left_byte == _LEFT_DIVERSE:
                yield length, start, index + 1 - start
        if depth > stack[-1][0]:
            stack.append([depth, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = _LEFT_DIVERSE
