"""Flat array representations of texts, words and spans for processing Arrow batches.

Variable-length items are stored contiguously. ``bounds`` holds each item's start offset, followed
by the end offset of the last item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilecast.llm.corpus import WordRule

# Per-row overhead, so that slices and blocks of empty texts also have a bounded size.
ROW_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as UTF-8 bytes and offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, rule: WordRule) -> Words:
        byte_map = bytes(range(256)).lower() if rule.lower_case else bytes(range(256))
        byte_map = re.sub(f"[{rule.separators}]".encode(), b" ", byte_map)
        normalized = texts.data.tobytes().translate(byte_map)
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        words = Texts(word_bytes, lengths_to_offsets(ends - starts + 1))
        return cls(words.to_arrow(), np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def joined(self) -> pa.LargeBinaryArray:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.values)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_strings(column: pa.Array) -> list[str]:
    """Decode to Python strings, with nulls as empty and invalid UTF-8 as replacement characters."""
    texts = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in texts]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices_to_offsets(parent_indices: np.ndarray, n_parents: int) -> np.ndarray:
    """Convert sorted parent indices to offsets for ``n_parents`` items."""
    return np.searchsorted(parent_indices, np.arange(n_parents + 1))


def find_parent_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def merge_spans(
    parent_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each parent and return them sorted."""
    base = parent_indices.astype(np.int64) << 32
    start = np.sort(base + start)
    end = np.sort(base + end)
    is_gap = np.ones(len(start) + 1, bool)
    is_gap[1:-1] = start[1:] > end[:-1]
    start, end = start[is_gap[:-1]], end[is_gap[1:]]
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose weight exceeds ``limit`` by at most one item."""
    return pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries, with about ``max_bytes`` of ``column`` data per slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes + ROW_BYTES, max_bytes):
            yield batch.slice(start, end - start)
