"""Remove every window of words (n-gram) that occurs more than once in a corpus.

Each window gets two independent Rabin-Karp hashes: one selects its bucket and the other is the key
counted within that bucket. The bucket count scales with the corpus while bucket size stays
constant, so the collision probability per window stays near 2^-44 at any corpus size.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts, Words
from profilecast.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from profilecast.llm.corpus import SPACED_WORDS

# The bases must be odd to be invertible modulo 2^64.
_KEY_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD6E8FEB86659FD93


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Duplicate
    rows therefore count as repeats of each other. No words are removed from texts that are null,
    empty or shorter than ``window``.

    Returns one row per input row: ``doc_id`` (nulls are preserved), ``n_words``, ``n_removed``,
    ``spans`` (merged word ranges that were removed, zero-based, end exclusive), ``text`` (the
    remaining words, joined with a single space) and any ``carry`` columns as ``carried``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = DocumentBlocks.deal(docs, block_bytes, carry)
    repeated_keys = blocks.repeated_keys(
        partial(_count_windows, window, blocks.count), "key BIGINT, n TINYINT"
    )
    return blocks.annotate(
        partial(_remove_windows, window),
        repeated_keys.select("block", "key"),
        "n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, text STRING",
    )


def compute_rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return ``sum(values[i + j] * base ** j for j in range(window)) mod 2^64`` for every i."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(base), out=prefix_sums[1:])
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * compute_powers(pow(base, -1, 1 << 64))[: len(window_sums)]


def _hash_words(words: Words) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, n_words)``."""
    encoded = words.values.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T[:, encoded.indices.to_numpy()]


def _count_windows(window: int, n_buckets: int, block: pa.Table) -> Columns:
    words = Words.of(Texts.of(block["text"]), SPACED_WORDS)
    key_hashes, bucket_hashes = _hash_words(words)
    starts = words.window_starts(window)
    keys = compute_rolling_hashes(key_hashes, window, _KEY_BASE).view(np.int64)
    starts = starts[np.argsort(keys[starts])]
    bounds = arrays.find_run_offsets(keys[starts])
    distinct_starts = starts[bounds[:-1]]
    return {
        "bucket": (
            compute_rolling_hashes(bucket_hashes, window, _BUCKET_BASE)[distinct_starts]
            >> 24
        )
        % n_buckets,
        "key": keys[distinct_starts],
        "n": np.minimum(np.diff(bounds), 2),
    }


def _remove_windows(window: int, block: pa.Table, repeated_keys: pa.Table) -> Columns:
    words = Words.of(Texts.of(block["text"]), SPACED_WORDS)
    starts = words.window_starts(window)
    keys = compute_rolling_hashes(_hash_words(words)[0], window, _KEY_BASE).view(
        np.int64
    )
    starts = starts[
        pc.is_in(keys[starts], pc.list_flatten(repeated_keys["key"])).to_numpy(False)
    ]
    row_idx, start, end = arrays.merge_spans(
        arrays.find_parent_indices(starts, words.bounds), starts, starts + window
    )
    keep_mask = np.ones(len(words.values), bool)
    keep_mask[arrays.concat_ranges(start, end - start)] = False
    n_removed = np.bincount(row_idx, end - start, len(block)).astype(np.int64)
    retained_words = Words(
        words.values.filter(keep_mask),
        arrays.lengths_to_offsets(words.counts - n_removed),
    )
    spans = arrays.to_struct_array(
        start=start - words.bounds[row_idx], end=end - words.bounds[row_idx]
    )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": arrays.lists(
            spans, arrays.parent_indices_to_offsets(row_idx, len(block))
        ),
        "text": retained_words.joined().view(pa.large_string()),
    }
