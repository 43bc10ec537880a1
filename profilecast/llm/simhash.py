"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Each fingerprint is split into three segments. At a distance of at most two, one segment matches
exactly and the next has at most two bit errors, which its Golay indices tolerate. A blocking key
therefore combines one exact segment with a Golay index of the next. This gives about 16 keys of
33 bits per fingerprint, with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    xxhash64,
)

from profilecast.llm import arrays, golay
from profilecast.llm.arrays import Texts, Words
from profilecast.llm.corpus import LOWER_SPACED_WORDS, select_id_and_text
from profilecast.operators.components import connected_components
from profilecast.operators.relational import lookup_join, salted_lookup_join
from profilecast.sources.storage import materialize

_SEED = 42
_SEGMENT_BOUNDS = (0, 22, 43, 64)
_SLICE_BYTES = 1 << 18


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_key_threshold: int = 256,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per input row, with the columns of ``fingerprints`` plus the group's minimum
    fingerprint (``group_key``) and minimum id (``component_id``, null if all its ids are null).
    Duplicate rows share a group, as do all texts with no words.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    edges_df = find_near_duplicate_edges(
        fingerprints_df.select("fingerprint").distinct(),
        max_distance,
        hot_key_threshold,
    )
    components_df = connected_components(edges_df, "fingerprint", "other").toDF(
        "fingerprint", "group_key"
    )
    members_df = salted_lookup_join(
        fingerprints_df, components_df, "fingerprint", spread_by="doc_id"
    )
    members_df = materialize(
        members_df.withColumn("group_key", coalesce("group_key", "fingerprint")),
        "groups",
    )
    component_ids_df = members_df.groupBy("group_key").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_lookup_join(
        members_df, component_ids_df, "group_key", spread_by="doc_id"
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (to distinguish rows sharing an id) and ``fingerprint``.

    A fingerprint bit is set if it is set in over half of the XXH64 shingle hashes, counting
    duplicates. A text shorter than a shingle counts as one shingle; a text with no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            simhashes = _compute_simhash(
                Words.of(Texts.of(batch["text"]), LOWER_SPACED_WORDS), shingle_words
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes)
            )

    input_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    return input_df.mapInArrow(
        fingerprint_batches, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
    )


def find_near_duplicate_edges(
    distinct_fingerprints_df: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return edges ``(fingerprint, other)`` that connect all fingerprints within ``max_distance``.

    Candidate pairs come from a self-join on the blocking key and are verified by Hamming distance.
    Keys shared by more than ``hot_key_threshold`` fingerprints, such as the many variants of a
    template, are handled without pairwise comparison.
    """
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise ValueError(f"the keys find distances from 0 to {golay.TOLERATED_ERRORS}")
    keys_df = distinct_fingerprints_df.mapInArrow(
        partial(_generate_fuzzy_keys, golay.GolayDecoder()),
        "key BIGINT, fingerprint BIGINT",
    )
    key_counts_df = keys_df.groupBy("key").count().filter("count > 1")
    candidates_df = materialize(
        lookup_join(keys_df, key_counts_df, "key", "inner"), "candidates"
    )
    is_hot_key = col("count") > hot_key_threshold
    small_blocks_df = candidates_df.filter(~is_hot_key).select("key", "fingerprint")
    verified_edges_df = (
        small_blocks_df.join(small_blocks_df.toDF("key", "other"), "key")
        .filter(
            f"other < fingerprint AND bit_count(other ^ fingerprint) <= {max_distance}"
        )
        .drop("key")
    )
    hot_key_fingerprints_df = (
        candidates_df.filter(is_hot_key).select("fingerprint").distinct()
    )
    return verified_edges_df.unionByName(
        _find_midpoint_edges(hot_key_fingerprints_df, max_distance)
    ).distinct()


def _find_midpoint_edges(
    distinct_fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Connect fingerprints that share a midpoint, a value at most one bit flip away from each.

    A midpoint has at most 65 fingerprints, all within two bits of each other. Each therefore needs
    only one edge: to the midpoint if it is itself a fingerprint, otherwise to the smallest one.
    """
    midpoint_window = Window.partitionBy("midpoint").orderBy(
        col("flip") != 0, "fingerprint"
    )
    flip_masks = array(
        lit(0).cast("bigint"), *(expr(f"shiftleft(1L, {bit})") for bit in range(64))
    )
    return (
        distinct_fingerprints_df.withColumn("flip", explode(flip_masks))
        .withColumn("midpoint", expr("fingerprint ^ flip"))
        .select(
            "fingerprint", first("fingerprint").over(midpoint_window).alias("other")
        )
        .filter(f"bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}")
    )


def _generate_fuzzy_keys(
    decoder: golay.GolayDecoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        simhashes = batch["fingerprint"].to_numpy()
        segments = [
            simhashes >> i & (1 << j - i) - 1 for i, j in pairwise(_SEGMENT_BOUNDS)
        ]
        for segment_id, (exact, fuzzy) in enumerate(pairwise([*segments, segments[0]])):
            row_indices, golay_indices = decoder.nearby_indices(fuzzy)
            keys = (
                segment_id << golay.WORD_BITS | exact[row_indices]
            ) << golay.INDEX_BITS | golay_indices
            yield pa.record_batch({"key": keys, "fingerprint": simhashes[row_indices]})


def _compute_simhash(words: Words, shingle_words: int) -> np.ndarray:
    simhashes = np.zeros(len(words.counts), np.uint64)
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    if is_short.any():
        simhashes[is_short] = _hash_shingles(words.joined().filter(is_short))

    starts = words.window_starts(shingle_words)
    columns = [words.values.take(starts + offset) for offset in range(shingle_words)]
    hashes = _hash_shingles(
        pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary()))
    )
    row_indices = np.flatnonzero(words.counts >= shingle_words)
    shingle_counts = words.counts[row_indices] - shingle_words + 1
    shingle_offsets = arrays.lengths_to_offsets(shingle_counts)[:-1]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        simhashes[row_indices[2 * votes > shingle_counts]] |= 1 << bit
    return simhashes.view(np.int64)


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(_SEED))
    return np.fromiter(hashes, np.uint64, len(shingles))
