"""Find the maximal repeats of a corpus with suffix arrays, and remove their later occurrences.

A corpus-wide suffix array does not fit on one machine, so it is partitioned. Suffixes with the same
first ``min_bytes`` bytes have the same anchor and therefore the same partition key (``route``):

1. Count anchors in Spark. A unique anchor cannot start a repeat, so its suffixes are filtered out.
2. Key each shared anchor by the first page of text that contains it, which co-locates a passage
   and its few copies without splitting them. Frequent anchors get their own key, and hot anchors
   get one key per distinct window. This bounds partition size however skewed the corpus is.
3. Combine consecutive windows with the same key into a *passage*. Deduplicate passages within each
   block and then across blocks in Spark, so a suffix array contains each passage only once.
4. Find the maximal repeats of each partition with an enhanced suffix array, and join them back to
   the passage occurrences.

Every repeated window is covered by a repeat that lists all its occurrences. Repeats end where the
partition key changes, so a repeat that is very long or frequent, or that contains a more widely
shared substring, may be reported as overlapping fragments.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    pmod,
    shiftleft,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilecast.llm import arrays
from profilecast.llm.anchors import WindowRuns, split_anchored_runs
from profilecast.llm.arrays import Texts
from profilecast.llm.blocks import BLOCK_BYTES, DocumentBlocks, Columns
from profilecast.llm.suffix_array import Repeats, find_maximal_repeats

# Small partitions are batched into one suffix array of about this size.
_ARRAY_BYTES = 1 << 16
# Text is treated as periodic if an anchor recurs within one window and this many runs.
_PERIOD_RUNS = 3
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RoutingConfig:
    """Partitioning and skew settings. They do not affect which bytes are detected as repeats."""

    block_bytes: int = BLOCK_BYTES
    page_bytes: int = 1 << 14
    frequent_above: int = 64
    hot_above: int = 1 << 14


def find_repeat_occurrences(
    docs: DataFrame, min_bytes: int = 50, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_bytes`` UTF-8 bytes.

    Each repeat is identified by ``repeat_id``, a hash of its bytes, and has a ``length``,
    ``n_occurrences`` and ``first_doc_id``. The occurrence is at byte offset ``start`` in ``doc_id``.
    A repeat may occur several times in one document, but never crosses a document boundary. Null
    and short texts produce no rows.
    """
    passage_repeats = _find_repeats_by_passage(
        DocumentBlocks.deal(docs, routing.block_bytes),
        min_bytes,
        routing,
        _list_groups,
        "repeat_id STRING, length INT, n_occurrences BIGINT, first_doc_id BIGINT, offset INT",
    )
    return (
        passage_repeats.select("repeats", inline(arrays_zip("doc_id", "start")))
        .select(inline("repeats"), "doc_id", "start")
        .withColumn("first_doc_id", nullif("first_doc_id", lit(_NO_ID)))
        .withColumn("start", col("start") + col("offset"))
        .drop("offset")
    )


def remove_later_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    carry: Sequence[str] = (),
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Remove repeated substrings that also occur in a document with a smaller ``doc_id``.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Null,
    empty and short texts are unchanged.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (merged byte ranges that were
    removed, end exclusive), ``kept`` (the remaining bytes), ``text`` (the remaining bytes with
    partial UTF-8 characters dropped; nulls are preserved) and any ``carry`` columns as ``carried``.
    """
    blocks = DocumentBlocks.deal(docs, routing.block_bytes, carry)
    passage_repeats = _find_repeats_by_passage(
        blocks,
        min_bytes,
        routing,
        _merge_groups,
        "first_doc_id BIGINT, start INT, end INT",
    )
    return blocks.annotate(
        _remove_spans,
        passage_repeats.drop("doc_id"),
        "n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY, text STRING",
    )


def _find_repeats_by_passage(
    blocks: DocumentBlocks,
    min_bytes: int,
    routing: RoutingConfig,
    format_repeats: Callable,
    fields_ddl: str,
) -> DataFrame:
    """Return one row per block and distinct passage, with arrays of its occurrences and repeats."""
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    shared = blocks.repeated_keys(
        partial(_count_anchors, min_bytes, routing, blocks.count),
        "key INT, n INT, page SMALLINT",
        first_page=F.min(shiftleft(col("block").cast("bigint"), 16) + col("page")),
    )
    passages = blocks.apply(
        partial(_extract_passages, min_bytes, routing, blocks.count),
        shared,
        "block INT, route BIGINT, bytes BINARY, first_doc_id BIGINT, "
        "row ARRAY<INT>, doc_id ARRAY<BIGINT>, start ARRAY<INT>",
    )
    passages = passages.withColumns(
        {"passage": xxhash64("bytes"), "copies": size("row")}
    )
    passages = passages.withColumn("route", coalesce("route", "passage"))
    schema = StructType.fromDDL(
        f"route BIGINT, passage BIGINT, repeats ARRAY<STRUCT<{fields_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    repeats = (
        passages.withColumn("share", pmod(xxhash64("route"), lit(4 * blocks.count)))
        .repartition("share")
        .groupBy("share", "passage", "route", "bytes")
        .agg(
            F.min("first_doc_id").alias("first_doc_id"), F.sum("copies").alias("copies")
        )
        .groupBy("share")
        .applyInArrow(
            lambda table: _scan_routes(table, min_bytes, format_repeats).cast(
                arrow_schema
            ),
            schema,
        )
    )
    return passages.join(repeats, ["passage", "route"]).select(
        "block", "row", "doc_id", "start", "repeats"
    )


def _pack_bucket_and_key(anchor: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each anchor into a bucket id and a 32-bit key. Colliding anchors just share a partition."""
    return ((anchor >> 32) % n_buckets << 32 | anchor & 0xFFFFFFFF).view(np.int64)


def _count_anchors(
    min_bytes: int, routing: RoutingConfig, n_buckets: int, block: pa.Table
) -> Columns:
    texts = Texts.of(block["text"])
    runs, anchor = split_anchored_runs(texts, min_bytes)
    row_idx = arrays.find_parent_indices(runs.start, texts.bounds)
    page_offsets = arrays.lengths_to_offsets(
        np.diff(texts.bounds) // routing.page_bytes + 1
    )
    page = (
        page_offsets[row_idx]
        + (runs.start - texts.bounds[row_idx]) // routing.page_bytes
    )
    anchor, first_idx, counts = np.unique(
        _pack_bucket_and_key(anchor, n_buckets), return_index=True, return_counts=True
    )
    return {
        "bucket": anchor >> 32,
        "key": anchor.astype(np.int32),
        "n": counts,
        "page": page[first_idx].astype(np.int16),
    }


def _extract_passages(
    min_bytes: int,
    routing: RoutingConfig,
    n_buckets: int,
    block: pa.Table,
    shared: pa.Table,
) -> Columns:
    """Return a block's distinct passages and their occurrences. ``route`` is null for hot windows."""
    texts = Texts.of(block["text"])
    runs, anchor, frequency, first_page = _find_shared_runs(
        texts, min_bytes, n_buckets, shared
    )
    route = np.where(frequency > routing.frequent_above, anchor, first_page)
    is_hot = frequency > routing.hot_above
    is_boundary = _find_passage_boundaries(
        texts, min_bytes, runs, anchor, route, is_hot
    )
    start = runs.start[is_boundary[:-1]]
    route = route[is_boundary[:-1]]
    is_hot = is_hot[is_boundary[:-1]]
    merged_runs = WindowRuns(start, (runs.start + runs.size)[is_boundary[1:]] - start)

    # Split each distinct hot run into single windows once, and reuse the offsets for its duplicates.
    run_codes = _dictionary_encode_runs(
        texts, merged_runs, min_bytes
    ).indices.to_numpy()
    first_idx = np.unique(run_codes, return_index=True)[1]
    passages, parent_idx = merged_runs.take(first_idx).cut(
        np.where(is_hot, 1, merged_runs.size)[first_idx]
    )
    encoded = _dictionary_encode_runs(texts, passages, min_bytes)
    n_splits = np.bincount(parent_idx)
    passage_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_splits)[run_codes], n_splits[run_codes]
    )
    occurrences = np.repeat(start - start[first_idx][run_codes], n_splits[run_codes])
    occurrences += (encoded.indices.to_numpy().astype(np.int64) << 32 | passages.start)[
        passage_idx
    ]
    occurrences.sort()

    bounds = arrays.find_run_offsets(occurrences >> 32)
    start = occurrences.astype(np.int32)
    row_idx = arrays.find_parent_indices(start, texts.bounds)
    doc_id = arrays.combine_chunks(block["doc_id"]).take(row_idx)
    source_run_idx = first_idx[
        parent_idx[np.unique(encoded.indices.to_numpy(), return_index=True)[1]]
    ]
    return {
        "block": pa.repeat(block["block"][0], len(source_run_idx)),
        "route": pa.array(route[source_run_idx], mask=is_hot[source_run_idx]),
        "bytes": encoded.dictionary,
        "first_doc_id": doc_id.take(bounds[:-1]).fill_null(_NO_ID),
        "row": arrays.lists(row_idx, bounds),
        "doc_id": arrays.lists(doc_id, bounds),
        "start": arrays.lists(start - texts.bounds[row_idx], bounds),
    }


def _find_shared_runs(
    texts: Texts, min_bytes: int, n_buckets: int, shared: pa.Table
) -> tuple[WindowRuns, np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs with a shared anchor, plus each run's anchor, its frequency and first page."""
    runs, anchor = split_anchored_runs(texts, min_bytes)
    anchor = _pack_bucket_and_key(anchor, n_buckets)
    key, frequency, first_page = (
        pc.list_flatten(shared[name]).to_numpy()
        for name in ("key", "total", "first_page")
    )
    bucket = np.repeat(
        shared["bucket"].to_numpy(), pc.list_value_length(shared["key"]).to_numpy()
    )
    lookup_idx = pc.index_in(
        anchor, pa.array(bucket.astype(np.int64) << 32 | key.view(np.uint32))
    )
    is_shared = lookup_idx.is_valid().to_numpy(zero_copy_only=False)
    lookup_idx = lookup_idx.drop_null().to_numpy()
    return (
        runs.take(is_shared),
        anchor[is_shared],
        frequency[lookup_idx],
        first_page[lookup_idx],
    )


def _find_passage_boundaries(
    texts: Texts,
    window_bytes: int,
    runs: WindowRuns,
    anchor: np.ndarray,
    route: np.ndarray,
    is_hot: np.ndarray,
) -> np.ndarray:
    """Return a mask of passage boundaries, with one entry before each run and one after the last."""
    row_idx = arrays.find_parent_indices(runs.start, texts.bounds)
    is_boundary = np.ones(len(route) + 1, bool)
    is_boundary[1:-1] = (row_idx[1:] != row_idx[:-1]) | (
        np.diff(runs.start) != runs.size[:-1]
    )
    is_boundary[1:-1] |= (route[1:] != route[:-1]) | is_hot[1:] | is_hot[:-1]
    # Split periodic text where an anchor recurs, so it becomes duplicates of one short passage.
    for lag in range(1, _PERIOD_RUNS + 1):
        within_window = runs.start[lag:] - runs.start[:-lag] < window_bytes
        is_boundary[lag:-1] |= within_window & (anchor[lag:] == anchor[:-lag])
    return is_boundary


def _dictionary_encode_runs(
    texts: Texts, runs: WindowRuns, window_bytes: int
) -> pa.DictionaryArray:
    """Dictionary-encode the bytes covered by each run of windows."""
    sizes = runs.size + window_bytes - 1
    chunks = [
        texts.data[arrays.concat_ranges(runs.start[start:end], sizes[start:end])]
        for start, end in arrays.split_by_weight(sizes, _ARRAY_BYTES)
    ]
    run_texts = Texts(
        np.concatenate([texts.data[:0], *chunks]), arrays.lengths_to_offsets(sizes)
    )
    return run_texts.to_arrow().dictionary_encode()


def _scan_routes(
    passages: pa.Table, min_bytes: int, format_repeats: Callable
) -> pa.Table:
    """Build suffix arrays over whole partitions and return each passage's formatted repeats."""
    passages = passages.sort_by("route")
    route_offsets = arrays.find_run_offsets(passages["route"].to_numpy())
    sizes = np.add.reduceat(
        pc.binary_length(passages["bytes"]).to_numpy(), route_offsets[:-1]
    )
    results = []
    for start, end in arrays.split_by_weight(sizes, _ARRAY_BYTES):
        batch = passages[route_offsets[start] : route_offsets[end]]
        texts = Texts.of(batch["bytes"])
        repeats = find_maximal_repeats(texts, batch["copies"].to_numpy(), min_bytes)
        passage_idx, entries = format_repeats(batch, repeats)
        bounds = arrays.find_run_offsets(passage_idx)
        join_keys = batch.select(["route", "passage"]).take(passage_idx[bounds[:-1]])
        results.append(
            join_keys.append_column("repeats", arrays.lists(entries, bounds))
        )
    return pa.concat_tables(results).combine_chunks()


def _get_first_doc_ids(passages: pa.Table, repeats: Repeats) -> np.ndarray:
    doc_ids = passages["first_doc_id"].to_numpy()[repeats.text]
    return repeats.per_occurrence(np.minimum.reduceat(doc_ids, repeats.bounds[:-1]))


def _list_groups(
    passages: pa.Table, repeats: Repeats
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the passage index and details of every repeat occurrence, sorted by passage."""
    texts = Texts.of(passages["bytes"])
    first_idx = repeats.bounds[:-1]
    starts = texts.bounds[repeats.text[first_idx]] + repeats.offset[first_idx]
    repeat_ids = [
        xxhash.xxh3_128_hexdigest(texts.data[i : i + n])
        for i, n in zip(starts, repeats.length)
    ]
    repeat_idx = repeats.per_occurrence(np.arange(len(repeat_ids)))
    entries = arrays.to_struct_array(
        repeat_id=pa.array(repeat_ids, pa.string()).take(repeat_idx),
        length=repeats.length[repeat_idx],
        n_occurrences=np.add.reduceat(
            passages["copies"].to_numpy()[repeats.text], first_idx
        )[repeat_idx],
        first_doc_id=_get_first_doc_ids(passages, repeats),
        offset=repeats.offset,
    )
    order = np.argsort(repeats.text)
    return repeats.text[order], entries.take(order)


def _merge_groups(
    passages: pa.Table, repeats: Repeats
) -> tuple[np.ndarray, pa.StructArray]:
    """Like ``_list_groups``, but merge overlapping repeats with the same ``first_doc_id`` into spans."""
    doc_ids, doc_idx = np.unique(
        _get_first_doc_ids(passages, repeats), return_inverse=True
    )
    group_keys, group_idx = np.unique(repeats.text << 32 | doc_idx, return_inverse=True)
    ends = repeats.offset + repeats.per_occurrence(repeats.length)
    group_idx, start, end = arrays.merge_spans(group_idx, repeats.offset, ends)
    first_doc_id = doc_ids[group_keys[group_idx] & 0xFFFFFFFF]
    return group_keys[group_idx] >> 32, arrays.to_struct_array(
        first_doc_id=first_doc_id, start=start, end=end
    )


def _remove_spans(block: pa.Table, passage_repeats: pa.Table) -> Columns:
    row_idx, start, end = _find_duplicate_spans(
        block["doc_id"].fill_null(_NO_ID).to_numpy(), passage_repeats
    )
    bounds = arrays.parent_indices_to_offsets(row_idx, len(block))
    utf8_texts = block["text"].cast("binary").to_pylist()
    retained_bytes = [text or b"" for text in utf8_texts]
    sizes = np.array([len(text) for text in retained_bytes])
    for row in np.unique(row_idx):
        row_spans = slice(bounds[row], bounds[row + 1])
        fragments = [
            retained_bytes[row][i:j]
            for i, j in zip([0, *end[row_spans]], [*start[row_spans], None])
        ]
        retained_bytes[row] = b"".join(fragments)
        utf8_texts[row] = "".join(
            fragment.decode(errors="ignore") for fragment in fragments
        ).encode()
    return {
        "n_bytes": sizes,
        "spans": arrays.lists(arrays.to_struct_array(start=start, end=end), bounds),
        "kept": pa.array(retained_bytes, pa.binary()),
        "text": pa.array(utf8_texts, pa.binary()).view(pa.string()),
    }


def _find_duplicate_spans(
    doc_ids: np.ndarray, passage_repeats: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map passage repeats to document offsets, and merge the spans seen in an earlier document."""
    row_idx, start = (
        pc.list_flatten(passage_repeats[name]).to_numpy() for name in ("row", "start")
    )
    n_occurrences, n_repeats = (
        pc.list_value_length(passage_repeats[name]).to_numpy()
        for name in ("row", "repeats")
    )
    repeats = arrays.combine_chunks(passage_repeats["repeats"]).flatten()
    first_doc_id, repeat_start, repeat_end = (
        field.to_numpy() for field in repeats.flatten()
    )
    passage_idx = np.repeat(np.arange(len(passage_repeats)), n_occurrences)
    repeat_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_repeats)[passage_idx], n_repeats[passage_idx]
    )
    row_idx = np.repeat(row_idx, n_repeats[passage_idx])
    start = np.repeat(start, n_repeats[passage_idx])
    is_duplicate = doc_ids[row_idx] > first_doc_id[repeat_idx]
    row_idx = row_idx[is_duplicate]
    start = start[is_duplicate]
    repeat_idx = repeat_idx[is_duplicate]
    return arrays.merge_spans(
        row_idx, start + repeat_start[repeat_idx], start + repeat_end[repeat_idx]
    )
