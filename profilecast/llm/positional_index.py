"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a Parquet table with one row per segment and term. Each segment holds a few megabytes
of whole documents, so postings for even the most frequent term are distributed across the cluster,
and a match never spans segments. Positions are delta-encoded word offsets within the segment.
Each segment also has a metadata row, with a null term, that lists its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from profilecast.llm import arrays
from profilecast.llm.arrays import Texts, Words
from profilecast.llm.corpus import TERMS, select_id_and_text
from profilecast.operators.relational import salted_lookup_join
from profilecast.sources.storage import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "frequency": pa.int32(),
        "gaps": pa.list_(pa.int32()),
        "doc_id": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "phrase": pa.string(),
        "segment": pa.int64(),
        "row": pa.int32(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Approximate number of candidate matches a task evaluates at once.
_CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored at ``path``. Documents are keyed by ``segment`` and ``row``, not ``doc_id``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index every word in ``docs`` without a shuffle, writing to the new directory ``path``."""
        index_df = select_id_and_text(docs).mapInArrow(
            partial(_index_segments, segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
        )
        writer = index_df.write.option("parquet.enable.dictionary", "false")
        writer.parquet(path, compression="zstd")
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``row``, ``doc_id`` and ``n_words`` for every indexed document."""
        entries = posexplode(arrays_zip("doc_id", "n_words")).alias("row", "entry")
        metadata_df = self._rows().where("term IS NULL").select("segment", entries)
        return metadata_df.select("segment", "row", "entry.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Match the words of each distinct ``phrase`` in order, with up to ``slop`` intervening words.

        Returns ``phrase``, ``segment``, ``row``, ``doc_id``, ``start`` and ``end`` (zero-based word
        offsets, end exclusive) for the shortest match at each start. A phrase with no words has no
        matches. Each phrase is searched only in the segments that contain its rarest term.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        words = TERMS.words(col("phrase")).cast("array<binary>")
        terms = phrases.select("phrase").distinct()
        terms = terms.select("phrase", posexplode(words).alias("offset", "term"))
        # Materialize so Spark has size statistics when it chooses a join strategy for the postings.
        distinct_terms = materialize(terms.select("term").distinct(), "terms")
        postings = self._rows().join(distinct_terms, "term", "left_semi")

        frequencies = postings.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        query_plans = (
            salted_lookup_join(terms, frequencies, "term", spread_by="phrase")
            .groupBy("phrase")
            .agg(
                expr(
                    "sort_array(collect_list(struct(frequency, offset, term))) AS steps"
                )
            )
            .selectExpr(
                "steps[0].term AS term",
                "phrase",
                "steps.term AS terms",
                "steps.offset AS offsets",
            )
        )
        segment_queries = (
            postings.select("segment", "term").join(query_plans, "term").drop("term")
        )
        segments = postings.unionByName(self._rows().where("term IS NULL"))
        return (
            segments.groupBy("segment")
            .cogroup(
                segment_queries.withColumnRenamed("segment", "visited").groupBy(
                    "visited"
                )
            )
            .applyInArrow(
                lambda rows, queries: _search_segment(rows, queries, slop),
                from_arrow_schema(_MATCH_SCHEMA),
            )
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.path
        )


def _index_segments(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        arrays.slice_batches(batches, size), first_segment_id
    ):
        words = Words.of(Texts.of(batch["text"]), TERMS)
        encoded = words.values.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        positions = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        ).astype(np.int32)
        frequency = np.bincount(term_ids)
        bounds = arrays.lengths_to_offsets(frequency)
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[bounds[:-1]] = positions[bounds[:-1]]
        yield _build_index_rows(
            segment_id,
            term=encoded.dictionary,
            frequency=frequency,
            gaps=arrays.lists(gaps, bounds),
        )
        segment_bounds = np.array([0, len(batch)])
        yield _build_index_rows(
            segment_id,
            doc_id=arrays.lists(batch["doc_id"], segment_bounds),
            n_words=arrays.lists(words.counts, segment_bounds),
        )


def _build_index_rows(
    segment_id: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        null_columns | columns | {"segment": pa.repeat(segment_id, n_rows)}
    ).cast(_INDEX_SCHEMA)


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term id, position) keys."""

    _NOWHERE = (1 << 32) - 2

    def __init__(self, rows: pa.Table):
        self.frequency = rows["frequency"].to_numpy()
        self.bounds = arrays.lengths_to_offsets(self.frequency)
        prefix_sums = arrays.lengths_to_offsets(
            pc.list_flatten(rows["gaps"]).to_numpy()
        )
        base = (np.arange(len(rows)) << 32) - prefix_sums[self.bounds[:-1]]
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(base, self.frequency), np.iinfo(np.int64).max
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self.keys[
                arrays.concat_ranges(self.bounds[term_ids], self.frequency[term_ids])
            ]
            & 0xFFFFFFFF
        )

    def next_position(
        self, term_ids: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or ``_NOWHERE`` if none."""
        next_keys = self.keys[
            np.searchsorted(self.keys, (term_ids << 32) + min_position)
        ]
        return np.minimum(next_keys - (term_ids << 32), self._NOWHERE)


def _search_segment(rows: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    metadata = rows.filter(rows["term"].is_null())
    rows = rows.filter(rows["term"].is_valid())
    doc_ids = pc.list_flatten(metadata["doc_id"])
    doc_bounds = arrays.lengths_to_offsets(
        pc.list_flatten(metadata["n_words"]).to_numpy()
    )
    postings = _Postings(rows)

    term_ids = pc.index_in(pc.list_flatten(queries["terms"]), rows["term"])
    term_ids = term_ids.fill_null(-1).to_numpy().astype(np.int64)
    offsets = pc.list_flatten(queries["offsets"]).to_numpy()
    bounds = arrays.lengths_to_offsets(
        pc.list_value_length(queries["terms"]).to_numpy()
    )
    candidates = np.flatnonzero(np.minimum.reduceat(term_ids, bounds[:-1]) >= 0)
    ordered_ids = np.empty_like(term_ids)
    ordered_ids[np.repeat(bounds[:-1], np.diff(bounds)) + offsets] = term_ids

    results = [_MATCH_SCHEMA.empty_table()]
    costs = postings.frequency[term_ids[bounds[candidates]]].astype(np.int64) * (
        slop + 1
    )
    for lo, hi in arrays.split_by_weight(costs, _CANDIDATES_PER_BATCH):
        phrase_idx, start = _intersect_postings(
            postings, term_ids, offsets, bounds, candidates[lo:hi], slop
        )
        length = np.diff(bounds)[phrase_idx]
        end = (
            _find_phrase_ends(postings, ordered_ids, bounds[phrase_idx], length, start)
            if slop
            else start + length
        )
        row_idx = arrays.find_parent_indices(start, doc_bounds)
        columns = [
            queries["phrase"].take(phrase_idx),
            pa.repeat(metadata["segment"][0], len(row_idx)),
            row_idx,
            doc_ids.take(row_idx),
            start - doc_bounds[row_idx],
            end - doc_bounds[row_idx],
        ]
        is_match = end <= np.minimum(start + length + slop, doc_bounds[row_idx + 1])
        results.append(
            pa.table(columns, names=_MATCH_SCHEMA.names)
            .filter(is_match)
            .cast(_MATCH_SCHEMA)
        )
    return pa.concat_tables(results)


def _intersect_postings(
    postings: _Postings,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    bounds: np.ndarray,
    phrase_idx: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase indices and starts where every term is at most ``slop`` after its offset.

    Candidate starts come from the rarest term's postings minus its offset, and are filtered by the
    remaining terms in ascending order of frequency.
    """
    rarest_term = term_ids[bounds[phrase_idx]]
    phrase_idx = np.repeat(phrase_idx, postings.frequency[rarest_term])
    start = (postings.positions(rarest_term) - offsets[bounds[phrase_idx]])[
        :, None
    ] - np.arange(slop + 1)
    candidate_keys = np.unique((phrase_idx[:, None] << 32 | start)[start >= 0])
    phrase_idx = candidate_keys >> 32
    start = candidate_keys & 0xFFFFFFFF
    for rank in range(1, np.diff(bounds)[phrase_idx].max(initial=0)):
        term_idx = np.minimum(bounds[phrase_idx] + rank, bounds[phrase_idx + 1] - 1)
        expected_position = start + offsets[term_idx]
        within_slop = (
            postings.next_position(term_ids[term_idx], expected_position)
            <= expected_position + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    return phrase_idx, start


def _find_phrase_ends(
    postings: _Postings,
    term_ids: np.ndarray,
    first_idx: np.ndarray,
    length: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return each phrase's end position, matching its first term at ``start`` and the rest greedily."""
    matches_start = postings.next_position(term_ids[first_idx], start) == start
    end = np.where(matches_start, start + 1, np.iinfo(np.uint32).max)
    for offset in range(1, length.max(initial=0)):
        active_idx = np.flatnonzero(length > offset)
        end[active_idx] = (
            postings.next_position(
                term_ids[first_idx[active_idx] + offset], end[active_idx]
            )
            + 1
        )
    return end
