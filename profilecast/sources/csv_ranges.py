"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV in a single task, because a task that starts mid-file cannot know
whether it is inside a quoted field. This module scans the file as plain lines, in byte ranges. The
first pass summarizes each range for both initial quote states: how many records start in it, and
whether it ends inside quotes. Chaining the summaries resolves the actual state of every range, and
a second pass splits and numbers the records within each range. Only fragments of records that span
a range boundary are shuffled.

A multipart CSV is read the same way, with the state carried across its consecutive part files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from profilecast.functions.csv_text import RECORD_PATTERN
from profilecast.operators.spooling import spool_batches
from profilecast.sources.storage import StoredFile, list_files, escape_glob, read_bytes

# Matches a complete record, or all remaining text if the record has an unclosed quote.
_FRAGMENT_PATTERN = re.compile(
    rf"[\r\n]*+(?:({RECORD_PATTERN})[\r\n]|(.+)|\Z)".encode(), re.DOTALL
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "row_no": pa.int64(),
        "text": pa.binary(),
        # Range index for a fragment of a record that spans ranges; null for a complete record.
        "part_at": pa.int64(),
    }
)
_SNIFF_SAMPLE_BYTES = 1 << 16
_SNIFF_SAMPLE_COUNT = 16

ERROR_HIDDEN_FILE = "its name hides it from Spark"
ERROR_NO_HEADER = "no header"
ERROR_UNCLOSED_QUOTE = "a quoted cell never closes"


class UnreadableCsvError(ValueError):
    """Raised when the source exists but cannot be read reliably as CSV."""


class _RangeMetadata(NamedTuple):
    """A byte range's source CSV, index, initial quote state, offsets and expected record count."""

    source: str
    place: int
    is_open: bool
    records_before: int
    rows_in_earlier_files: int
    n_records: int


@dataclass(frozen=True)
class CsvScan:
    """Result of the first pass over the files at or under a URI.

    ``problems`` maps every file to the error detected in that pass, or None if there was none.
    """

    problems: dict[str, str | None]
    _lines: DataFrame
    _separator: bytes
    _ranges: dict[tuple[str, int], _RangeMetadata]

    @classmethod
    def of(cls, spark: SparkSession, uri: str, multipart: bool = False) -> CsvScan:
        """Scan the files. With ``multipart``, treat them as a single CSV named ``uri``."""
        files = list_files(spark, uri)
        separator = (
            multipart and _detect_part_separator(spark, files)
        ) or _detect_line_separator(spark, files)
        lines_df = spark.read.text(
            escape_glob(uri), lineSep=separator, recursiveFileLookup=True
        )
        lines_df = lines_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "binary(value) AS line",
        )
        summaries_df = lines_df.mapInArrow(
            partial(_summarize_ranges, separator.encode()),
            "file STRING, start BIGINT, n_records ARRAY<BIGINT>, ends_open ARRAY<BOOLEAN>",
        )
        # Safe to collect: one small row per input split, and Spark's plan already lists each split.
        ranges, scan_errors = _resolve_ranges(
            sorted(summaries_df.collect()), uri if multipart else None
        )
        default_errors = {
            x.path: ERROR_HIDDEN_FILE if x.is_hidden and x.size else ERROR_NO_HEADER
            for x in files
        }
        return cls(default_errors | scan_errors, lines_df, separator.encode(), ranges)

    def records(self) -> DataFrame:
        """Return ``(file, record_no, row_no, record)``, skipping empty lines.

        ``record_no`` is the index within the file, with the header at 0. ``row_no`` numbers the
        data records from 1, across all files in name order.
        """
        # Use plain tuples, since the broadcast value must unpickle without this package.
        ranges = {
            range_key: tuple(metadata) for range_key, metadata in self._ranges.items()
        }
        broadcast_ranges = self._lines.sparkSession.sparkContext.broadcast(ranges)
        split_ranges = partial(
            _split_ranges_into_records, self._separator, broadcast_ranges
        )
        fragments_df = self._lines.mapInArrow(
            split_ranges, from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        key_columns = ["file", "record_no", "row_no"]
        complete_df = fragments_df.where("part_at IS NULL").selectExpr(
            *key_columns, "string(text) AS record"
        )
        if not any(metadata.is_open for metadata in self._ranges.values()):
            return complete_df
        fragments_sql = (
            "sort_array(collect_list(struct(part_at, string(text) AS text))).text"
        )
        grouped_fragments = fragments_df.where("part_at IS NOT NULL").groupBy(
            key_columns
        )
        return complete_df.union(
            grouped_fragments.agg(expr(f"array_join({fragments_sql}, '')"))
        )

    def first_header(self) -> str:
        """Return the first record of the first file that has one."""
        source = next(
            metadata.source for metadata in self._ranges.values() if metadata.n_records
        )
        limit = 2
        while True:
            rows = self._first_lines(source, limit)
            fragments, in_quotes = _split_records(
                b"".join(row.line + self._separator for row in rows), False
            )
            if len(fragments) > in_quotes:
                return fragments[0].decode(errors="replace")
            if len(rows) < limit:
                raise UnreadableCsvError(f"{source} changed while it was being read")
            limit *= 4

    def _first_lines(self, source: str, limit: int) -> list[Row]:
        files = {
            file
            for (file, _), metadata in self._ranges.items()
            if metadata.source == source
        }
        rows = []
        for file in sorted(files):
            rows += self._lines.where(col("file") == file).take(limit - len(rows))
            if len(rows) == limit:
                break
        return rows


def _detect_line_separator(spark: SparkSession, files: list[StoredFile]) -> str:
    """Return CR or LF, whichever appears in more samples of the largest file.

    Both yield the same records, but a span of text without the separator is read by a single task.
    """
    if not files:
        return "\n"
    largest_file = max(files, key=attrgetter("size"))
    step = max(largest_file.size // _SNIFF_SAMPLE_COUNT, _SNIFF_SAMPLE_BYTES)
    offsets = range(0, max(largest_file.size - _SNIFF_SAMPLE_BYTES, 1), step)
    samples = [
        read_bytes(spark, largest_file.path, _SNIFF_SAMPLE_BYTES, offset)
        for offset in offsets
    ]
    cr_count, lf_count = (
        sum(separator in sample for sample in samples) for separator in (b"\r", b"\n")
    )
    return "\r" if cr_count > lf_count else "\n"


def _detect_part_separator(spark: SparkSession, files: list[StoredFile]) -> str | None:
    """Return the line separator a multipart CSV was split on, or None if it was not split."""
    leading_parts = [file for file in files if file.size and not file.is_hidden][:-1]
    last_bytes = {
        read_bytes(spark, file.path, start=file.size - 1) for file in leading_parts
    }
    if last_bytes and last_bytes not in ({b"\n"}, {b"\r"}):
        raise UnreadableCsvError(
            f"the parts from {leading_parts[0].path} on are not cut at one line end"
        )
    return last_bytes.pop().decode() if last_bytes else None


def _resolve_ranges(
    summaries: list[Row], multipart_uri: str | None
) -> tuple[dict[tuple[str, int], _RangeMetadata], dict[str, str | None]]:
    """Return the metadata for each range and the error, if any, for each CSV."""
    ranges, errors, row_offset = {}, {}, 0
    for source, source_summaries in groupby(
        summaries, lambda summary: multipart_uri or unquote(summary.file)
    ):
        in_quotes, total_records = False, 0
        for range_index, summary in enumerate(source_summaries):
            n_records = summary.n_records[in_quotes]
            metadata = _RangeMetadata(
                source, range_index, in_quotes, total_records, row_offset, n_records
            )
            ranges[summary.file, summary.start] = metadata
            in_quotes = summary.ends_open[in_quotes]
            total_records = total_records + n_records
        errors[source] = (
            ERROR_UNCLOSED_QUOTE
            if in_quotes
            else None if total_records else ERROR_NO_HEADER
        )
        row_offset += max(total_records - 1, 0)
    return ranges, errors


def _split_records(text: bytes, in_quotes: bool) -> tuple[list[bytes], bool]:
    """Split complete lines into records, and return whether the last record is incomplete.

    If the text starts ``in_quotes``, the first fragment continues an earlier record.
    """
    matches = _FRAGMENT_PATTERN.findall(b'"' * in_quotes + text)
    fragments = [
        complete or incomplete
        for complete, incomplete in matches
        if complete or incomplete
    ]
    if in_quotes:
        fragments[0] = fragments[0][1:]
    return fragments, any(incomplete for _, incomplete in matches[-2:])


def _group_text_by_range(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Yield each range's ``(file, start)`` key with its text, in chunks of complete lines."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], bytes]]:
        for batch in batches:
            file, start, line = batch.columns
            is_boundary = pc.or_(
                pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1])
            )
            ends = [
                index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()
            ] + [len(batch)]
            for begin, end in zip([0, *ends], ends):
                text = separator.join(
                    [*line[begin:end].to_numpy(zero_copy_only=False), b""]
                )
                yield (file[begin].as_py(), start[begin].as_py()), text

    for range_key, group in groupby(iter_chunks(), itemgetter(0)):
        yield range_key, map(itemgetter(1), group)


def _summarize_ranges(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one summary per range, with array entries for starting outside and inside quotes."""
    for (file, start), chunks in _group_text_by_range(separator, batches):
        n_records, in_quotes = [0, 0], [False, True]
        for chunk in chunks:
            results_by_state = {
                state: _split_records(chunk, state) for state in set(in_quotes)
            }
            for initial_state, state in enumerate(in_quotes):
                fragments, in_quotes[initial_state] = results_by_state[state]
                n_records[initial_state] += len(fragments) - state
        summary = {
            "file": file,
            "start": start,
            "n_records": n_records,
            "ends_open": in_quotes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_ranges_into_records(
    separator: bytes, ranges: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _group_text_by_range(
        separator, spool_batches(batches)
    ):
        metadata = _RangeMetadata(
            *ranges.value.get((file, start), (unquote(file), 0, False, 0, 0, -1))
        )
        next_record_no = metadata.records_before - metadata.is_open
        for fragments, is_partial in _iter_record_chunks(chunks, metadata.is_open):
            record_numbers = range(next_record_no, next_record_no + len(fragments))
            columns = [
                [metadata.source] * len(fragments),
                list(record_numbers),
                [metadata.rows_in_earlier_files + n for n in record_numbers],
                fragments,
                [
                    (
                        metadata.place
                        if is_partial or n < metadata.records_before
                        else None
                    )
                    for n in record_numbers
                ],
            ]
            yield pa.record_batch(columns, schema=_FRAGMENT_SCHEMA)
            next_record_no += len(fragments)
        if next_record_no != metadata.records_before + metadata.n_records:
            raise UnreadableCsvError(
                f"{file}, or Spark's division of it, changed between two scans"
            )


def _iter_record_chunks(
    chunks: Iterable[bytes], in_quotes: bool
) -> Iterator[tuple[list[bytes], bool]]:
    """Yield lists of records that end in the range, then any trailing one flagged as partial."""
    pending_fragments = []
    for chunk in chunks:
        starts_in_quotes = in_quotes
        fragments, in_quotes = _split_records(chunk, starts_in_quotes)
        remainder = [fragments.pop()] if in_quotes else []
        if starts_in_quotes and fragments:
            fragments[0], pending_fragments = (
                b"".join([*pending_fragments, fragments[0]]),
                [],
            )
        pending_fragments += remainder
        yield fragments, False
    if in_quotes:
        yield [b"".join(pending_fragments)], True
