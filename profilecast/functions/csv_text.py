"""Column expressions for parsing CSV text.

The dialect is RFC 4180 with spreadsheet-style leniency: LF, CRLF and a bare CR each end a record,
a quote inside an unquoted cell is literal, and text after a closing quote is appended to the cell.
``from_csv`` is unsuitable because it requires a single record and a fixed schema. All repeated
groups below are possessive, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

_CELL = r'(?:"(?:[^"]+|"")*+"|(?!"))[^,\r\n]*+'
_LINE_END = r"(?=[\r\n]|\z)"
_RECORD_PREFIX = r"(?:\A\x{FEFF})?+[\r\n]*+(?!\z)"

# Matches the cells of one record. Compatible with both Java and Python regex syntax.
RECORD_PATTERN = rf"{_CELL}(?:,{_CELL})*+"
_RECORD = RECORD_PATTERN + _LINE_END


def extract_first_record(content: Column) -> Column:
    """Return the first record, or ``''`` if it is missing or has an unclosed quote."""
    return regexp_extract(content, rf"\A{_RECORD_PREFIX}({_RECORD})", 1)


def split_records(content: Column, max_cells: Column) -> Column:
    """Split file content into records, skipping a byte-order mark and empty lines.

    A record with more than ``max_cells`` cells or an unclosed quote consumes the remaining text,
    so the file is valid if and only if the last element is valid.
    """
    pattern = format_string(
        rf"\G{_RECORD_PREFIX}({_CELL}(?:,{_CELL}){{0,%d}}+{_LINE_END}|(?s:.++))",
        max_cells - 1,
    )
    return regexp_extract_all(content, pattern, 1)


def starts_with_record(text: Column) -> Column:
    """Check that the first record of ``text`` has no unclosed quotes."""
    return text.rlike(rf"\A{_RECORD}")


def is_within_cell_limit(record: Column, max_cells: int) -> Column:
    """Check whether a record has at most ``max_cells`` cells."""
    return record.rlike(rf"\A{_CELL}(?:,{_CELL}){{0,{max_cells - 1}}}+\z")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values."""
    return transform(split_raw_cells(record), unquote)


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_CELL}),"), 1)


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes."""
    value = regexp_replace(cell, r'(?s)\A"|"("|.*+)', "$1")
    return when(cell.startswith('"'), value).otherwise(cell)
