"""Lenient parsing of list-valued cells in contact files."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, to_json, transform, when

from profilecast.functions.json_text import (
    compact_json,
    is_json_of_any_size,
    to_json_string,
)
from profilecast.functions.text import strip_padding

# Fast path: most cells are already compact JSON string arrays and need no parsing.
_PLAIN_ITEM = r'"(?:[^"\\\x00-\x1f]+|\\["\\bfnrt])*+"'
_PLAIN_LIST = rf"\A\[(?:{_PLAIN_ITEM}(?:,{_PLAIN_ITEM})*+)?\]\z"


def classify_list_cell(cell: Column) -> Column:
    """Classify a cell as ``scalar``, ``json``, or ``fallback`` if it needs repair."""
    return (
        when(~cell.startswith("["), "scalar")
        .when(cell.rlike(_PLAIN_LIST) | is_json_of_any_size(cell), "json")
        .when(cell.isNotNull(), "fallback")
    )


def list_cell_json(cell: Column) -> Column:
    """Convert a list cell to compact JSON text, preserving nulls.

    A cell that does not start with ``[`` becomes a string. A valid array keeps its elements and
    their types. Anything else is split on commas into an array of strings.
    """
    return (
        when(cell.isNull() | (cell == "[]") | cell.rlike(_PLAIN_LIST), cell)
        .when(~cell.startswith("["), to_json_string(cell))
        .when(is_json_of_any_size(cell), compact_json(cell))
        .otherwise(_repair_list_cell(cell))
    )


def _repair_list_cell(cell: Column) -> Column:
    content = btrim(cell, lit("[]"))
    items = transform(
        split(content, ","), lambda x: btrim(strip_padding(x), lit("\"'"))
    )
    return when(content == "", "[]").otherwise(to_json(items))
