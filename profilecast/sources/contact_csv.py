"""Contact CSV I/O for one large file, whole or split, or a directory of files sharing a header.

Readers return ``row_no`` and the profile columns. Profile columns are strings, with missing
values as null.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    is_valid_utf8,
    raise_error,
    when,
)

from profilecast.functions import csv_text
from profilecast.sources.csv_ranges import ERROR_NO_HEADER, CsvScan, UnreadableCsvError
from profilecast.sources.schemas import PROFILE_COLUMNS
from profilecast.sources.storage import create_overwrite_writer

# Null markers written by spreadsheets and data tools. They are matched exactly.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def build_object_uri(bucket: str, key: str, scheme: str = "s3a") -> str:
    """Build the URI of an object in a bucket. Credentials come from Spark's filesystem config."""
    return f"{scheme}://{bucket}/{key.lstrip('/')}"


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Convert every column to a string for CSV output, serializing arrays as JSON."""
    cast_funcs = {
        name: "to_json" if "array" in dtype else "string" for name, dtype in df.dtypes
    }
    return df.selectExpr(
        *(f"{func}(`{name}`) AS `{name}`" for name, func in cast_funcs.items())
    )


def normalize_contact_columns(
    df: DataFrame, missing: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Replace the ``missing`` strings with null in profile columns, and add absent ones as null.

    Other columns, such as ``row_no``, are kept and placed first.
    """
    input_columns = df.columns
    passthrough_columns = [
        f"`{name}`" for name in input_columns if name not in PROFILE_COLUMNS
    ]
    null_values_sql = ", ".join(map(_quote_sql_literal, missing)) or "NULL"
    profile_exprs = [
        (
            f"if({name} IN ({null_values_sql}), NULL, {name}) AS {name}"
            if name in input_columns
            else f"string(NULL) AS {name}"
        )
        for name in PROFILE_COLUMNS
    ]
    return df.selectExpr(*passthrough_columns, *profile_exprs)


def write_contact_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files using RFC 4180 quoting, each with a header.

    Null and ``''`` both become an empty cell; every other value is written unchanged.
    """
    create_overwrite_writer(cast_columns_to_string(df), path).csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_contact_csv(
    spark: SparkSession,
    uri: str,
    order_column: str | None = None,
    missing: Sequence[str] = NULL_VALUES,
    in_parts: bool = False,
) -> DataFrame:
    """Read a contact CSV file or directory, matching columns by exact header name.

    ``uri`` is a literal path, not a glob. ``row_no`` numbers the records from 1, across the files
    in name order, or comes from ``order_column``, which must hold a unique integer in every row.
    Large files are split across multiple tasks.

    With ``in_parts``, the files are read in name order as one CSV with a single header, as
    produced by ``split -l``. They must be uncompressed and split after the same line terminator,
    which may fall inside a quoted cell.

    Raises, at the latest on the first action, if the source is missing, has no header, is not
    UTF-8, has an unclosed quote or has a record with more cells than its header, or if the files
    in a directory have different headers.
    """
    scan = CsvScan.of(spark, uri, in_parts)
    for file, error in scan.problems.items():
        if error not in (None, ERROR_NO_HEADER):
            raise UnreadableCsvError(f"{file} cannot be read: {error}")
    if all(scan.problems.values()):
        raise UnreadableCsvError(f"{uri} has {ERROR_NO_HEADER}")
    header_text = scan.first_header()
    header = next(csv.reader([header_text]))
    if order_column is not None and order_column not in header:
        raise UnreadableCsvError(f"{uri} has no column {order_column!r}")

    def raise_row_error(message: str) -> Column:
        return raise_error(
            format_string(f"%s has {message} at row %d", "file", "row_no")
        )

    record = col("record")
    is_header = col("record_no") == 0
    is_data = (
        when(~is_valid_utf8(record), raise_row_error("text that is not UTF-8"))
        .when(is_header & (record != header_text), raise_row_error("another header"))
        .when(
            ~csv_text.is_within_cell_limit(record, len(header)),
            raise_row_error("more cells than the header"),
        )
        .otherwise(~is_header)
    )
    df = (
        scan.records()
        .filter(is_data)
        .withColumn("cells", csv_text.split_raw_cells(record))
    )

    def get_cell(name: str) -> Column:
        return csv_text.unquote(get("cells", header.index(name)))

    if order_column is not None:
        invalid_order_error = raise_error(
            f"{order_column} must hold an integer in every row"
        )
        df = df.withColumn(
            "row_no",
            coalesce(get_cell(order_column).try_cast("bigint"), invalid_order_error),
        )
    profile_exprs = [
        get_cell(name).alias(name) for name in PROFILE_COLUMNS if name in header
    ]
    return normalize_contact_columns(df.select("row_no", *profile_exprs), missing)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
