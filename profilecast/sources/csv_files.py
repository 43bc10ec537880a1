"""Read contact CSVs with per-file headers from a directory or ``(file_key, content)`` rows."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    is_valid_utf8,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from profilecast.functions import csv_text
from profilecast.operators.relational import salted_lookup_join, union_all
from profilecast.sources.contact_csv import normalize_contact_columns
from profilecast.sources.csv_ranges import (
    ERROR_HIDDEN_FILE,
    ERROR_NO_HEADER,
    ERROR_UNCLOSED_QUOTE,
    CsvScan,
)
from profilecast.sources.schemas import PROFILE_COLUMNS
from profilecast.sources.storage import list_files, escape_glob, materialize

# Number of consecutive records from one file that stay together when repartitioning.
_RECORDS_PER_SLICE = 1024

_ERROR_NOT_UTF8 = "not UTF-8"
_ERROR_TOO_MANY_FIELDS = "a record has more cells than the header"


def load_files(spark: SparkSession, uri: str) -> DataFrame:
    """Load each file under a directory or bucket prefix as one ``(file_key, content)`` row."""
    return _read_file_contents(spark.read, uri).union(list_skipped_files(spark, uri))


def stream_files(spark: SparkSession, uri: str) -> DataFrame:
    """Stream files arriving under ``uri``, excluding those returned by ``list_skipped_files``."""
    return _read_file_contents(spark.readStream, uri)


def list_skipped_files(spark: SparkSession, uri: str) -> DataFrame:
    """Return the files that Spark's readers skip: empty ones, and hidden ones with null content."""
    files = [file for file in list_files(spark, uri) if file.is_hidden or not file.size]
    keys = [file.path for file in files]
    contents = [None if file.size else "" for file in files]
    columns = {
        "file_key": pa.array(keys, pa.string()),
        "content": pa.array(contents, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def _read_file_contents(
    reader: DataFrameReader | DataStreamReader, uri: str
) -> DataFrame:
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files_df = reader.load(
        escape_glob(uri), "binaryFile", schema, recursiveFileLookup=True
    )
    return files_df.filter("length > 0").selectExpr(
        "path AS file_key", "string(content) AS content"
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Return ``(file_key, problem, header, records)``, one row per file.

    For an unreadable file, ``problem`` holds the error, and ``header`` and ``records`` are null.
    Otherwise ``header`` holds the column names and ``records`` the raw text of each data record.
    """
    content = col("content")
    last_line = expr("try_element_at(lines, -1)")
    last_cells = csv_text.split_cells(csv_text.extract_first_record(last_line))
    error = (
        when(content.isNull(), ERROR_HIDDEN_FILE)
        .when(~is_valid_utf8(content), _ERROR_NOT_UTF8)
        .when(last_line.isNull(), ERROR_NO_HEADER)
        .when(~csv_text.starts_with_record(last_line), ERROR_UNCLOSED_QUOTE)
        .when(size(last_cells) > size("header"), _ERROR_TOO_MANY_FIELDS)
    )
    return (
        files_df.withColumn(
            "header", csv_text.split_cells(csv_text.extract_first_record(content))
        )
        .withColumn("lines", csv_text.split_records(content, size("header")))
        .withColumn("problem", error)
        .selectExpr(
            "file_key",
            "problem",
            "if(problem IS NULL, header, NULL) AS header",
            "if(problem IS NULL, slice(lines, 2, size(lines)), NULL) AS records",
        )
    )


def explode_csv_records(files_df: DataFrame) -> DataFrame:
    """Return ``file_key``, ``problem``, a 1-based ``row_no`` and the profile columns per record.

    An unreadable or header-only file produces one row with a null ``row_no``.

    Each file is split into records in its input partition. The records are then repartitioned
    before further parsing, so that one large file does not cause a straggler task.
    """
    file_columns = ["file_key", "problem"]
    return _map_columns_by_header(
        parse_csv_files(files_df)
        .select(*file_columns, _header_indices().alias("places"), "records")
        .selectExpr(
            *file_columns, "places", "posexplode_outer(records) AS (position, record)"
        )
        .repartition("file_key", expr(f"position div {_RECORDS_PER_SLICE}"))
        .withColumn("cells", csv_text.split_cells(col("record")))
        .withColumn("row_no", expr("position + 1L"))
    )


def read_csv_folder(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files of any size under ``uri``, with the same output as ``explode_csv_records``."""
    scan = CsvScan.of(spark, uri)
    records_df = scan.records().select(
        col("file").alias("file_key"),
        col("record_no").alias("row_no"),
        is_valid_utf8("record").alias("is_utf8"),
        csv_text.split_cells(col("record")).alias("cells"),
    )
    records_df = materialize(records_df, "records")
    file_stats_df = records_df.groupBy("file_key").agg(
        expr("max(if(row_no = 0, cells, NULL)) AS header"),
        expr("bool_and(is_utf8) AS is_utf8"),
        expr("max(size(cells)) AS width"),
        expr("max(row_no) AS n_rows"),
    )
    scan_results = [list(scan.problems), list(scan.problems.values())]
    schema = pa.schema({"file_key": pa.string(), "problem": pa.string()})
    error = coalesce(
        when(~col("is_utf8"), _ERROR_NOT_UTF8),
        "problem",
        when(col("width") > size("header"), _ERROR_TOO_MANY_FIELDS),
    )
    files_df = materialize(
        spark.createDataFrame(pa.table(scan_results, schema=schema))
        .join(file_stats_df, "file_key", "left")
        .select(
            "file_key",
            error.alias("problem"),
            _header_indices().alias("places"),
            "n_rows",
        ),
        "files",
    )
    joined_df = salted_lookup_join(
        records_df.filter("row_no > 0"), files_df, "file_key", spread_by="row_no"
    )
    invalid_or_empty_files_df = files_df.filter("problem IS NOT NULL OR n_rows = 0")
    return _map_columns_by_header(
        union_all([joined_df.filter("problem IS NULL"), invalid_or_empty_files_df])
    )


def _header_indices() -> Column:
    """Return the 0-based index of each profile column in ``header``, or -1 if it is absent."""
    return array(
        [array_position("header", name).cast("int") - 1 for name in PROFILE_COLUMNS]
    )


def _map_columns_by_header(df: DataFrame) -> DataFrame:
    profile_exprs = [
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(PROFILE_COLUMNS)
    ]
    return normalize_contact_columns(
        df.selectExpr("file_key", "problem", "row_no", *profile_exprs)
    )
