"""Helpers that compute expected results locally, without Spark."""

import csv
import io
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from profilecast.portable_sql import load_portable_sql, with_dependencies
from profilecast.sources.schemas import PROFILE_COLUMNS, SCHEMAS


def run_sql(data_dir, query, filters=None):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            relation = conn.read_parquet(f"{data_dir}/{table}.parquet")
            relation.filter((filters or {}).get(table, "true")).create_view(table)
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir, query, uses):
    """Return the rows of a query that depends on the library queries named in ``uses``."""
    return run_sql(data_dir, with_dependencies(f"-- uses: {uses}\n{query}"))[1]


def bag(rows):
    """Return a multiset of rows for unordered comparison, rounding floats to 9 decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(actual_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert actual_df.columns == columns
    assert bag(actual_df.collect()) == bag(rows), data_dir


def parse_csv(content):
    """Parse CSV text with ``csv.reader``. Return ``(header, records)``, or None if unreadable."""
    csv.field_size_limit(max(csv.field_size_limit(), 2 * len(content)))
    text = content.removeprefix("\N{BYTE ORDER MARK}") + "\nend of file"
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    quotes_closed = records.pop() == ["end of file"]
    if (
        quotes_closed
        and records
        and all(len(record) <= len(records[0]) for record in records)
    ):
        return records[0], records[1:]
    return None


def parse_upload_files(data_dir):
    files = pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist()
    return {file["file_key"]: parse_csv(file["content"]) for file in files}


def get_known_column_values(header, record):
    """Return a record's values for ``PROFILE_COLUMNS``, using the first of duplicate columns."""
    values_by_column = dict(reversed(list(zip(header, record))))
    return [values_by_column.get(name) for name in PROFILE_COLUMNS]


def build_json_records(rows):
    """Return a JSON record for each row of ``PROFILE_COLUMNS`` values, or None if rejected."""
    columns = {"row_no": pa.array(range(len(rows)), pa.int64())}
    for index, name in enumerate(PROFILE_COLUMNS):
        columns[name] = pa.array([row[index] for row in rows], pa.string())
    with duckdb.connect() as conn:
        conn.register("upload_rows", pa.table(columns))
        records = dict(conn.execute(load_portable_sql("attribute_records")).fetchall())
    return [records.get(row_no) for row_no in range(len(rows))]


def build_file_records(data_dir, batch_size):
    """Return ``(file_key, row_no, batch_no, record)`` for the valid rows of all readable files."""
    row_keys, rows = [], []
    for file_key, parsed in parse_upload_files(data_dir).items():
        header, records = parsed or ([], [])
        row_keys += [(file_key, row_no + 1) for row_no in range(len(records))]
        rows += [get_known_column_values(header, record) for record in records]
    result, valid_counts = [], Counter()
    for (file_key, row_no), record in zip(row_keys, build_json_records(rows)):
        if record:
            result.append(
                (file_key, row_no, valid_counts[file_key] // batch_size + 1, record)
            )
            valid_counts[file_key] += 1
    return result
