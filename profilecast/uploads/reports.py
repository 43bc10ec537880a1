"""Convert a contact CSV to stored records, with reports of rejects, warnings and row counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from profilecast.session import run_concurrently
from profilecast.sources.contact_csv import read_contact_csv
from profilecast.sources.schemas import LIST_COLUMNS
from profilecast.sources.storage import Folder
from profilecast.uploads.records import (
    ERROR_NO_IDENTIFIER,
    count_conversion_results,
    convert_rows,
    get_valid_attributes,
)


def convert_csv(uri: str, folder: Folder, order_column: str | None = None) -> DataFrame:
    """Convert a CSV, write the output and its reports, and return ``(row_no, record)``."""
    converted_df = write_converted_rows(uri, folder, order_column)
    write_conversion_reports(converted_df, folder)
    return converted_df.filter("is_valid").select("row_no", "record")


def write_converted_rows(
    uri: str, folder: Folder, order_column: str | None = None
) -> DataFrame:
    """Convert every row of a CSV, overwrite the ``converted`` table, and return it."""
    raw_df = read_contact_csv(folder.spark, uri, order_column)
    return folder.replace(
        "converted", convert_rows(raw_df.withColumn("file_key", lit(uri)))
    )


def write_conversion_reports(
    converted_df: DataFrame, folder: Folder, count_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rejects``, ``phone_warnings`` and ``row_counts``, and return ``row_counts``."""
    key_cols = ["file_key", "row_no"]
    rejected_df = converted_df.filter("NOT is_valid").select(*key_cols, "rejected.*")
    reports = {
        "rejects": rejected_df.withColumn("reason", lit(ERROR_NO_IDENTIFIER)),
        "phone_warnings": converted_df.filter("warning IS NOT NULL").select(
            *key_cols, "warning.*"
        ),
        "row_counts": count_conversion_results(converted_df, *count_by),
    }
    write_tasks = [partial(folder.replace, name, df) for name, df in reports.items()]
    *_, counts_df = run_concurrently(folder.spark, write_tasks)
    return counts_df


def preview_conversion(raw_df: DataFrame, n_rows: int) -> DataFrame:
    """Preview converted lists and birth dates for the valid rows among the first ``n_rows``."""
    head_df = raw_df.orderBy("row_no").limit(n_rows)
    return get_valid_attributes(head_df).select("row_no", *LIST_COLUMNS, "dob")
