"""Dry run of a contact CSV upload: runs every step except sending requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from profilecast.delivery.batching import assign_batch_numbers
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.sources.contact_csv import build_object_uri, read_contact_csv
from profilecast.sources.storage import Folder
from profilecast.uploads.records import convert_rows
from profilecast.uploads.reports import preview_conversion, write_conversion_reports


def dry_run_csv(
    source: str,
    folder: Folder,
    bucket: str | None = None,
    batch_size: int = DeliveryPolicy.batch_size,
    n_preview_rows: int = 5,
    in_parts: bool = False,
) -> DataFrame:
    """Convert the CSV at ``source``, a path or a key in ``bucket``, and return its row counts.

    Requires no endpoint or token. Writes ``records`` with their batch numbers, ``rejects``,
    ``phone_warnings``, ``preview`` and ``row_counts``, overwriting any previous dry run in
    ``folder``. Raises an error if the source is unreadable. ``in_parts`` is passed to
    ``read_contact_csv``.
    """
    if folder.exists("batches"):
        raise FileExistsError(f"{folder.root} holds the state of an upload")
    uri = build_object_uri(bucket, source) if bucket else source
    cells = folder.replace(
        "cells", read_contact_csv(folder.spark, uri, in_parts=in_parts)
    )
    converted = folder.replace(
        "converted", convert_rows(cells.withColumn("file_key", lit(uri)))
    )
    records = converted.filter("is_valid").select("file_key", "row_no", "record")
    folder.replace("records", assign_batch_numbers(records, batch_size))
    folder.replace("preview", preview_conversion(cells, n_preview_rows))
    return write_conversion_reports(converted, folder)


def read_dry_run_rows(folder: Folder) -> DataFrame:
    """Read each row's dry-run result: its record and batch number, or nulls if rejected."""

    def read_flagged_rows(table: str, flag_col: str) -> DataFrame:
        return folder.read(table).select("row_no", lit(True).alias(flag_col))

    return (
        folder.read("records")
        .select("row_no", "record", "batch_no")
        .unionByName(folder.read("rejects").select("row_no"), allowMissingColumns=True)
        .join(read_flagged_rows("phone_warnings", "phone_warning"), "row_no", "left")
        .join(read_flagged_rows("preview", "previewed"), "row_no", "left")
        .fillna(False)
    )
