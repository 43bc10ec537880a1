"""Upload job: read, convert and deliver contacts, then report success or failure.

All run state is stored in the run's folder, so repeating a call on the same folder resumes where
the previous run stopped. A new upload therefore needs a new folder: a call with a different input
or batch size raises ``RunMismatchError``.
"""

import math

from pyspark.sql import DataFrame

from profilecast.delivery.endpoints import Endpoint
from profilecast.delivery.outbox import Outbox
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.delivery.resuming import (
    compute_digest,
    compute_table_digest,
    start_or_resume,
)
from profilecast.operators.relational import union_all
from profilecast.sources.csv_files import explode_csv_records, read_csv_folder
from profilecast.sources.storage import Folder, list_files
from profilecast.uploads.records import convert_rows
from profilecast.uploads.reports import write_conversion_reports, write_converted_rows

# An upload with no valid rows also counts as failed.
_SUCCESS_EXPR = "rows_valid > 0 AND failed = 0 AS ok"


def backfill_csv(
    uri: str,
    endpoint: Endpoint,
    folder: Folder,
    policy: DeliveryPolicy = DeliveryPolicy(),
    order_column: str | None = None,
) -> DataFrame:
    """Upload one contact CSV, local or in an object store, and return its one-row summary.

    The whole source is converted and stored before the first request, so an unreadable source
    raises an error before anything is sent.
    """
    is_resuming = start_or_resume(
        folder,
        "converted",
        source=compute_digest(list_files(folder.spark, uri)),
        order_column=order_column or "",
        batch_size=policy.batch_size,
    )
    converted = (
        folder.read("converted")
        if is_resuming
        else write_converted_rows(uri, folder, order_column)
    )
    counts = write_conversion_reports(converted, folder)

    outbox = Outbox(folder)
    outbox.fill(converted.filter("is_valid"), policy)
    outbox.send(endpoint, policy)
    return folder.replace("summary", _build_summary(counts, outbox.counts()))


def backfill_files(
    files: DataFrame,
    endpoint: Endpoint,
    folder: Folder,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame:
    """Upload multiple CSVs given as ``(file_key, content)`` and return a summary row per file.

    Each file is parsed with its own header and batched separately. An unreadable file is skipped
    without affecting the others, and its error is reported in the summary's ``problem`` column.
    """
    source_digest = compute_table_digest(files.select("file_key", "content"))
    start_or_resume(
        folder, "converted", source=source_digest, batch_size=policy.batch_size
    )
    converted = folder.write_once("converted", convert_rows(explode_csv_records(files)))
    return _deliver_by_file(converted, endpoint, folder, policy)


def backfill_folder(
    uri: str,
    endpoint: Endpoint,
    folder: Folder,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame:
    """Like ``backfill_files``, for all files of any size under a folder or bucket prefix."""
    source_digest = compute_digest(list_files(folder.spark, uri))
    if not start_or_resume(
        folder, "converted", source=source_digest, batch_size=policy.batch_size
    ):
        folder.replace("converted", convert_rows(read_csv_folder(folder.spark, uri)))
    return _deliver_by_file(folder.read("converted"), endpoint, folder, policy)


def backfill_records(
    records: DataFrame,
    endpoint: Endpoint,
    folder: Folder,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame:
    """Upload an already converted ``record`` column in arbitrary order and return the counts.

    Use this to send full profiles, or only their changes, without an intermediate CSV.
    """
    source_digest = compute_table_digest(records.select("record"))
    start_or_resume(
        folder, "records", source=source_digest, batch_size=policy.batch_size
    )
    row_no = "monotonically_increasing_id() AS row_no"
    stored = folder.write_once(
        "records", records.selectExpr("'records' AS file_key", row_no, "*")
    )
    outbox = Outbox(folder)
    outbox.fill(stored, policy)
    outbox.send(endpoint, policy)
    return folder.replace("summary", outbox.counts())


def _deliver_by_file(
    converted: DataFrame, endpoint: Endpoint, folder: Folder, policy: DeliveryPolicy
) -> DataFrame:
    file_counts = write_conversion_reports(
        converted, folder, count_by=["file_key", "problem"]
    )
    (n_batches,) = file_counts.selectExpr(
        f"sum(ceil(rows_valid / {policy.batch_size}))"
    ).first()

    outbox = Outbox(folder)
    wave_size = policy.wave_size(folder.spark.sparkContext.defaultParallelism)
    n_waves = math.ceil((n_batches or 1) / wave_size)
    outbox.fill(converted.filter("is_valid"), policy, file_groups=n_waves)
    outbox.send(endpoint, policy)
    summary = file_counts.join(outbox.counts("file_key"), "file_key", "left").fillna(0)
    return folder.replace("summary", summary.selectExpr("*", _SUCCESS_EXPR))


def _build_summary(*counts: DataFrame) -> DataFrame:
    """Combine single-row count DataFrames into one row and add the ``ok`` flag."""
    unioned = union_all(counts)
    totals = unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
    return totals.selectExpr("*", _SUCCESS_EXPR)
