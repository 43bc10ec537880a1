"""Predefined queries for each step of the upload conversion.

Queries that write files use ``output_dir``, or a new temporary directory if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from profilecast.functions.list_cells import classify_list_cell, list_cell_json
from profilecast.operators.sampling import stratified_sample
from profilecast.profiles.build import build_profiles
from profilecast.rules import REPORT_DATE
from profilecast.sources.contact_csv import read_contact_csv, write_contact_csv
from profilecast.sources.csv_files import explode_csv_records
from profilecast.sources.schemas import LIST_COLUMNS
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Source, open_tables, read_upload_rows
from profilecast.uploads import contacts, records
from profilecast.uploads.reports import preview_conversion
from profilecast.uploads.rollback import plan_rollback


def read_csv_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse each pending CSV using its own header into one DataFrame of the known columns.

    Files that cannot be parsed are recorded in ``unreadable_files`` with the reason.
    """
    folder = Folder.at(spark, output_dir, "inbox")
    files_df = open_tables(spark, source)["upload_files"]
    parsed_df = folder.replace("cells", explode_csv_records(files_df))
    folder.replace("unreadable_files", parsed_df.select("file_key", "problem").dropna())
    return parsed_df.filter("row_no IS NOT NULL").drop("problem")


def clean_upload_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Trim identifiers, normalize phone numbers, parse flags and build birth dates."""
    attributes_df = records.get_valid_attributes(read_upload_rows(spark, source))
    return attributes_df.select("row_no", *records.SCALAR_ATTRIBUTES)


def parse_list_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every list cell, and show which ones needed repair."""
    cell = col("cell")
    return (
        read_upload_rows(spark, source)
        .unpivot("row_no", LIST_COLUMNS, "attribute", "cell")
        .filter(cell.isNotNull())
        .withColumns(
            {"branch": classify_list_cell(cell), "parsed": list_cell_json(cell)}
        )
        .drop("cell")
    )


def upload_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that have neither an email nor an external ID."""
    rejected_df = records.get_rejected_rows(read_upload_rows(spark, source))
    quarantined_df = Folder.at(spark, output_dir, "quarantine").replace(
        "rejects", rejected_df
    )
    return quarantined_df.select(
        "row_no", "email", "external_id", "first_name", "phone", "reason"
    )


def phone_warnings(spark: SparkSession, source: Source) -> DataFrame:
    """List the records whose phone number is not in E.164 format."""
    return (
        records.get_valid_attributes(read_upload_rows(spark, source))
        .select("row_no", records.phone_warning().alias("warning"))
        .filter("warning IS NOT NULL")
        .select("row_no", "warning.*")
    )


def conversion_preview(
    spark: SparkSession, source: Source, n_rows: int = 5
) -> DataFrame:
    """Preview converted lists and birth dates for the valid rows among the first ``n_rows``."""
    return preview_conversion(read_upload_rows(spark, source), n_rows)


def conversion_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that an upload would read, convert, reject and warn about."""
    return records.count_conversion_results(
        records.convert_rows(read_upload_rows(spark, source))
    )


def profile_csv_export(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the profiles as a contact CSV, and read back the written rows."""
    path = Folder.at(spark, output_dir, "export").path("profile_csv")
    write_contact_csv(build_profiles(open_tables(spark, source), as_of), path)
    return read_contact_csv(spark, path, missing=[""]).drop("row_no")


def profile_attributes_direct(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Convert the profiles to attribute records without an intermediate CSV."""
    return records.build_profile_records(
        build_profiles(open_tables(spark, source), as_of)
    )


def merge_sparse_records(
    spark: SparkSession, source: Source, n_batches: int = 2
) -> DataFrame:
    """Upsert an upload into one row per contact, in batches of consecutive ``row_no`` ranges."""
    raw_df = read_upload_rows(spark, source)
    folder = Folder.scratch(spark, "contacts")
    min_row, max_row = raw_df.selectExpr(
        "nvl(min(row_no), 0)", "nvl(max(row_no), 0)"
    ).first()
    batch_size = (max_row - min_row) // n_batches + 1
    for batch_id, start in enumerate(range(min_row, max_row + 1, batch_size)):
        batch_df = raw_df.filter(
            f"row_no BETWEEN {start} AND {min(start + batch_size - 1, max_row)}"
        )
        contacts.upsert_contacts(batch_df, folder, batch_id)
    return contacts.read_contacts(folder)


def upload_rollback(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the records that restore profile values overwritten by an upload."""
    profiles_df = build_profiles(open_tables(spark, source), as_of)
    folder = Folder.at(spark, output_dir, "rollback")
    return plan_rollback(profiles_df, read_upload_rows(spark, source), folder)


def trial_upload_sample(
    spark: SparkSession,
    source: Source,
    one_in_n: int = 100,
    seed: int = 42,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a deterministic sample stratified by business to a contact CSV; return its records."""
    valid_df = read_upload_rows(spark, source).filter(records.has_identifier())
    path = Folder.at(spark, output_dir, "trial").path("sample_csv")
    write_contact_csv(
        stratified_sample(valid_df, "business", "row_no", one_in_n, seed), path
    )
    sample_df = read_contact_csv(spark, path, order_column="row_no")
    return records.attribute_records(sample_df).select("business", "row_no", "record")
