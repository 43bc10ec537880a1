"""Contact table that models the state of the destination service after an upload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from profilecast.sources.keyed_table import KeyedTable
from profilecast.sources.storage import Folder
from profilecast.uploads.records import (
    ATTRIBUTES,
    build_record_json,
    get_valid_attributes,
)

_CONTACT_KEY_COLUMNS = ["id_kind", "identifier"]


def upsert_contacts(upload_df: DataFrame, folder: Folder, load_no: int) -> None:
    """Upsert one load of contact rows into the stored contact table.

    Records are keyed by ``external_id``, falling back to email. Each attribute takes the non-null
    value with the highest ``row_no``, and non-null values from a later load overwrite stored ones.
    Load numbers must increase; a load that is already committed is skipped.
    """
    table = _get_contact_table(folder)
    updates_df = merge_contact_records(upload_df)
    if table.latest_version() is not None:
        # Semi-join on the keys first so a small load filters the stored table without shuffling it.
        keys_df = _with_contact_key(upload_df).select(_CONTACT_KEY_COLUMNS).distinct()
        existing_df = table.read().join(keys_df, _CONTACT_KEY_COLUMNS, "left_semi")
        updates_df = (
            updates_df.alias("new")
            .join(existing_df.alias("old"), _CONTACT_KEY_COLUMNS, "left")
            .selectExpr(
                *_CONTACT_KEY_COLUMNS,
                *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in ATTRIBUTES),
                "new.n_records + coalesce(old.n_records, 0) AS n_records",
                "new.last_row_no",
            )
        )
    table.upsert(updates_df, load_no)


def read_contacts(folder: Folder) -> DataFrame:
    """Return every stored contact with its merged JSON ``record``."""
    return (
        _get_contact_table(folder)
        .read()
        .select(
            *_CONTACT_KEY_COLUMNS,
            build_record_json().alias("record"),
            "n_records",
            "last_row_no",
        )
    )


def merge_contact_records(upload_df: DataFrame) -> DataFrame:
    """Merge a load into one row per contact, keeping the last non-null value of each attribute."""
    return (
        _with_contact_key(upload_df)
        .groupBy(_CONTACT_KEY_COLUMNS)
        .agg(
            *(expr(f"max_by({x}, nvl2({x}, row_no, NULL)) AS {x}") for x in ATTRIBUTES),
            expr("count(*) AS n_records"),
            expr("max(row_no) AS last_row_no"),
        )
    )


def _get_contact_table(folder: Folder) -> KeyedTable:
    return KeyedTable(folder, "contacts", _CONTACT_KEY_COLUMNS)


def _with_contact_key(upload_df: DataFrame) -> DataFrame:
    return get_valid_attributes(upload_df).selectExpr(
        "nvl2(external_id, 'external_id', 'email') AS id_kind",
        "coalesce(external_id, email) AS identifier",
        "*",
    )
