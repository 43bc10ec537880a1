"""Plan a best-effort rollback of an upload using attribute records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, isnotnull, struct, when

from profilecast.sources.storage import Folder
from profilecast.uploads.contacts import merge_contact_records
from profilecast.uploads.records import (
    ATTRIBUTES,
    get_profile_attributes,
    build_record_json,
)

_RESTORABLE_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != "external_id")


def plan_rollback(
    profiles_df: DataFrame, upload_df: DataFrame, folder: Folder
) -> DataFrame:
    """Plan the rollback of an upload, given the service's pre-upload state in ``profiles_df``.

    Returns one row per changed contact that has an external ID: ``is_known`` (whether it matches
    a profile), ``record`` (restores its overwritten values, if any) and ``added_keys`` (newly set
    attributes, which a record cannot remove). Nothing is sent. Writes the ``restoring_records``
    table for ``backfill_records`` and the ``added_keys`` table for cleanup.
    """
    sent_df = merge_contact_records(upload_df).filter("id_kind = 'external_id'")
    sent_df = sent_df.select(
        "external_id", struct(*_RESTORABLE_ATTRIBUTES).alias("sent")
    )
    previous_df = get_profile_attributes(profiles_df).select(
        col("profile_id").alias("external_id"),
        struct(*_RESTORABLE_ATTRIBUTES).alias("held"),
    )

    def get_rollback_value(name: str) -> Column:
        return when(col("sent")[name] != col("held")[name], col("held")[name])

    def get_added_key(name: str) -> Column:
        return when(col("sent")[name].isNotNull() & col("held")[name].isNull(), name)

    needs_restore = greatest(*map(isnotnull, _RESTORABLE_ATTRIBUTES))
    diff_df = (
        sent_df.join(previous_df, "external_id", "left")
        .withColumns(
            {name: get_rollback_value(name) for name in _RESTORABLE_ATTRIBUTES}
        )
        .select(
            "external_id",
            isnotnull("held").alias("is_known"),
            when(needs_restore, build_record_json()).alias("record"),
            concat_ws(",", *map(get_added_key, _RESTORABLE_ATTRIBUTES)).alias(
                "added_keys"
            ),
        )
    )
    diff_df = folder.replace(
        "changes", diff_df.filter("record IS NOT NULL OR added_keys != ''")
    )
    folder.replace(
        "restoring_records", diff_df.select("external_id", "record").dropna()
    )
    folder.replace("added_keys", diff_df.filter("added_keys != ''").drop("record"))
    return diff_df
