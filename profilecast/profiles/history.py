"""Profile change tracking: course list history and diffs between two builds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    lit,
    nullif,
    posexplode,
    sort_array,
    when,
)

from profilecast.functions.json_text import to_json_string
from profilecast.functions.text import clean_identifier
from profilecast.operators.intervals import build_value_history
from profilecast.profiles.build import serialize_list_columns
from profilecast.profiles.courses import get_in_progress_intervals
from profilecast.sources.schemas import LIST_COLUMNS
from profilecast.sources.tables import Tables

# Attributes derived from user activity, which can change without an account update.
ACTIVITY_ATTRIBUTES = (
    "business",
    "applied_business",
    "in_progress_business",
    "completed_business",
    "kdt_funnel_stage",
    "hh_funnel_stage",
)


def build_in_progress_history(tables: Tables, until: date) -> DataFrame:
    """Return each user's non-empty in-progress course lists with their validity intervals.

    A point-in-time lookup between ``valid_from`` and ``valid_to``, both inclusive, returns the
    same list as a rebuild as of that date.
    """
    intervals_df = get_in_progress_intervals(tables, until).filter("course IS NOT NULL")
    return build_value_history(intervals_df, "external_id", "course").toDF(
        "external_id", "valid_from", "valid_to", "in_progress_business"
    )


def diff_attributes(
    old: DataFrame, new: DataFrame, attributes: Sequence[str] = ACTIVITY_ATTRIBUTES
) -> DataFrame:
    """Return one row per user in ``new`` and attribute whose string value differs from ``old``."""

    def serialize_attributes(profiles_df: DataFrame, alias: str) -> DataFrame:
        values_sql = ", ".join(f"string({attribute})" for attribute in attributes)
        return serialize_list_columns(profiles_df).selectExpr(
            "external_id", f"array({values_sql}) AS {alias}"
        )

    return (
        serialize_attributes(new, "new")
        .join(serialize_attributes(old, "old"), "external_id", "left")
        .select("*", posexplode(lit(list(attributes))).alias("i", "attribute"))
        .selectExpr(
            "external_id",
            "attribute",
            "old[i] AS old_value",
            "new[i] AS new_value",
            "old IS NULL AS is_new_user",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def build_change_records(changes_df: DataFrame) -> DataFrame:
    """Build one JSON ``record`` per user containing only the changed attributes.

    A cleared attribute is sent as null so that the service unsets it. As in a full upload, ids
    are trimmed, blank ids are dropped, and ``''`` is treated as null.
    """
    attribute = col("attribute")
    value = nullif("new_value", lit(""))
    external_id = clean_identifier("external_id")
    has_changed = ~value.eqNullSafe(nullif("old_value", lit("")))
    changes_df = changes_df.filter(external_id.isNotNull() & has_changed)
    value_json = (
        when(value.isNull(), "null")
        .when(attribute.isin(*LIST_COLUMNS), value)
        .otherwise(to_json_string(value))
    )
    field_json = format_string(',"%s":%s', attribute, value_json)
    fields_json = array_join(sort_array(collect_list(field_json)), "")
    record = format_string(
        '{"external_id":%s%s}', to_json_string(external_id), fields_json
    )
    return changes_df.groupBy("external_id").agg(record.alias("record"))
