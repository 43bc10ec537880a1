"""Convert raw contact rows to sparse JSON attribute records.

The conversion is a single projection with no shuffle and never fails on a malformed value. A row
is rejected only if it has no contact identifier.
"""

from collections.abc import Mapping
from functools import cache
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from profilecast.functions.list_cells import list_cell_json
from profilecast.functions.phones import is_e164, normalize_phone
from profilecast.functions.text import clean_identifier, compose_dob, parse_flag
from profilecast.sources.contact_csv import (
    cast_columns_to_string,
    normalize_contact_columns,
)
from profilecast.sources.schemas import FLAG_COLUMNS, LIST_COLUMNS, PROFILE_COLUMNS

# Attribute record fields, in serialization order.
ATTRIBUTES = (
    "email",
    "external_id",
    "first_name",
    "phone",
    "user_type",
    "is_marketing",
    "signup_date",
    "business",
    "applied_business",
    "in_progress_business",
    "completed_business",
    "is_test",
    "kdt_funnel_stage",
    "hh_funnel_stage",
    "has_card",
    "dob",
)
SCALAR_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in LIST_COLUMNS)

ERROR_NO_IDENTIFIER = "neither email nor external_id"


def with_attributes(raw_df: DataFrame) -> DataFrame:
    """Parse raw values into attributes: flags as booleans, lists as JSON, the rest as strings."""
    return raw_df.withColumns(dict(_build_conversion_exprs()))


def get_valid_attributes(raw_df: DataFrame) -> DataFrame:
    """Return the attribute values of rows that have an identifier, without deduplicating."""
    return with_attributes(raw_df.filter(has_identifier()))


def attribute_records(raw_df: DataFrame) -> DataFrame:
    """Return the output of ``get_valid_attributes`` with a JSON ``record`` column."""
    return get_valid_attributes(raw_df).withColumn("record", build_record_json())


def get_profile_attributes(profiles_df: DataFrame) -> DataFrame:
    """Return the attribute values of typed profiles, with the original ID as ``profile_id``.

    Only null and ``''`` count as missing here, so a name such as ``NA`` is preserved.
    """
    string_df = cast_columns_to_string(profiles_df).selectExpr(
        "external_id AS profile_id", "*"
    )
    return get_valid_attributes(normalize_contact_columns(string_df, [""]))


def build_profile_records(profiles_df: DataFrame) -> DataFrame:
    """Build ``(external_id, record)`` directly from typed profiles."""
    attributes_df = get_profile_attributes(profiles_df)
    return attributes_df.select("profile_id", build_record_json()).toDF(
        "external_id", "record"
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have no identifier, with a ``reason`` column."""
    return raw_df.filter(~has_identifier()).withColumn(
        "reason", lit(ERROR_NO_IDENTIFIER)
    )


def convert_rows(raw_df: DataFrame) -> DataFrame:
    """Convert all rows in one pass, producing both the upload payloads and the report data.

    Non-profile columns pass through. Rows where ``is_valid`` is true get a ``record`` and an
    optional phone ``warning``; invalid rows keep their raw values in the ``rejected`` struct. A
    row with a null ``row_no`` is a placeholder for an empty file, and all four columns are null.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in PROFILE_COLUMNS]
    is_valid = col("is_valid")
    validated_df = raw_df.withColumn(
        "is_valid", when(isnotnull("row_no"), has_identifier())
    )
    tagged_df = validated_df.withColumn(
        "rejected", when(~is_valid, struct(*PROFILE_COLUMNS))
    )
    return with_attributes(tagged_df).select(
        *passthrough_cols,
        is_valid,
        when(is_valid, build_record_json()).alias("record"),
        when(is_valid, phone_warning()).alias("warning"),
        "rejected",
    )


def count_conversion_results(converted_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows that ``convert_rows`` read, converted, rejected and warned about."""
    return converted_df.groupBy(*group_cols).agg(
        expr("count(is_valid) AS rows_read"),
        expr("count_if(is_valid) AS rows_valid"),
        expr("count_if(NOT is_valid) AS rows_rejected"),
        expr("count(warning) AS phone_warnings"),
    )


def explode_identifiers(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null identifier, with ``id_kind`` and ``identifier`` columns."""
    id_cols = ["external_id", "email"]
    other_cols = [name for name in df.columns if name not in id_cols]
    return df.unpivot(other_cols, id_cols, "id_kind", "identifier").dropna(
        subset="identifier"
    )


def has_identifier() -> Column:
    """Return whether a raw row has an external ID or an email. Never null."""
    return coalesce(
        clean_identifier("external_id"), clean_identifier("email")
    ).isNotNull()


def phone_warning() -> Column:
    """Return ``(identifier, phone)`` if the converted phone number is not E.164, else null.

    Warnings are non-blocking: the record is still sent with its phone number.
    """
    details = expr("struct(coalesce(email, external_id) AS identifier, phone)")
    return when(~is_e164(col("phone")), details)


def build_record_json() -> Column:
    """Serialize attribute values as a compact JSON object, omitting null fields.

    A list attribute may be an array of any type or a plain string, which no Spark type serializes
    losslessly. Lists are therefore spliced in as text, replacing a placeholder field. Values
    cannot collide with the placeholder because their quotes are escaped.
    """
    fields = list(SCALAR_ATTRIBUTES)
    fields.insert(ATTRIBUTES.index(LIST_COLUMNS[0]), "0 AS lists")
    template_sql = (
        f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"
    )
    list_fields_sql = ", ".join(f"""',"{name}":' || {name}""" for name in LIST_COLUMNS)
    return expr(
        f"""replace({template_sql}, ',"lists":0', concat_ws('', {list_fields_sql}))"""
    )


@cache
def _build_conversion_exprs() -> Mapping[str, Column]:
    """Build expressions for attributes that need conversion; the rest pass through untrimmed."""
    return MappingProxyType(
        {
            "email": clean_identifier("email"),
            "external_id": clean_identifier("external_id"),
            "phone": normalize_phone(col("phone")),
            "dob": compose_dob("birthyear", "birthday"),
            **{name: parse_flag(name) for name in FLAG_COLUMNS},
            **{name: list_cell_json(col(name)) for name in LIST_COLUMNS},
        }
    )
