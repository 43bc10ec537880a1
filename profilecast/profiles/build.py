"""Build the profile table by joining account fields with each user's merged facts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, to_json

from profilecast.functions.phones import compose_phone
from profilecast.profiles.courses import completed, in_progress
from profilecast.profiles.facts import (
    build_card_facts,
    build_course_facts,
    merge_facts,
    build_signup_facts,
    build_stage_facts,
)
from profilecast.profiles.signups import get_signup_events
from profilecast.profiles.stages import stage_to_json
from profilecast.sources.catalog import Database
from profilecast.sources.schemas import APPLICANT_TABLES, LIST_COLUMNS, PROFILE_COLUMNS
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Tables


def select_account_fields(users: DataFrame) -> DataFrame:
    """Select the profile columns derived from the account alone, without filtering any rows."""
    phone = compose_phone(col("country_code"), col("phone"))
    return users.withColumn("phone", phone).selectExpr(
        "_id AS external_id",
        "name AS first_name",
        "birthyear",
        "birthday",
        "phone",
        "email",
        "'active' AS user_type",
        "marketing AS is_marketing",
        "date(coalesce(created_at, last_login_at, marketing_date)) AS signup_date",
        "coalesce(is_test, false) AS is_test",
    )


def get_non_test_users(tables: Tables) -> DataFrame:
    """Return the accounts that are not flagged as test accounts."""
    return tables["users"].filter("is_test IS NOT TRUE")


def build_partial_profiles(users: DataFrame, *facts: DataFrame) -> DataFrame:
    """Return one row per account with the merged ``facts`` and their derived profile columns.

    Reports that need a subset of columns can pass only the relevant facts to skip other sources.
    """
    merged = merge_facts(*facts)
    return with_profile_columns(
        select_account_fields(users).join(merged, "external_id", "left")
    )


def with_profile_columns(df: DataFrame) -> DataFrame:
    """Add the profile columns derived from the facts in ``df``, filling in defaults."""
    input_cols = set(df.columns)
    columns: dict[str, Column] = {}
    if "applied_hh" in input_cols:
        columns["applied_business"] = expr("""CASE
            WHEN applied_hh AND applied_kdt THEN array('hh', 'kdt')
            WHEN applied_hh THEN array('hh')
            WHEN applied_kdt THEN array('kdt')
            ELSE array() END""")
        columns["first_applied_business"] = get(columns["applied_business"], 0)
        if "signup_business" in input_cols:
            columns["business"] = coalesce(
                "signup_business", columns["first_applied_business"]
            )
    for status in ("in_progress", "completed"):
        if status in input_cols:
            columns[f"{status}_business"] = expr(f"coalesce({status}, array())")
    for business_line in APPLICANT_TABLES:
        if f"{business_line}_stage" in input_cols:
            stage = stage_to_json(col(f"{business_line}_stage"))
            columns[f"{business_line}_funnel_stage"] = coalesce(stage, lit("{}"))
    if "shows_card" in input_cols:
        columns["has_card"] = expr("coalesce(shows_card, false)")
    return df.withColumns(columns)


def build_activity_facts(
    tables: Tables, as_of: date, signups: DataFrame | None = None
) -> list[DataFrame]:
    """Return the facts from signups, applications and enrolments.

    ``signups`` holds previously attributed ``(user_id, business)`` rows. If omitted, signups are
    read from the event logs.
    """
    return [
        build_signup_facts(get_signup_events(tables) if signups is None else signups),
        build_stage_facts(tables),
        build_course_facts(tables, in_progress(as_of), completed(as_of)),
    ]


def build_profiles(
    tables: Tables, as_of: date, signups: DataFrame | None = None
) -> DataFrame:
    """Return the full profile of every account, including test users, with lists as arrays.

    ``as_of`` only determines which courses are in progress or completed. Overrides are read from
    the ``override_users`` table; use ``tables.with_overrides`` to supply a different list.
    """
    facts = [
        *build_activity_facts(tables, as_of, signups),
        build_card_facts(tables).filter("shows_card"),
    ]
    return build_partial_profiles(tables["users"], *facts).select(*PROFILE_COLUMNS)


def rebuild_user_business(
    tables: Tables, warehouse: Folder | Database, name: str = "user_business"
) -> DataFrame:
    """Overwrite the ``user_business`` table with one row per signup event and return it."""
    return warehouse.replace(
        name, get_signup_events(tables).select("user_id", "business")
    )


def rebuild_profiles(tables: Tables, as_of: date, warehouse: Folder) -> DataFrame:
    """Overwrite the ``user_business`` table, then ``profile``, and return the profiles."""
    signups = rebuild_user_business(tables, warehouse)
    return warehouse.replace("profile", build_profiles(tables, as_of, signups))


def rebuild_in_catalog(
    tables: Tables,
    as_of: date,
    database: Database,
    signup_table: str = "user_business",
    profile_table: str = "profile",
) -> DataFrame:
    """Create or replace both catalog tables and return the profiles, with lists as JSON strings.

    Other tables in the database are not modified.
    """
    database.create()
    signups = rebuild_user_business(tables, database, signup_table)
    return database.replace(
        profile_table, serialize_list_columns(build_profiles(tables, as_of, signups))
    )


def serialize_list_columns(profiles: DataFrame) -> DataFrame:
    """Serialize the list columns present in ``profiles`` to compact JSON strings."""
    list_cols = [name for name in profiles.columns if name in LIST_COLUMNS]
    return profiles.withColumns({name: to_json(name) for name in list_cols})
