"""Predefined queries for the profile jobs and their individual steps.

Queries that persist tables write to ``output_dir``, or to a new scratch directory by default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from profilecast.profiles import build, courses, facts, history, stages
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import REPORT_DATE
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Source, Tables, open_tables


def signup_attribution(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the table that attributes each signup event to a business line."""
    tables = open_tables(spark, source)
    return build.rebuild_user_business(
        tables, Folder.at(spark, output_dir, "warehouse")
    )


def user_profile(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    override_ids: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild and return the profile of every user."""
    tables = open_tables(spark, source).with_overrides(override_ids)
    profiles_df = build.rebuild_profiles(
        tables, as_of, Folder.at(spark, output_dir, "warehouse")
    )
    return build.serialize_list_columns(profiles_df)


def user_contact_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return account-level profile fields, such as the international phone number."""
    return build.select_account_fields(open_tables(spark, source)["users"])


def signup_business(spark: SparkSession, source: Source) -> DataFrame:
    """Return the alphabetically last signup business for each user."""
    signups_df = get_signup_events(open_tables(spark, source))
    return facts.merge_facts(facts.build_signup_facts(signups_df)).toDF(
        "user_id", "business"
    )


def application_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the business lines each user applied to, and the fallback for a missing signup."""
    merged_df = facts.merge_facts(
        facts.build_application_facts(open_tables(spark, source))
    )
    return build.with_profile_columns(merged_df).selectExpr(
        "external_id",
        "to_json(applied_business) AS applied_business",
        "first_applied_business",
    )


def active_courses(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each user's in-progress courses, applying the override list."""
    return _build_course_lists(open_tables(spark, source), courses.in_progress(as_of))


def completed_courses(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each user's completed courses."""
    return _build_course_lists(open_tables(spark, source), courses.completed(as_of))


def card_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Return whether either source has ever recorded a training subsidy card for each user."""
    cards_df = facts.build_card_facts(open_tables(spark, source))
    return facts.merge_facts(cards_df).toDF("external_id", "has_card")


def latest_stage_embedded(spark: SparkSession, source: Source) -> DataFrame:
    """Return each kdt applicant's latest admissions stage as a JSON string."""
    return _get_latest_stage(open_tables(spark, source), "kdt")


def latest_stage_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each hh applicant's latest admissions stage, with its name from the lookup table."""
    return _get_latest_stage(open_tables(spark, source), "hh")


def course_list_history(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each user's in-progress course lists with their validity intervals."""
    tables = open_tables(spark, source)
    return build.serialize_list_columns(
        history.build_in_progress_history(tables, as_of)
    )


def _build_course_lists(tables: Tables, phase: courses.EnrolmentPhase) -> DataFrame:
    merged_df = facts.merge_facts(facts.build_course_facts(tables, phase))
    return merged_df.selectExpr(
        "external_id", f"to_json({phase.name}) AS {phase.name}_business"
    )


def _get_latest_stage(tables: Tables, business_line: str) -> DataFrame:
    stage_json = stages.stage_to_json(col("stage")).alias(
        f"{business_line}_funnel_stage"
    )
    return stages.get_latest_stages(tables, [business_line]).select(
        "external_id", stage_json
    )
