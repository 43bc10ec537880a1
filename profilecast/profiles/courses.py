"""In-progress and completed courses across the kdt and hh enrolment systems.

The hh mart includes course names. The kdt mart holds only dates, so names come from a join to
applications on user and start day. For users on the override list, whose start days are known
to differ between the two sources, in-progress courses are joined on the user alone.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    when,
)

from profilecast import rules
from profilecast.functions.times import day, midnight
from profilecast.operators.intervals import merge_intervals
from profilecast.operators.relational import union_tagged
from profilecast.sources.tables import Tables


@dataclass(frozen=True)
class EnrolmentPhase:
    """Filter conditions that classify an enrolment as in progress or completed."""

    name: str
    dates: Column
    kdt_mart_filter: Column
    application_filter: Column
    honours_overrides: bool


def in_progress(as_of: date) -> EnrolmentPhase:
    """Return the phase for courses with 00:00 of ``as_of`` strictly between their start and end."""
    as_of_ts = midnight(as_of)
    is_in_progress = (col("round_start_date") < as_of_ts) & (
        col("round_end_date") > as_of_ts
    )
    is_enrolled = has_status(rules.KDT_ENROLLED)
    return EnrolmentPhase(
        "in_progress",
        is_in_progress,
        is_in_progress & is_enrolled,
        is_enrolled,
        honours_overrides=True,
    )


def completed(as_of: date) -> EnrolmentPhase:
    """Return the phase for courses that ended strictly before 00:00 of ``as_of``."""
    has_ended = col("round_end_date") < midnight(as_of)
    mart_filter = has_ended & has_status(rules.KDT_MART_COMPLETED)
    application_filter = has_status(rules.KDT_APPLICATION_COMPLETED)
    return EnrolmentPhase(
        "completed", has_ended, mart_filter, application_filter, honours_overrides=False
    )


@cache
def has_status(statuses: tuple[str, ...]) -> Column:
    return col("status").isin(*statuses)


def get_kdt_mart_rows(tables: Tables) -> DataFrame:
    """Return kdt mart rows with a non-null user id, adding ``external_id`` and ``start_day``."""
    return (
        tables["kdt_mart"]
        .filter("online_user_id IS NOT NULL")
        .selectExpr(
            "online_user_id AS external_id", "date(round_start_date) AS start_day", "*"
        )
    )


def get_kdt_application_rows(tables: Tables) -> DataFrame:
    """Return ``(external_id, start_day, status, course)`` for kdt applications with a user id."""
    return (
        tables["kdt_applicants"]
        .filter("user.onlineUserId IS NOT NULL")
        .selectExpr(
            "user.onlineUserId AS external_id",
            "date(round.startDate) AS start_day",
            "funnel.context.title AS status",
            "marketingRoundTitle AS course",
        )
    )


def get_paid_hh_rows(tables: Tables) -> DataFrame:
    """Return paid hh mart rows with a non-null user id, adding ``external_id`` and ``course``."""
    course_expr = "product_title || ' ' || round_title AS course"
    return (
        tables["hh_mart"]
        .filter("online_user_id IS NOT NULL")
        .filter(col("funnel_status") == rules.HH_PAID_STATUS)
        .selectExpr("online_user_id AS external_id", course_expr, "*")
    )


def get_override_users(tables: Tables) -> DataFrame:
    """Return the deduplicated override list as ``(external_id, is_listed)``."""
    overrides_df = tables["override_users"].selectExpr(
        "user_id AS external_id", "true AS is_listed"
    )
    return overrides_df.distinct()


def get_enrolments(tables: Tables, *phases: EnrolmentPhase) -> DataFrame:
    """Return ``(external_id, phase, course)`` for all ``phases`` in one scan of each table.

    The result may contain duplicates, and ``course`` is null where the source has no name. Both
    kdt sides are reduced to one row per join key first, to avoid join fan-out on hot keys.
    """
    mart_df = _explode_by_phase(
        get_kdt_mart_rows(tables), {p.name: p.kdt_mart_filter for p in phases}
    )
    applications_df = _explode_by_phase(
        get_kdt_application_rows(tables), {p.name: p.application_filter for p in phases}
    )
    if override_phases := [phase.name for phase in phases if phase.honours_overrides]:
        is_override_phase = col("phase").isin(override_phases)
        mart_df = _override_start_day(mart_df, tables, is_override_phase)
        applications_df = _override_start_day(
            applications_df, tables, is_override_phase
        )
    join_keys = ["external_id", "phase", "start_day"]
    kdt_df = _with_course_names(
        mart_df.select(join_keys).distinct(), applications_df, join_keys
    ).drop("start_day")

    hh_df = _explode_by_phase(
        get_paid_hh_rows(tables), {phase.name: phase.dates for phase in phases}
    )
    return kdt_df.unionByName(hh_df.select(kdt_df.columns))


def get_in_progress_intervals(tables: Tables, until: date) -> DataFrame:
    """Return the as-of date intervals, up to ``until``, in which each enrolment is in progress.

    Columns: ``business_line``, ``external_id``, ``course``, ``first_day`` and ``last_day``.
    """
    is_enrolled = has_status(rules.KDT_ENROLLED)
    always_true = lit(True)
    mart_df = _with_in_progress_dates(
        get_kdt_mart_rows(tables).filter(is_enrolled), until
    )
    mart_df = _override_start_day(mart_df, tables, always_true)
    applications_df = _override_start_day(
        get_kdt_application_rows(tables).filter(is_enrolled), tables, always_true
    )
    join_keys = ["external_id", "start_day"]
    kdt_df = _with_course_names(
        merge_intervals(mart_df, join_keys), applications_df, join_keys
    ).drop("start_day")

    hh_df = _with_in_progress_dates(get_paid_hh_rows(tables), until).select(
        kdt_df.columns
    )
    return union_tagged({"kdt": kdt_df, "hh": hh_df}, "business_line")


def _explode_by_phase(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per phase whose filter it matches."""
    phase_names = array(*(when(condition, name) for name, condition in filters.items()))
    # The first filter is logically redundant, but unlike the last it is pushed down to the scan.
    return (
        df.filter(reduce(or_, filters.values()))
        .withColumn("phase", explode(phase_names))
        .filter("phase IS NOT NULL")
    )


def _override_start_day(df: DataFrame, tables: Tables, condition: Column) -> DataFrame:
    """Set a sentinel start day for override users where ``condition`` holds, so their rows join."""
    start_day = when(col("is_listed") & condition, day(date.max)).otherwise(
        col("start_day")
    )
    return df.join(get_override_users(tables), "external_id", "left").withColumn(
        "start_day", start_day
    )


def _with_course_names(
    mart_df: DataFrame, applications_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    names_df = applications_df.groupBy(join_keys).agg(
        expr("collect_set(course) AS courses")
    )
    return (
        mart_df.join(names_df, join_keys)
        .withColumn("course", explode_outer("courses"))
        .drop("courses")
    )


def _with_in_progress_dates(df: DataFrame, until: date) -> DataFrame:
    """Add the first and last dates whose midnight is strictly inside the course.

    Dates are capped at ``until``, and rows with no such date are dropped.
    """
    last_in_progress_day = expr("date(round_end_date - INTERVAL 1 MICROSECOND)")
    return (
        df.filter(col("round_start_date") < midnight(until))
        .filter("round_end_date IS NOT NULL")
        .withColumn("first_day", expr("date(round_start_date) + 1"))
        .withColumn("last_day", least(last_in_progress_day, day(until)))
        .filter("first_day <= last_day")
    )
