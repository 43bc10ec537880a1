"""Audits of cases where the profile rules rely on heuristics or drop source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count_if, datediff, expr, lag, when

from profilecast.functions.times import midnight
from profilecast.operators.relational import union_all, union_tagged
from profilecast.profiles import courses, stages
from profilecast.profiles.build import build_partial_profiles
from profilecast.profiles.facts import build_application_facts, build_signup_facts
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import KDT_MART_COMPLETED, REPORT_DATE
from profilecast.sources.tables import Source, open_tables


def business_fallback_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count users by the origin of their business value: signup, application or none."""
    tables = open_tables(spark, source)
    users = tables["users"]
    origin_expr = """CASE WHEN signup_business IS NOT NULL THEN 'signup'
        WHEN business IS NOT NULL THEN 'application' ELSE 'none' END AS origin"""
    return (
        build_partial_profiles(
            users,
            build_signup_facts(get_signup_events(tables)),
            build_application_facts(tables),
        )
        .groupBy(expr(origin_expr), "business")
        .agg(expr("count(*) AS n_users"))
        .withColumn("share", col("n_users") / users.selectExpr("count(*)").scalar())
    )


def signup_business_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List users with multiple signup businesses and whether the chosen one is the earliest."""
    return (
        get_signup_events(open_tables(spark, source))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "business")
        .agg(expr("min(event_time) AS first_at"))
        .groupBy("user_id")
        .agg(
            expr("count(business) AS n_businesses"),
            expr("max(business) AS chosen_business"),
            expr("""min_by(business, (first_at IS NULL, first_at, business))
                FILTER (WHERE business IS NOT NULL) AS earliest_business"""),
        )
        .filter("n_businesses > 1")
        .withColumn("differs", expr("chosen_business != earliest_business"))
    )


def override_candidates(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find enrolled kdt users whose in-progress course is dropped due to mismatched start dates.

    After sorting a user's distinct start dates, the closest mart and application dates are
    adjacent, so ``lag`` finds the minimum gap without a pairwise join.
    """
    tables = open_tables(spark, source)
    phase = courses.in_progress(as_of)
    mart_rows = courses.get_kdt_mart_rows(tables).filter(phase.kdt_mart_filter)
    applications = courses.get_kdt_application_rows(tables).filter(
        phase.application_filter
    )
    start_dates = union_all(
        [
            mart_rows.selectExpr("external_id", "start_day", "true AS in_mart"),
            applications.selectExpr("external_id", "start_day", "false AS in_mart"),
        ]
    ).distinct()
    window = Window.partitionBy("external_id").orderBy("start_day", "in_mart")
    gap = datediff("start_day", lag("start_day").over(window))
    min_gaps = (
        start_dates.withColumn(
            "gap", when(col("in_mart") != lag("in_mart").over(window), gap)
        )
        .groupBy("external_id")
        .agg(expr("min(gap) AS min_gap_days"), expr("bool_or(in_mart) AS is_running"))
        .filter("is_running AND min_gap_days IS DISTINCT FROM 0")
    )
    counts = applications.groupBy("external_id").agg(
        expr("count(DISTINCT course) AS n_courses")
    )
    return (
        min_gaps.join(counts, "external_id")
        .join(courses.get_override_users(tables), "external_id", "left")
        .selectExpr(
            "external_id", "min_gap_days", "n_courses", "is_listed IS TRUE AS is_listed"
        )
    )


def enrolment_date_audit(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify accepted mart rows by their start and end dates, and count each category.

    Rows that are ``undated``, or that start or end exactly ``at_midnight`` of ``as_of``, appear in
    neither course list. ``n_reversed`` counts rows whose end date precedes their start date.
    """
    tables = open_tables(spark, source)
    as_of_ts = midnight(as_of)
    marts = {
        "kdt": courses.get_kdt_mart_rows(tables).filter(
            courses.has_status(KDT_MART_COMPLETED)
        ),
        "hh": courses.get_paid_hh_rows(tables),
    }
    start = col("round_start_date")
    end = col("round_end_date")
    timing = (
        when(courses.completed(as_of).dates, "completed")
        .when(courses.in_progress(as_of).dates, "in_progress")
        .when(start.isNull() | end.isNull(), "undated")
        .when((start == as_of_ts) | (end == as_of_ts), "at_midnight")
        .otherwise("upcoming")
    )
    return (
        union_tagged(marts, "business_line")
        .groupBy("business_line", timing.alias("timing"))
        .agg(expr("count(*) AS n_rows"), count_if(end < start).alias("n_reversed"))
    )


def empty_stage_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Report the cause of each empty funnel stage and if another application has a valid one."""
    is_valid = stages.is_valid_stage(col("stage"))
    reason_expr = """CASE WHEN stage.updated_at IS NULL THEN 'no_time'
        WHEN stage.id IS NULL THEN 'no_stage'
        WHEN NOT stage.is_known THEN 'unknown_stage'
        ELSE 'unnamed_stage' END AS reason"""
    return (
        stages.applications(open_tables(spark, source))
        .groupBy("business_line", "external_id")
        .agg(expr("max(stage) AS stage"), bool_or(is_valid).alias("recoverable"))
        .filter(~is_valid)
        .selectExpr("business_line", "external_id", reason_expr, "recoverable")
    )
