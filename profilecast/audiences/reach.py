"""Campaign reach and conversion reports. Test accounts are excluded."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, median

from profilecast.functions.phones import is_e164, normalize_phone
from profilecast.functions.text import strip_space
from profilecast.functions.times import day
from profilecast.profiles import facts, stages
from profilecast.profiles.build import build_partial_profiles, get_non_test_users
from profilecast.profiles.courses import completed, in_progress
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import REPORT_DATE
from profilecast.sources.tables import Source, open_tables


def audience_reach_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count users, emails and valid phones by business, consent and card, with all subtotals.

    ``rollup_mask`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). Users are
    pre-aggregated so that the cube expands only the aggregated rows.
    """
    tables = open_tables(spark, source)
    profiles = build_partial_profiles(
        get_non_test_users(tables),
        facts.build_signup_facts(get_signup_events(tables)),
        facts.build_application_facts(tables),
        facts.build_card_facts(tables).filter("shows_card"),
    )
    dimensions = ["business", "is_marketing", "has_card"]
    metrics = {
        "n_users": count("*"),
        "n_email": count_if(col("email").contains("@")),
        "n_phone": count_if(is_e164(normalize_phone(col("phone")))),
    }
    return (
        profiles.groupBy(dimensions)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .cube(dimensions)
        .agg(
            expr("int(grouping_id()) AS rollup_mask"),
            *(F.sum(c).alias(c) for c in metrics)
        )
        .select("rollup_mask", *dimensions, *metrics)
    )


def reengagement_audience(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    inactive_days: int = 30,
) -> DataFrame:
    """Select opted-in applicants with an email, no courses and no recent application activity."""
    tables = open_tables(spark, source)
    profiles = build_partial_profiles(
        get_non_test_users(tables),
        facts.build_application_facts(tables),
        facts.build_course_facts(tables, in_progress(as_of), completed(as_of)),
    )
    return (
        profiles.filter("is_marketing AND contains(email, '@')")
        .filter("size(in_progress_business) = 0 AND size(completed_business) = 0")
        .select(
            "external_id",
            strip_space("email").alias("email"),
            expr("to_json(applied_business) AS applied_business"),
            expr("date(last_applied_at) AS last_update"),
        )
        .filter(col("last_update") < day(as_of - timedelta(days=inactive_days)))
    )


def signup_cohort_conversion(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report conversion to application, enrolment and completion by signup month and business."""
    tables = open_tables(spark, source)
    profiles = build_partial_profiles(
        get_non_test_users(tables),
        facts.build_signup_facts(get_signup_events(tables)),
        facts.build_application_facts(tables),
        facts.build_course_facts(tables, in_progress(as_of), completed(as_of)),
    )
    return (
        profiles.filter("signup_date IS NOT NULL")
        .groupBy(expr("trunc(signup_date, 'month') AS signup_month"), "signup_business")
        .agg(
            expr("count(*) AS n_users"),
            expr("count_if(applied_kdt) AS n_applied_kdt"),
            expr("count_if(applied_hh) AS n_applied_hh"),
            expr(
                "count_if(size(in_progress_business || completed_business) > 0) AS n_enrolled"
            ),
            expr("count_if(size(completed_business) > 0) AS n_completed"),
        )
        .withColumnRenamed("signup_business", "business")
        .withColumn("enrolment_rate", expr("n_enrolled / n_users"))
    )


def funnel_stage_distribution(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the user count and median wait in days for each admissions funnel stage.

    The exact median stores one counter per distinct wait time rather than one value per user.
    """
    tables = open_tables(spark, source)
    wait_days = datediff(day(as_of), expr("date(stage.updated_at)"))
    business_line_total = F.sum("n_users").over(Window.partitionBy("business_line"))
    return (
        stages.get_latest_stages(tables)
        .filter(stages.is_valid_stage(col("stage")))
        .join(get_non_test_users(tables), expr("external_id = _id"), "left_semi")
        .groupBy("business_line", expr("stage.name AS stage_name"))
        .agg(expr("count(*) AS n_users"), median(wait_days).alias("median_wait_days"))
        .withColumn("share", col("n_users") / business_line_total)
        .select("business_line", "stage_name", "n_users", "share", "median_wait_days")
    )
