"""Course enrolment and completion reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, first, row_number

from profilecast.operators.intervals import count_per_day, merge_intervals
from profilecast.profiles.build import get_non_test_users
from profilecast.profiles.courses import (
    completed,
    in_progress,
    get_in_progress_intervals,
)
from profilecast.profiles.facts import build_course_facts, merge_facts
from profilecast.rules import REPORT_DATE
from profilecast.sources.tables import Source, Tables, open_tables


def course_learner_counts(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the users taking or having completed each course, excluding test accounts."""
    enrolments_expr = """inline(
        transform(array_except(in_progress, completed), name -> (name, true, false))
        || transform(array_except(completed, in_progress), name -> (name, false, true))
        || transform(array_intersect(in_progress, completed), name -> (name, true, true))
    ) AS (course_name, is_in_progress, is_completed)"""
    return (
        _build_course_lists(open_tables(spark, source), as_of)
        .selectExpr(enrolments_expr)
        .groupBy("course_name")
        .agg(
            expr("count_if(is_in_progress) AS n_in_progress"),
            expr("count_if(is_completed) AS n_completed"),
            expr("count(*) AS n_users"),
        )
    )


def course_progression(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE, top_n: int = 3
) -> DataFrame:
    """For each course, return the ``top_n`` other courses its graduates are currently taking.

    Graduates are pre-aggregated by completed course and in-progress list. That shuffle also
    reduces skew by spreading users with long lists across tasks before the second explode.
    """
    cohorts = (
        _build_course_lists(open_tables(spark, source), as_of)
        .selectExpr("explode(completed) AS completed_course", "in_progress")
        .groupBy("completed_course", "in_progress")
        .count()
    )
    # Every graduate also gets a null next_course, so that row holds the total and ranks first.
    rank_window = Window.partitionBy("completed_course").orderBy(
        desc("n_users"), "next_course"
    )
    return (
        cohorts.withColumn(
            "next_course", expr("explode(array_append(in_progress, NULL))")
        )
        .filter("next_course IS DISTINCT FROM completed_course")
        .groupBy("completed_course", "next_course")
        .agg(expr("sum(count) AS n_users"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n + 1)
        .withColumn("share", col("n_users") / first("n_users").over(rank_window))
        .filter("rank > 1")
        .selectExpr(
            "completed_course", "rank - 1 AS place", "next_course", "n_users", "share"
        )
    )


def daily_active_learners(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count users with an active course per day up to ``as_of``, overall and by business line."""
    intervals = get_in_progress_intervals(open_tables(spark, source), as_of).selectExpr(
        "explode(array('learners', business_line)) AS scope",
        "external_id",
        "first_day",
        "last_day",
    )
    daily_counts = count_per_day(
        merge_intervals(intervals, ["scope", "external_id"]), ["scope"]
    )
    return daily_counts.groupBy(expr("day AS as_of_date")).agg(
        *(
            expr(f"sum(if(scope = '{scope}', n_spans, 0)) AS n_{scope}")
            for scope in ("learners", "kdt", "hh")
        )
    )


def _build_course_lists(tables: Tables, as_of: date) -> DataFrame:
    course_lists = merge_facts(
        build_course_facts(tables, in_progress(as_of), completed(as_of))
    )
    return course_lists.join(
        get_non_test_users(tables), expr("external_id = _id"), "left_semi"
    )
