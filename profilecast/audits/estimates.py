"""Sketch-based estimates that need one scan and shuffle a fixed amount of data per group."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
)

from profilecast.operators.relational import union_tagged
from profilecast.profiles.signups import get_signup_events
from profilecast.sources.schemas import USER_ID_COLUMNS
from profilecast.sources.tables import Source, open_tables

# Sketch sizes and their error bounds.
_HLL_BITS = 14  # 0.8% standard error
_THETA_BITS = 15  # 0.6% standard error
_KLL_SIZE = 4000  # 0.07% rank error at 99% confidence

# Pre-merge partial sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 512
_MERGE_GROUP = f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"

# Hash the ids because sketches ignore the empty string, which is a valid id.
_USER_HASH = "xxhash64(user_id)"


def estimate_signup_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct signed-up users per business."""
    running = hll_union_agg("users").over(
        Window.partitionBy("business").orderBy("signup_month")
    )
    return (
        get_signup_events(open_tables(spark, source))
        .filter("user_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("business", expr("trunc(date(event_time), 'month') AS signup_month"))
        .agg(
            expr(f"hll_sketch_agg({_USER_HASH}, {_HLL_BITS}) AS users"),
            expr("count(business) AS n_attributed"),
        )
        # A filter on the business column would be pushed down and parse every event twice.
        .filter("n_attributed > 0")
        .select(
            "business",
            "signup_month",
            hll_sketch_estimate("users").alias("month_users"),
            hll_sketch_estimate(running).alias("users_to_date"),
        )
    )


def estimate_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct users in the union and intersection of each pair of sources."""
    tables = open_tables(spark, source)
    sketches = (
        union_tagged({name: tables.user_ids(name) for name in USER_ID_COLUMNS}, "name")
        .filter("user_id IS NOT NULL")
        .selectExpr("*", _MERGE_GROUP)
        .groupBy("name", "merge_group")
        .agg(expr(f"theta_sketch_agg({_USER_HASH}, {_THETA_BITS}) AS users"))
        .selectExpr(
            *(
                f"theta_union_agg(users, {_THETA_BITS}) FILTER (WHERE name = '{name}') AS {name}"
                for name in USER_ID_COLUMNS
            )
        )
    )
    pairs = [
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(USER_ID_COLUMNS), 2)
    ]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (left_table, right_table, a, b)"
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        sketches.selectExpr(stack_expr)
        .withColumn(
            "union_users", theta_sketch_estimate(theta_union("a", "b", _THETA_BITS))
        )
        .withColumn("shared_users", least(intersection_size, "union_users"))
        .drop("a", "b")
    )


def estimate_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate arrival delay quantiles per event type, to tune how long a rebuild should wait."""
    delay = "double(CAST(received_at - event_time AS DECIMAL(20, 6)))"
    quantiles = [
        f"kll_sketch_get_quantile_double(delays, {percentile / 100}D) AS p{percentile}_seconds"
        for percentile in (50, 90, 99)
    ]
    group_keys = ["source_table", "event_type"]
    return (
        open_tables(spark, source)
        .events()
        .filter("event_type IS NOT NULL AND event_time IS NOT NULL")
        .selectExpr(*group_keys, f"{delay} AS delay", _MERGE_GROUP)
        .groupBy(*group_keys, "merge_group")
        .agg(
            expr("count(*) AS n"),
            expr(f"kll_sketch_agg_double(delay, {_KLL_SIZE}) AS part"),
        )
        .groupBy(*group_keys)
        .agg(expr("sum(n) AS n_rows"), expr("kll_merge_agg_double(part) AS delays"))
        .selectExpr(*group_keys, "n_rows", *quantiles)
    )


def find_heavy_hitter_users(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find user ids that account for at least ``min_share`` of all events, flagging test accounts.

    Ids that meet the threshold are always returned, and ids below half of it never are. The count
    error is at most a fifth of the threshold. ``is_test`` is null for ids without an account.
    """
    tables = open_tables(spark, source)
    user_ids = tables.events().select("user_id").dropna()
    # A sketch that tracks k items has a count error of at most 2.7 / k of its input rows.
    k = math.ceil(27 / min_share)
    heavy_hitters = (
        user_ids.selectExpr("user_id", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(expr(f"approx_top_k(user_id, {k}, {k}) AS top"))
        .selectExpr("inline(top) AS (user_id, est_rows)")
        .groupBy("user_id")
        .agg(expr("sum(est_rows) AS est_rows"))
        .filter(
            col("est_rows")
            >= user_ids.selectExpr(f"count(*) * {0.75 * min_share}D").scalar()
        )
    )
    # Fewer than 2 / min_share ids remain, so broadcast them to avoid shuffling the accounts.
    accounts = tables["users"].selectExpr(
        "_id AS user_id", "nvl(is_test, false) AS is_test"
    )
    matched_accounts = accounts.join(broadcast(heavy_hitters), "user_id", "left_semi")
    return heavy_hitters.join(matched_accounts, "user_id", "left")
