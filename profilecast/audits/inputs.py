"""Audits of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, when

from profilecast.functions.json_text import is_json, json_outline
from profilecast.operators.relational import union_tagged
from profilecast.profiles.facts import build_card_facts
from profilecast.sources.schemas import USER_ID_COLUMNS
from profilecast.sources.tables import Source, open_tables


def source_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count each source's orphan rows, whose null or unknown user id matches no profile.

    The users table is unioned into the same aggregation to avoid a join.
    """
    tables = open_tables(spark, source)
    table_names = [*USER_ID_COLUMNS, "users"]
    user_ids = union_tagged(
        {name: tables.user_ids(name) for name in table_names}, "name"
    )
    counts_by_user = user_ids.groupBy("user_id").agg(
        expr("bool_or(name = 'users') AS has_account"),
        *(expr(f"count_if(name = '{name}') AS {name}") for name in USER_ID_COLUMNS),
    )
    report_exprs = [f"""struct(
            '{name}' AS source_table,
            nvl(sum({name}), 0) AS n_rows,
            nvl(sum({name}) FILTER (WHERE user_id IS NULL), 0) AS null_id_rows,
            nvl(sum({name}) FILTER (WHERE is_unknown), 0) AS unknown_id_rows,
            count_if(is_unknown AND {name} > 0) AS unknown_ids,
            count_if(has_account AND {name} > 0) AS matched_users
        )""" for name in USER_ID_COLUMNS]
    return (
        counts_by_user.withColumn(
            "is_unknown", expr("user_id IS NOT NULL AND NOT has_account")
        )
        .selectExpr(f"array({', '.join(report_exprs)}) AS reports")
        .selectExpr("inline(reports)")
    )


def card_source_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate users by their card status in the mart and in the card registry.

    The status in a source is ``yes`` or ``no`` if all of the user's rows agree, ``mixed`` if they
    conflict, and ``absent`` if the user has no rows.
    """
    state_exprs = [
        f"""CASE WHEN bool_and(shows_card) FILTER (WHERE source_table = '{table}') THEN 'yes'
            WHEN bool_or(shows_card) FILTER (WHERE source_table = '{table}') THEN 'mixed'
            WHEN bool_or(source_table = '{table}') THEN 'no'
            ELSE 'absent' END AS {name}"""
        for name, table in {
            "mart_state": "kdt_mart",
            "registry_state": "card_status",
        }.items()
    ]
    return (
        build_card_facts(open_tables(spark, source))
        .filter("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(*map(expr, state_exprs))
        .groupBy("mart_state", "registry_state")
        .agg(expr("count(*) AS n_users"))
    )


def event_property_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List top-level properties per event type, with JSON types and first and last seen dates.

    Events are pre-aggregated by JSON structure (``json_outline``), so only the few distinct
    outlines are parsed and exploded. A value's first character in the outline identifies its type.
    """
    group_keys = ["source_table", "event_type"]
    outlines = (
        open_tables(spark, source)
        .events()
        .filter("event_type IS NOT NULL AND event_properties IS NOT NULL")
        .groupBy(*group_keys, json_outline(col("event_properties")).alias("outline"))
        .agg(
            expr("count(*) AS n"),
            expr("min(received_at) AS first"),
            expr("max(received_at) AS last"),
        )
    )
    property_map = when(
        is_json(col("outline")), from_json("outline", "MAP<STRING, STRING>")
    )
    json_type_expr = """CASE left(nvl(members[property], 'null'), 1)
        WHEN '' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE 'number' END AS json_type"""
    return (
        outlines.withColumn("members", property_map)
        .withColumn("property", expr("explode(array_distinct(map_keys(members)))"))
        .groupBy(*group_keys, "property", expr(json_type_expr))
        .agg(
            expr("sum(n) AS n_rows"),
            expr("date(min(first)) AS first_seen"),
            expr("date(max(last)) AS last_seen"),
        )
    )
