"""Duplicate account detection and audience deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    regexp_replace,
    when,
)

from profilecast.functions.text import ascii_lower, strip_space
from profilecast.operators.components import connected_components
from profilecast.operators.relational import lookup_join
from profilecast.profiles.build import select_account_fields, get_non_test_users
from profilecast.sources.tables import Source, open_tables

_MIN_PHONE_DIGITS = 8


def duplicate_account_clusters(
    spark: SparkSession, source: Source, max_holders: int = 10
) -> DataFrame:
    """Cluster accounts linked by a shared email or phone number, directly or transitively.

    Values shared by more than ``max_holders`` accounts are treated as placeholders and ignored.
    Returns one row per account, with the smallest account ID in its cluster as the cluster ID.
    """
    accounts_df = select_account_fields(open_tables(spark, source)["users"])
    keys_df = _extract_contact_keys(accounts_df)
    shared_keys_df = (
        keys_df.groupBy("key")
        .agg(expr("count(*) AS holders"), expr("min(external_id) AS first_holder"))
        .filter(col("holders").between(2, max_holders))
    )
    edges_df = lookup_join(keys_df, shared_keys_df, "key", "inner")
    components_df = connected_components(edges_df, "external_id", "first_holder")
    members_df = components_df.toDF("external_id", "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered_df = accounts_df.join(members_df, "external_id", "left").selectExpr(
        "external_id", "coalesce(cluster_id, external_id) AS cluster_id"
    )
    return lookup_join(clustered_df, sizes_df, "cluster_id").selectExpr(
        "external_id", "cluster_id", "nvl(cluster_size, 1) AS cluster_size"
    )


def deduplicated_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Select the opted-in account with the latest login for each person.

    Excludes anyone who has opted out on any of their accounts. Test accounts are ignored for
    both consent and selection.
    """
    accounts_df = get_non_test_users(open_tables(spark, source)).withColumnRenamed(
        "_id", "external_id"
    )
    latest_expr = "max((last_login_at, external_id)) FILTER (WHERE marketing) AS latest"
    return (
        duplicate_account_clusters(spark, source)
        .join(accounts_df, "external_id")
        .groupBy("cluster_id", "cluster_size")
        .agg(expr(latest_expr), expr("bool_and(marketing) AS consents"))
        .filter("consents")
        .select("latest.external_id", "cluster_id", "cluster_size")
    )


def _extract_contact_keys(accounts_df: DataFrame) -> DataFrame:
    """Return ``(external_id, key)``. Email keys contain ``@``, so they never match phone keys."""
    email = ascii_lower(strip_space("email"))
    phone_digits = regexp_replace("phone", "[^0-9]++", "")
    keys = array(
        when(col("email").contains("@"), email),
        when(length(phone_digits) >= _MIN_PHONE_DIGITS, phone_digits),
    )
    return accounts_df.select("external_id", explode(keys).alias("key")).filter(
        "key IS NOT NULL"
    )
