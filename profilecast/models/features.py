"""Per-user count features shared by all models."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_extract

from profilecast.operators.relational import union_all, union_tagged
from profilecast.sources.schemas import APPLICANT_TABLES
from profilecast.sources.tables import Tables

BUSINESSES = ("hh", "kdt", "sc")

# Hold out about a quarter of the users, by the last digit of their id. No model trains on them.
HOLDOUT_EXPR = "right(external_id, 1) IN ('0', '1', '2', '3') AS held_out"

# Conditions for counting events per business. Requires the ``site`` column from ``with_site``.
SITE_VIEWS = {f"views_{business}": f"site = '{business}'" for business in BUSINESSES}

# Round fitted parameters so they do not depend on floating-point summation order across tasks.
DECIMALS = 4


def build_indicators(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return ``user_id`` and one indicator column per named SQL condition, 1 where it is true."""
    indicator_exprs = [
        f"int({condition}) AS {name}" for name, condition in conditions.items()
    ]
    return df.filter("user_id IS NOT NULL").selectExpr("user_id", *indicator_exprs)


def with_counts(
    users_df: DataFrame, *indicator_dfs: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Sum indicators in one aggregation; return the users with count columns, and their names."""
    combined_df = union_all(indicator_dfs)
    feature_names = combined_df.columns[1:]
    counts_df = combined_df.groupBy(expr("user_id AS external_id")).agg(
        *(expr(f"sum({name}) AS {name}") for name in feature_names)
    )
    return (
        users_df.join(counts_df, "external_id", "left").fillna(0, feature_names),
        feature_names,
    )


def with_site(events_df: DataFrame) -> DataFrame:
    """Add ``site``, the first segment of the ``path`` property, which identifies the business.

    Features do not need strict JSON parsing, and a regex search costs a tenth as much.
    """
    site = regexp_extract("event_properties", r'"path"\s*:\s*"\\?/(\w+)', 1)
    return events_df.withColumn("site", site)


def distinct_applications(
    tables: Tables, business_lines: Iterable[str] = APPLICANT_TABLES
) -> DataFrame:
    """Return ``(business_line, user_id, _id)``, deduplicated to one row per application."""
    applications_by_line = {
        line: tables[APPLICANT_TABLES[line]].selectExpr(
            "user.onlineUserId AS user_id", "_id"
        )
        for line in business_lines
    }
    return union_tagged(applications_by_line, "business_line").distinct()


def get_distinct_applications(feature_names: Sequence[str]) -> Column:
    """Return ``ln(1 + count)`` of the given count columns as an MLlib vector."""
    log_exprs = ", ".join(f"log1p({name})" for name in feature_names)
    return array_to_vector(expr(f"array({log_exprs})"))
