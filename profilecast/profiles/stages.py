"""Applications and their admissions stages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, to_json, when

from profilecast.functions.times import format_utc_timestamp
from profilecast.operators.relational import union_tagged
from profilecast.rules import LOCAL_TIME_ZONE
from profilecast.sources.schemas import APPLICANT_TABLES
from profilecast.sources.tables import Tables


def applications(
    tables: Tables, business_lines: Iterable[str] = APPLICANT_TABLES
) -> DataFrame:
    """Return ``(business_line, external_id, stage)`` for every application with a user id.

    ``stage`` is a struct of ``updated_at``, ``id``, ``name`` and ``is_known``. Structs compare
    field by field with nulls first, so ``max(stage)`` is the latest application, with ties broken
    by the highest stage id. Unlike a ranking window, ``max`` also works in streaming queries.
    """
    readers = {"kdt": _get_kdt_stages, "hh": _get_hh_stages}
    df = union_tagged(
        {line: readers[line](tables) for line in business_lines}, "business_line"
    )
    stage_expr = "struct(updated_at, id, name, is_known) AS stage"
    return df.filter("external_id IS NOT NULL").selectExpr(
        "business_line", "external_id", stage_expr
    )


def get_latest_stages(
    tables: Tables, business_lines: Iterable[str] = APPLICANT_TABLES
) -> DataFrame:
    """Return the stage of each user's latest application per business line."""
    return (
        applications(tables, business_lines)
        .groupBy("business_line", "external_id")
        .agg(expr("max(stage) AS stage"))
    )


def is_valid_stage(stage: Column) -> Column:
    """Return whether a stage has a non-null name and timestamp."""
    return stage["name"].isNotNull() & stage["updated_at"].isNotNull()


def stage_to_json(stage: Column) -> Column:
    """Serialize a stage to JSON with its timestamp in UTC, or return null if it is invalid."""
    payload = struct(
        stage["name"].alias("funnel_name"),
        format_utc_timestamp(stage["updated_at"], LOCAL_TIME_ZONE).alias(
            "funnel_updated_at"
        ),
    )
    return when(is_valid_stage(stage), to_json(payload))


def _get_kdt_stages(tables: Tables) -> DataFrame:
    """Extract the stage embedded in each kdt application, using its title as both id and name."""
    return tables["kdt_applicants"].selectExpr(
        "user.onlineUserId AS external_id",
        "updatedAt AS updated_at",
        "funnel.title AS id",
        "funnel.title AS name",
        "true AS is_known",
    )


def _get_hh_stages(tables: Tables) -> DataFrame:
    """Left join hh applications to the stage lookup table, since a stage may have been deleted."""
    stage_lookup_df = tables["hh_funnels"].selectExpr(
        "_id AS id", "name", "true AS is_known"
    )
    return (
        tables["hh_applicants"]
        .selectExpr(
            "user.onlineUserId AS external_id",
            "updatedAt AS updated_at",
            "funnel AS id",
        )
        .join(stage_lookup_df, "id", "left")
        .fillna({"is_known": False})
    )
