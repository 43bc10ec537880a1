"""Extract per-user facts from each source and merge them.

Every source is projected to narrow *fact* rows keyed by ``external_id``. These are unioned and
merged in a single aggregation, instead of one aggregation and one join per source. Each
aggregate is insensitive to order and duplicates and is partially aggregated before the shuffle,
so even a hot key with a third of all rows shuffles only one row per input task. The same code
also runs as a stateful streaming aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from profilecast.operators.relational import union_all, union_tagged
from profilecast.profiles.courses import EnrolmentPhase, get_enrolments
from profilecast.profiles.stages import applications
from profilecast.rules import HAS_CARD_CONDITIONS
from profilecast.sources.schemas import APPLICANT_TABLES, USER_ID_COLUMNS
from profilecast.sources.tables import Tables

# Aggregate expression for each fact column.
_MERGE_AGGREGATIONS = {
    "signup_business": "max(signup_business)",
    "applied_hh": "bool_or(applied_hh)",
    "applied_kdt": "bool_or(applied_kdt)",
    "last_applied_at": "max(last_applied_at)",
    "hh_stage": "max(hh_stage)",
    "kdt_stage": "max(kdt_stage)",
    "in_progress": "sort_array(collect_set(in_progress))",
    "completed": "sort_array(collect_set(completed))",
    "shows_card": "bool_or(shows_card)",
}


def merge_facts(*fact_dfs: DataFrame) -> DataFrame:
    """Merge fact rows into one row per non-null ``external_id``."""
    df = union_all(fact_dfs).filter("external_id IS NOT NULL")
    agg_exprs = [
        expr(f"{_MERGE_AGGREGATIONS[name]} AS {name}")
        for name in df.columns
        if name in _MERGE_AGGREGATIONS
    ]
    return df.groupBy("external_id").agg(*agg_exprs)


def build_signup_facts(signups_df: DataFrame) -> DataFrame:
    """Return each signup's business. Merging keeps the alphabetically last, not the earliest."""
    return signups_df.selectExpr(
        "user_id AS external_id", "business AS signup_business"
    )


def build_application_facts(tables: Tables) -> DataFrame:
    """Return the business line flags and update time of every application, regardless of stage."""
    dfs_by_line = {
        line: tables[table].selectExpr("user.onlineUserId AS external_id", "updatedAt")
        for line, table in APPLICANT_TABLES.items()
    }
    return union_tagged(dfs_by_line, "business_line").selectExpr(
        "external_id", *_build_applied_flags(), "updatedAt AS last_applied_at"
    )


def build_stage_facts(tables: Tables) -> DataFrame:
    """Return the same flags as ``build_application_facts``, plus a stage column per business line.

    Merging keeps the latest stage in each business line.
    """
    stage_exprs = [
        f"if(business_line = '{line}', stage, NULL) AS {line}_stage"
        for line in APPLICANT_TABLES
    ]
    return applications(tables).selectExpr(
        "external_id", *_build_applied_flags(), *stage_exprs
    )


def build_course_facts(tables: Tables, *phases: EnrolmentPhase) -> DataFrame:
    """Return course names, which merge into one sorted, deduplicated list per phase."""
    course_exprs = [
        f"if(phase = '{phase.name}', course, NULL) AS {phase.name}" for phase in phases
    ]
    return get_enrolments(tables, *phases).selectExpr("external_id", *course_exprs)


def build_card_facts(tables: Tables) -> DataFrame:
    """Return card ownership flags, which merge to true if any row in either source has a card."""
    dfs_by_table = {
        table: tables[table].select(
            col(USER_ID_COLUMNS[table]).alias("external_id"),
            col(column).eqNullSafe(value).alias("shows_card"),
        )
        for table, (column, value) in HAS_CARD_CONDITIONS.items()
    }
    return union_tagged(dfs_by_table, "source_table")


def _build_applied_flags() -> list[str]:
    return [f"business_line = '{line}' AS applied_{line}" for line in APPLICANT_TABLES]
