"""Audit of the status values that the profile rules match exactly."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, when

from profilecast import rules
from profilecast.functions.text import WHITE_SPACE
from profilecast.operators.relational import union_tagged
from profilecast.sources.tables import Source, open_tables

# Status values accepted by the rules, keyed by "table.column".
_ACCEPTED_STATUSES = {
    "kdt_mart.status": rules.KDT_MART_COMPLETED,
    "kdt_applicants.funnel.context.title": rules.KDT_APPLICATION_COMPLETED,
    "hh_mart.funnel_status": (rules.HH_PAID_STATUS,),
    **{
        f"{table}.{column}": (value,)
        for table, (column, value) in rules.HAS_CARD_CONDITIONS.items()
    },
}
_DROP_WHITE_SPACE = str.maketrans("", "", WHITE_SPACE)


def status_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct status, whether the rules accept it, and whether it is a near miss.

    A near miss differs from an accepted value only in case, whitespace or Unicode form. Spark has
    no Unicode normalization, so that step runs in a Python UDF, on the distinct values only.
    """
    tables = open_tables(spark, source)
    status_dfs = {}
    exact_matches = []
    normalized_matches = []
    raw = col("raw_value")
    normalized = col("loose_value")
    for name, allowed in _ACCEPTED_STATUSES.items():
        table, column = name.split(".", 1)
        status_dfs[name] = tables[table].selectExpr(f"{column} AS raw_value")
        is_source = col("source_column") == name
        exact_matches.append(when(is_source, raw.isin(*allowed)))
        normalized_matches.append(
            when(is_source, normalized.isin(*map(_normalize_status, allowed)))
        )
    return (
        union_tagged(status_dfs, "source_column")
        .filter(raw.isNotNull())
        .groupBy("source_column", "raw_value")
        .agg(expr("count(*) AS n_rows"))
        .withColumn("loose_value", arrow_udf(_normalize_statuses, "string")(raw))
        .withColumn("accepted", coalesce(*exact_matches))
        .withColumn("near_miss", ~col("accepted") & coalesce(*normalized_matches))
        .drop("loose_value")
    )


def _normalize_status(value: str) -> str:
    return unicodedata.normalize("NFC", value).lower().translate(_DROP_WHITE_SPACE)


def _normalize_statuses(values: pa.Array) -> pa.Array:
    return pa.array(map(_normalize_status, values.to_pylist()), pa.string())
