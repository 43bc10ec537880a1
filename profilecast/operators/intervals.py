"""Operators on date intervals with inclusive bounds ``first_day`` and ``last_day``.

Rows are aggregated to one per key and day before any window function runs, so window size is
bounded by the number of days rather than the number of input rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    datediff,
    expr,
    lead,
    sort_array,
)

from profilecast.operators.relational import lookup_join


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into maximal intervals."""
    by_start = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(expr("max(last_day) AS last_day"))
        .withColumn("_after_gap", datediff("first_day", prev_max_end) > 1)
        .withColumn("_island", count_if("_after_gap").over(by_start))
        .groupBy(*keys, "_island")
        .agg(expr("min(first_day) AS first_day"), expr("max(last_day) AS last_day"))
        .drop("_island")
    )


def count_per_day(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the active intervals per key and ``day`` as ``n_spans``, omitting days with none.

    Uses a running sum of +1/-1 deltas at the interval boundaries; only the totals are exploded
    into days.
    """
    by_day = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.selectExpr(
            *keys, "stack(2, first_day, 1, last_day + 1, -1) AS (day, step)"
        )
        .groupBy(*keys, "day")
        .agg(expr("sum(step) AS step"))
        .withColumns(
            {"n_spans": F.sum("step").over(by_day), "until": lead("day").over(by_day)}
        )
        .filter("n_spans > 0")
        .selectExpr(*keys, "explode(sequence(day, until - 1)) AS day", "n_spans")
    )


def build_value_history(
    intervals: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return each key's maximal intervals with a constant, non-empty, sorted set of ``values``.

    After each value's intervals are merged, every boundary changes the set. An interval is
    therefore exploded into exactly the output rows that contain its value.
    """
    merged = merge_intervals(intervals, [key_col, value_col])
    boundaries = (
        merged.selectExpr(key_col, "explode(array(first_day, last_day + 1)) AS cut")
        .groupBy(key_col)
        .agg(expr("sort_array(collect_set(cut)) AS cuts"))
    )
    subintervals_expr = """inline(transform(
        sequence(array_position(cuts, first_day), array_position(cuts, last_day + 1) - 1),
        i -> named_struct('first_day', cuts[i - 1], 'last_day', cuts[i] - 1)
    ))"""
    return (
        lookup_join(merged, boundaries, key_col, "inner")
        .selectExpr(key_col, value_col, subintervals_expr)
        .groupBy(key_col, "first_day", "last_day")
        .agg(sort_array(collect_list(value_col)).alias("values"))
    )
