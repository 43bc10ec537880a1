"""Exact ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, shiftright

# A 64-bit key is split into a 25-bit section, a 25-bit block and a 14-bit offset in the block.
_BLOCK_BITS = 14
_SECTION_BITS = 25


def with_rank(
    df: DataFrame, key_col: str, group_cols: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add the zero-based rank of ``key_col``, a bigint that is unique within its group.

    A plain ``row_number`` sorts each group in one task. Instead, rows are numbered within blocks
    of adjacent keys, and only the block sizes are summed, in two levels. Because keys are unique,
    every window is bounded by the width of a key range, regardless of key distribution. No
    sampling is used, so a recomputed task produces the same ranks. ``df`` is read twice, the
    second time only for its keys, and must be deterministic.
    """
    ranked = with_running_totals(
        df.withColumn(name, lit(1)), key_col, group_cols, [name]
    )
    return ranked.withColumn(name, col(name) - 1)


def with_running_totals(
    df: DataFrame, key_col: str, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running total. See ``with_rank`` for the algorithm."""
    block_keys = [*group_cols, "_block"]
    section_keys = [*group_cols, "_section"]
    totals = [F.sum(name).alias(name) for name in sum_cols]

    def running_sum(name: str, partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    keyed = df.withColumn("_block", shiftright(key_col, _BLOCK_BITS))
    blocks = keyed.groupBy(block_keys).agg(*totals)
    blocks = blocks.withColumn("_section", shiftright("_block", _SECTION_BITS))
    bases = [running_sum(name, group_cols, "_section") - col(name) for name in sum_cols]
    sections = (
        blocks.groupBy(section_keys)
        .agg(*totals)
        .select(*section_keys, array(bases).alias("_base"))
    )
    offsets = [
        col("_base")[i] + running_sum(name, section_keys, "_block") - col(name)
        for i, name in enumerate(sum_cols)
    ]
    # Every join key has a match. Left joins ensure that only the small side can be broadcast.
    blocks = blocks.join(sections, section_keys, "left").withColumn(
        "_offset", array(offsets)
    )
    return (
        keyed.withColumns(
            {name: running_sum(name, block_keys, key_col) for name in sum_cols}
        )
        .join(blocks.select(*block_keys, "_offset"), block_keys, "left")
        .withColumns(
            {name: col("_offset")[i] + col(name) for i, name in enumerate(sum_cols)}
        )
        .select(*df.columns)
    )
