"""Shared union and join helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate on the join key does not, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, spread_by: str, n_salts: int = 1024
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, salting each hot key across up to ``n_salts`` tasks.

    The salt is a hash of the ``spread_by`` column. Lookup rows are replicated only for the salts
    that their key has in ``df``, so rare keys cost nothing extra. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(n_salts)))
    replicated = salted.select(on, "_salt").distinct().join(lookup_df, on)
    return salted.join(replicated, [on, "_salt"], "left").select(
        *df.columns, *lookup_df.drop(on).columns
    )
