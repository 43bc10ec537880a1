"""Reproducible random sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, shiftright, struct, xxhash64

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of ``n`` rows, including null.

    Selects the rows with the smallest seeded hash of the unique ``key_col``, so the sample does
    not depend on input order or partitioning. A histogram of the hashes determines each hash
    bucket's quota. This avoids sorting a whole stratum, and most rows are never sorted.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    hashed = (
        df.withColumn("_stratum", struct(stratum_col))
        .withColumn("_draw", xxhash64(lit(seed), key_col))
        .withColumn("_bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    )
    bucket_keys = ["_stratum", "_bucket"]

    by_stratum = Window.partitionBy("_stratum")
    quotas = (
        hashed.groupBy(bucket_keys)
        .count()
        .withColumn("total", F.sum("count").over(by_stratum))
        .withColumn("so_far", F.sum("count").over(by_stratum.orderBy("_bucket")))
        .selectExpr(
            *bucket_keys,
            f"(total + {one_in - 1}) div {one_in} - (so_far - count) AS _quota",
        )
        .filter("_quota > 0")
    )
    return (
        hashed.join(quotas, bucket_keys)
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(bucket_keys).orderBy("_draw", key_col)
            ),
        )
        .filter("_place <= _quota")
        .select(df.columns)
    )
