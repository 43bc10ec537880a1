"""Predefined queries that simulate upload delivery.

They use the production batching, sending and state tracking, with a mock endpoint by default.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from profilecast.delivery.batching import assign_batch_numbers, unpack_batches
from profilecast.delivery.isolation import isolate_rejected_records
from profilecast.delivery.policy import UNTHROTTLED, DeliveryPolicy
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Source, read_upload_rows
from profilecast.uploads.records import attribute_records, get_rejected_rows


def assign_batches(
    spark: SparkSession, source: Source, batch_size: int = DeliveryPolicy.batch_size
) -> DataFrame:
    """Assign sequential batch numbers to all valid records, in file order."""
    batched_df = assign_batch_numbers(
        _load_upload_records(spark, source).select("file_key", "row_no"), batch_size
    )
    return batched_df.drop("file_key")


def _load_upload_records(spark: SparkSession, source: Source) -> DataFrame:
    records_df = attribute_records(read_upload_rows(spark, source))
    return records_df.select(lit("upload_rows").alias("file_key"), "row_no", "record")


def _count_batches(records_df: DataFrame) -> int:
    return math.ceil(records_df.count() / UNTHROTTLED.batch_size)


def _build_multi_wave_policy(
    spark: SparkSession, n_batches: int, min_waves: int
) -> DeliveryPolicy:
    """Return an unthrottled policy that splits even a small upload into multiple waves."""
    default_size = UNTHROTTLED.wave_size(spark.sparkContext.defaultParallelism)
    return replace(
        UNTHROTTLED,
        wave_batches=min(default_size, math.ceil(n_batches / min_waves) or 1),
    )
