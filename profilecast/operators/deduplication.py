"""Skew-tolerant stream deduplication."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to the same task. To limit
    skew, each Arrow batch is deduplicated before the shuffle.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates()


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
