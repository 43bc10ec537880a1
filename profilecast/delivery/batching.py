"""Split records into numbered batches and serialize them into request bodies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from profilecast.operators.ranking import with_rank

BATCH_KEY = ("file_key", "batch_no")

# Prefix and suffix around the comma-separated records in a request body.
BODY_START, BODY_END = '{"attributes":[', "]}"

# A batch stores each record's row number and byte length so its body can be unpacked losslessly.
BATCH_SCHEMA = """
    file_key STRING, batch_no BIGINT, n_records BIGINT, body STRING,
    row_nos ARRAY<BIGINT>, record_bytes ARRAY<INT>
"""


def assign_batch_numbers(records: DataFrame, batch_size: int) -> DataFrame:
    """Add 1-based ``batch_no`` and ``record_no``, ordered by ``row_no`` within each ``file_key``.

    Every batch except the last in each file is full, regardless of gaps in ``row_no``.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    return with_rank(records, "row_no", ["file_key"]).selectExpr(
        *records.columns,
        f"rank div {batch_size} + 1 AS batch_no",
        f"int(rank % {batch_size}) + 1 AS record_no",
    )


def pack_batches(numbered_records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``assign_batch_numbers`` output into one row per batch, with its request body.

    ``keep`` lists extra columns to retain, which must be constant within each batch.
    """
    return (
        numbered_records.groupBy(*BATCH_KEY, *keep)
        .agg(expr("sort_array(collect_list(struct(row_no, record))) AS members"))
        .selectExpr(
            *BATCH_KEY,
            *keep,
            "bigint(size(members)) AS n_records",
            f"'{BODY_START}' || array_join(members.record, ',') || '{BODY_END}' AS body",
            "members.row_no AS row_nos",
            "transform(members, member -> octet_length(member.record)) AS record_bytes",
        )
    )


def with_records(batches: DataFrame) -> DataFrame:
    """Add a ``records`` array column by slicing each request body at its record byte offsets."""
    offsets = f"""aggregate(
        slice(record_bytes, 1, size(record_bytes) - 1),
        array({len(BODY_START) + 1}),
        (starts, size) -> array_append(starts, element_at(starts, -1) + size + 1)
    )"""
    slice_fn = "(start, size) -> string(substring(binary(body), start, size))"
    return batches.withColumn(
        "records", expr(f"zip_with({offsets}, record_bytes, {slice_fn})")
    )


def unpack_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into one ``(file_key, batch_no, record_no, row_no, record)`` per record."""
    return (
        with_records(batches)
        .selectExpr(
            *BATCH_KEY, "posexplode_outer(arrays_zip(row_nos, records)) AS (i, member)"
        )
        .selectExpr(
            *BATCH_KEY,
            "i + 1 AS record_no",
            "member.row_nos AS row_no",
            "member.records AS record",
        )
    )
