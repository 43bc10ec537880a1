"""Isolate the records that cause an endpoint to reject entire batches."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, lit

from profilecast.delivery.batching import (
    BATCH_KEY,
    BATCH_SCHEMA,
    pack_batches,
    with_records,
)
from profilecast.delivery.endpoints import Endpoint
from profilecast.delivery.outbox import Outbox
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.delivery.resuming import compute_table_digest, start_or_resume
from profilecast.delivery.sending import PART_REQUEST_SCHEMA, post_halving
from profilecast.sources.storage import Folder


def isolate_rejected_records(
    records: DataFrame, endpoint: Endpoint, policy: DeliveryPolicy, folder: Folder
) -> DataFrame:
    """Deliver ``records``, bisecting rejected batches until the bad records are isolated.

    ``records`` may be new records or unpacked dead letters from a previous delivery. Requests are
    logged to ``isolation_ledger`` after each wave. A request that fails without being rejected
    (e.g. during an outage) is not split and stays pending. Repeating the call retries pending
    requests and resumes an interrupted run. An individually rejected record becomes a dead letter,
    with its row number as the batch number, and can be resent with ``Outbox.replay``. Returns
    ``n_requests`` and ``delivered`` for each record.
    """
    source_digest = compute_table_digest(records.select("file_key", "row_no", "record"))
    start_or_resume(
        folder, "batches", source=source_digest, batch_size=policy.batch_size
    )
    outbox = Outbox(folder)
    outbox.fill(records, policy)
    batches = folder.child("batches")
    ledger = folder.child("isolation_ledger")
    for wave in batches.partitions("wave"):
        run = next(
            number
            for number in count(1)
            if not ledger.is_complete(f"{wave}/run={number}")
        )
        if run == 1:
            pending = with_records(batches.read(wave, BATCH_SCHEMA)).withColumn(
                "attempt", lit(0)
            )
        else:
            pending = ledger.read(f"{wave}/run={run - 1}", PART_REQUEST_SCHEMA).filter(
                "is_due"
            )
        if run == 1 or not pending.isEmpty():
            ledger.replace(f"{wave}/run={run}", post_halving(pending, endpoint, policy))

    requests = folder.read_or_empty(
        "isolation_ledger", PART_REQUEST_SCHEMA + ", wave BIGINT"
    )
    rejected = requests.filter("records IS NOT NULL AND NOT is_due").selectExpr(
        *("file_key", "wave", "status", "error"),
        "row_nos[0] AS batch_no",
        "row_nos[0] AS row_no",
        "records[0] AS record",
    )
    outbox.store_dead_letters(pack_batches(rejected, keep=["wave", "status", "error"]))
    return (
        requests.filter("ok OR records IS NOT NULL")
        .withColumn("row_no", explode("row_nos"))
        .groupBy("row_no", *BATCH_KEY)
        .agg(F.max("attempt").alias("n_requests"), bool_or("ok").alias("delivered"))
    )
