"""End-to-end pipeline, from raw events to the records delivered to the service."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from profilecast.delivery.endpoints import Endpoint
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.delivery.resuming import (
    compute_table_digest,
    start_or_resume,
    table_digest,
)
from profilecast.plans.backfill import backfill_csv
from profilecast.profiles.build import rebuild_profiles
from profilecast.session import run_concurrently
from profilecast.sources.contact_csv import write_contact_csv
from profilecast.sources.schemas import PROFILE_INPUTS
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Tables


def refresh_and_deliver(
    tables: Tables,
    as_of: date,
    warehouse: Folder,
    endpoint: Endpoint,
    upload: Folder,
    policy: DeliveryPolicy = DeliveryPolicy(),
) -> DataFrame:
    """Rebuild the tables in ``warehouse``, export the profiles as CSV and upload the export.

    The export and upload state are written to ``upload``. Once the export is complete, later calls
    only resume delivery, and raise ``RunMismatchError`` if an input table, the overrides, the
    date, the warehouse or the batch size has changed. Returns the upload summary.
    """
    source_digests = run_concurrently(
        upload.spark, [partial(table_digest, tables[name]) for name in PROFILE_INPUTS]
    )
    is_resuming = start_or_resume(
        upload,
        "profile_csv",
        **dict(zip(PROFILE_INPUTS, source_digests)),
        override_list=compute_table_digest(tables["override_users"]),
        as_of=as_of.isoformat(),
        warehouse=warehouse.root,
        batch_size=policy.batch_size,
    )
    if not is_resuming:
        write_contact_csv(
            rebuild_profiles(tables, as_of, warehouse), upload.path("profile_csv")
        )
    return backfill_csv(upload.path("profile_csv"), endpoint, upload, policy)
