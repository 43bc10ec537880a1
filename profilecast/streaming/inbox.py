"""Streaming job that uploads contact files as they arrive."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from profilecast.delivery.endpoints import Endpoint
from profilecast.delivery.outbox import Outbox
from profilecast.delivery.policy import DeliveryPolicy
from profilecast.plans.backfill import backfill_files
from profilecast.sources.csv_files import (
    parse_csv_files,
    list_skipped_files,
    stream_files,
)
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Tables
from profilecast.streaming.base import StreamJob


@dataclass(frozen=True)
class InboxBackfill(StreamJob):
    """Converts and delivers each file in the ``upload_files`` stream once.

    Each micro-batch is a resumable upload that adds a partition to the shared ledger, rejects,
    dead-letter and summary tables. A batch replayed after a restart sends only pending records.
    """

    endpoint: Endpoint
    policy: DeliveryPolicy = DeliveryPolicy()
    watched_uri: str | None = None

    @classmethod
    def watching(
        cls,
        uri: str,
        folder: Folder,
        endpoint: Endpoint,
        policy: DeliveryPolicy = DeliveryPolicy(),
    ) -> InboxBackfill:
        """Create a job that watches a directory or bucket prefix for new CSV files."""
        tables = Tables(lambda name: stream_files(folder.spark, uri))
        return cls(tables, tables, folder, endpoint, policy, uri)

    def verdicts(self) -> DataFrame:
        """Return ``(file_key, problem, ok)`` per file, including watched files the stream skips."""
        schema = "file_key STRING, problem STRING, ok BOOLEAN"
        processed_df = self.folder.read_or_empty("summary", schema).drop("arrival")
        if self.watched_uri is None:
            return processed_df
        skipped_df = parse_csv_files(
            list_skipped_files(self.folder.spark, self.watched_uri)
        )
        return processed_df.union(skipped_df.selectExpr("file_key", "problem", "false"))

    def result(self) -> DataFrame:
        """Return all accepted records."""
        accepted_df = Outbox(self.folder).accepted_records()
        return accepted_df.select("file_key", "row_no", "batch_no", "record")

    def _writer(self) -> DataStreamWriter:
        return self.streams["upload_files"].writeStream.foreachBatch(self._upload)

    def _upload(self, files_df: DataFrame, batch_id: int) -> None:
        batch_folder = replace(self.folder, partition=f"arrival={batch_id}")
        backfill_files(files_df, self.endpoint, batch_folder, self.policy)
