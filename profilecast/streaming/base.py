"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from profilecast.sources.keyed_table import KeyedTable
from profilecast.sources.storage import Folder, empty_table
from profilecast.sources.tables import Tables


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes on restart.

    ``streams`` provides the streaming sources and ``static`` provides the lookup tables.
    """

    streams: Tables
    static: Tables
    folder: Folder

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Trigger at an interval such as ``"1 minute"``, or process available data and stop."""
        writer = self._writer().option(
            "checkpointLocation", self.folder.path("progress")
        )
        if trigger_interval:
            return writer.trigger(processingTime=trigger_interval).start()
        return writer.trigger(availableNow=True).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch's changed rows into a keyed table."""

    table_name: ClassVar[str]
    table_schema: ClassVar[str]
    table_keys: ClassVar[tuple[str, ...]]
    table_least: ClassVar[str | None] = None

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.folder, self.table_name, self.table_keys, least=self.table_least
        )

    def result(self) -> DataFrame:
        if self.table.latest_version() is None:
            return empty_table(self.folder.spark, self.table_schema)
        return self.table.read()

    @abstractmethod
    def _updates(self) -> DataFrame:
        """Return the streaming DataFrame to run in update output mode."""

    def _changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform a micro-batch into the rows to upsert."""
        return batch_df

    def _writer(self) -> DataStreamWriter:
        return (
            self._updates().writeStream.outputMode("update").foreachBatch(self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 is reserved for seed rows written before the stream starts.
        if self.table.has_version(batch_id + 1):
            # The job stopped between the upsert and the batch commit. Only update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self._changed_rows(batch_df, batch_id), batch_id + 1)
