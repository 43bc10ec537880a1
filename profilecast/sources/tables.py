"""Access to a job's input tables from Parquet files, a catalog or file streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from profilecast.operators.relational import union_tagged
from profilecast.sources.contact_csv import normalize_contact_columns
from profilecast.sources.schemas import EVENT_LOGS, SCHEMAS, USER_ID_COLUMNS


class Tables:
    """Input tables by name. Tables are loaded lazily, so only those a job reads need to exist."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{data_dir}/{name}.parquet"
            )
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, name_mapping: Mapping[str, str] | None = None
    ) -> Tables:
        """Read catalog tables, using ``name_mapping`` for those whose catalog name differs."""
        return cls(lambda name: spark.table((name_mapping or {}).get(name, name)))

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, inbox_dir: str, files_per_trigger: int = 10_000
    ) -> Tables:
        """Stream Parquet files from ``<inbox_dir>/<name>`` and its subdirectories."""
        return cls(
            lambda name: spark.readStream.schema(SCHEMAS[name])
            .options(maxFilesPerTrigger=files_per_trigger, recursiveFileLookup=True)
            .parquet(f"{inbox_dir}/{name}")
        )

    def replace(self, **replacements: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: replacements[name] if name in replacements else self[name]
        )

    def with_overrides(self, user_ids: Sequence[str] | None) -> Tables:
        """Return these tables with ``user_ids`` as the override list; None keeps the stored one."""
        if user_ids is None:
            return self
        user_id_col = explode(lit(list(user_ids)).cast("ARRAY<STRING>")).alias(
            "user_id"
        )
        return self.replace(
            override_users=self["users"].sparkSession.range(1).select(user_id_col)
        )

    def events(self) -> DataFrame:
        """Return the union of all event logs, with each log's name in ``source_table``."""
        return union_tagged({log: self[log] for log in EVENT_LOGS}, "source_table")

    def user_ids(self, name: str) -> DataFrame:
        """Return the ``user_id`` of every row in ``users`` or in a table that references it."""
        return self[name].selectExpr(f"{USER_ID_COLUMNS.get(name, '_id')} AS user_id")


# Input to a predefined query: a directory of Parquet tables or a ``Tables`` instance.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables.from_parquet(spark, source)


def read_upload_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``upload_rows`` table, normalizing missing values to null."""
    return normalize_contact_columns(open_tables(spark, source)["upload_rows"])
