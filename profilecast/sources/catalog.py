"""Store output tables in a Spark catalog database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from profilecast.sources.storage import create_overwrite_writer


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables analysts and other jobs can query by name."""

    spark: SparkSession
    name: str

    def create(self, location: str | None = None) -> None:
        """Create the database if it does not exist, by default in the session's warehouse."""
        escaped_location = (location or "").replace("\\", "\\\\").replace("'", "\\'")
        location_clause = f" LOCATION '{escaped_location}'" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}{location_clause}"
        )

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite ``table`` with ``df`` and return the saved table.

        The table path is set explicitly because Spark would otherwise refuse to create a table
        over files left by an interrupted run or by a session with a different catalog.
        """
        path = f"{self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri}/{table.lower()}"
        writer = create_overwrite_writer(df, path).option("path", path)
        writer.saveAsTable(self.qualified(table), format="parquet")
        return self.read(table)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
