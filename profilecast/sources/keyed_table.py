"""A merge-on-read table that supports upserts, stored as plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from profilecast.operators.relational import union_all
from profilecast.sources.storage import Folder, list_names


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot with one row per key, followed by versioned change sets.

    An upsert writes only its own rows and becomes visible once complete, so an interrupted write
    never corrupts the table. After ``max_change_sets`` change sets, the next upsert compacts the
    table into a new snapshot. Directories older than the latest snapshot are no longer read and
    may be expired. Key matching is null-safe. Concurrent writers are not supported.

    The latest row for each key is kept or, if ``least`` is set, the row that minimizes that
    expression. Callers can then upsert candidate rows without first reading the table to compare.
    """

    folder: Folder
    name: str
    keys: Sequence[str]
    max_change_sets: int = 16
    least: str | None = None

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        version_dirs = self._live_parts()
        return _parse_version(version_dirs[-1]) if version_dirs else None

    def has_version(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and latest >= version

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version_dirs = self._live_parts()
        if not version_dirs:
            raise FileNotFoundError(
                f"{self.folder.path(self.name)} has not been written yet"
            )
        return self._resolve(version_dirs)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Skip versions already committed."""
        version_dirs = self._live_parts()
        if version_dirs and _parse_version(version_dirs[-1]) >= version:
            return
        if not version_dirs:
            kind = "snapshot"
        elif len(version_dirs) > self.max_change_sets:
            kind = "snapshot"
            df = self._resolve(version_dirs, df)
        else:
            kind = "changes"
        self._files.replace(f"{version:012d}-{kind}", df)

    @property
    def _files(self) -> Folder:
        return self.folder.child(self.name)

    def _live_parts(self) -> list[str]:
        """List the directories of the latest committed snapshot and later committed change sets."""
        version_dirs = []
        for version_dir in reversed(list_names(self.folder.spark, self._files.root)):
            if self._files.is_complete(version_dir):
                version_dirs.insert(0, version_dir)
                if version_dir.endswith("snapshot"):
                    break
        return version_dirs

    def _resolve(self, version_dirs: list[str], *pending_dfs: DataFrame) -> DataFrame:
        snapshot_df = self._files.read(version_dirs[0])
        change_sets = [
            *(self._files.read(name, snapshot_df.schema) for name in version_dirs[1:]),
            *pending_dfs,
        ]
        if self.least or not change_sets:
            return self._winners([snapshot_df, *change_sets])
        return self._overlay(snapshot_df, self._winners(change_sets))

    def _winners(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        ranked_df = union_all(
            df.selectExpr(
                *self.keys, "struct(*) AS _row", f"{self.least or -index} AS _order"
            )
            for index, df in enumerate(change_sets)
        )
        deduplicated_df = ranked_df.groupBy(*self.keys).agg(
            expr("min_by(_row, _order) AS _row")
        )
        return deduplicated_df.select("_row.*")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Apply updates, joining only their keys so small updates avoid shuffling ``base_df``."""
        join_condition = " AND ".join(
            f"older.{key} <=> newer.{key}" for key in self.keys
        )
        unchanged_df = base_df.alias("older").join(
            updates_df.alias("newer"), expr(join_condition), "left_anti"
        )
        return unchanged_df.unionByName(updates_df)


def _parse_version(version_dir: str) -> int:
    return int(version_dir.partition("-")[0])
