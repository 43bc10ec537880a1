"""Incremental updates to the profile table, merging new rows to avoid a full rebuild."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from profilecast.functions.times import midnight
from profilecast.operators.relational import union_all
from profilecast.profiles.build import build_profiles
from profilecast.profiles.facts import merge_facts, build_signup_facts
from profilecast.profiles.signups import get_signup_events
from profilecast.sources.keyed_table import KeyedTable
from profilecast.sources.schemas import EVENT_LOGS, PROFILE_COLUMNS, USER_ID_COLUMNS
from profilecast.sources.storage import Folder, materialize
from profilecast.sources.tables import Tables

# Arrival timestamp column for each incrementally loaded table.
ARRIVAL_TIME_COLUMNS = {
    "users": "created_at",
    "events_a": "received_at",
    "events_b": "received_at",
    "kdt_applicants": "updatedAt",
    "hh_applicants": "updatedAt",
}


def split_at_cutoff(
    tables: Tables, cutoff: date
) -> tuple[Tables, dict[str, DataFrame]]:
    """Return the tables as of 00:00 on ``cutoff``, and the rows that arrived since.

    Rows with a null timestamp, and all rows of tables without one, count as before the cutoff.
    """
    before, since = {}, {}
    for name, time_col in ARRIVAL_TIME_COLUMNS.items():
        is_new = col(time_col) >= midnight(cutoff)
        before[name] = tables[name].filter(isnull(time_col) | ~is_new)
        since[name] = tables[name].filter(is_new)
    return tables.replace(**before), since


@dataclass(frozen=True)
class ProfileStore:
    """Stores the profiles as of a given date, along with the signups attributed so far.

    The signups include user IDs that have no account yet, so a merge never has to reread
    historical events, which are by far the largest input.
    """

    folder: Folder
    as_of: date

    def initialize(self, tables: Tables) -> None:
        """Write the initial full build for later merges, unless it already exists."""
        if self._table.latest_version() is None:
            self._store_signups(tables, 0)
            profiles = build_profiles(tables, self.as_of, self._signups())
            self._table.upsert(
                profiles.selectExpr("*", "0 AS inserted_in", "0 AS changed_in"), 0
            )

    def merge(self, updates: Mapping[str, DataFrame], tables: Tables) -> None:
        """Rebuild the profiles affected by ``updates`` and upsert those that changed.

        ``updates`` holds the new or changed rows of any of the ten inputs, and ``tables`` holds
        all inputs, including those rows. Merging the same updates again changes no profile, so an
        interrupted merge is safe to retry.
        """
        stored = self._table.read()
        version = self._table.latest_version() + 1
        new = Tables(
            lambda name: updates[name] if name in updates else tables[name].limit(0)
        )
        id_dfs = [
            _find_affected_users(name, new, tables)
            for name in updates
            if name not in EVENT_LOGS
        ]
        id_dfs.append(self._store_signups(new, version).select("user_id"))
        # Materialize so that Spark has size statistics when choosing a join strategy.
        affected_ids = materialize(
            union_all(id_dfs).distinct().toDF("touched_id"), "touched"
        )
        signups = _filter_to_affected_users(affected_ids, self._signups(), "user_id")
        rebuilt = build_profiles(
            _filter_tables_to_affected_users(tables, affected_ids), self.as_of, signups
        )

        profile_expr = f"struct({', '.join(PROFILE_COLUMNS)})"
        old = stored.selectExpr("external_id", "inserted_in", f"{profile_expr} AS old")
        changed = (
            rebuilt.join(
                _filter_to_affected_users(affected_ids, old, "external_id"),
                "external_id",
                "left",
            )
            .filter(f"old IS DISTINCT FROM {profile_expr}")
            .selectExpr(
                *PROFILE_COLUMNS,
                f"nvl(inserted_in, {version}) AS inserted_in",
                f"{version} AS changed_in",
            )
        )
        self._table.upsert(changed, version)

    def read(self) -> DataFrame:
        """Return every profile with its ``change_kind`` from the latest merge."""
        profiles = self._table.read()
        version = self._table.latest_version()
        return profiles.selectExpr(
            *PROFILE_COLUMNS,
            f"""CASE WHEN inserted_in = {version} THEN 'inserted'
                WHEN changed_in = {version} THEN 'updated'
                ELSE 'unchanged' END AS change_kind""",
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder, "profile", ["external_id"])

    def _store_signups(self, tables: Tables, version: int) -> DataFrame:
        signups = merge_facts(build_signup_facts(get_signup_events(tables))).toDF(
            "user_id", "business"
        )
        return self.folder.replace(f"user_business/version={version}", signups)

    def _signups(self) -> DataFrame:
        return self.folder.read("user_business", "user_id STRING, business STRING")


def _find_affected_users(name: str, new: Tables, tables: Tables) -> DataFrame:
    """Return the ``user_id`` of each user whose profile may be affected by a table's new rows."""
    if name == "hh_funnels":
        stages = new[name].selectExpr("_id AS funnel")
        applicants = tables["hh_applicants"].join(stages, "funnel", "left_semi")
        return tables.replace(hh_applicants=applicants).user_ids("hh_applicants")
    return (
        new[name].select("user_id") if name == "override_users" else new.user_ids(name)
    )


def _filter_to_affected_users(
    affected_ids: DataFrame, df: DataFrame, id_col: str
) -> DataFrame:
    return df.join(affected_ids, expr(f"{id_col} = touched_id"), "left_semi")


def _filter_tables_to_affected_users(tables: Tables, affected_ids: DataFrame) -> Tables:
    id_cols = {**USER_ID_COLUMNS, "users": "_id"}
    return Tables(
        lambda name: (
            _filter_to_affected_users(affected_ids, tables[name], id_cols[name])
            if name in id_cols
            else tables[name]
        )
    )
