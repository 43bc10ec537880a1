"""Tests for shared storage folders, table sources and KeyedTable."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from profilecast.profiles.queries import card_ownership
from profilecast.sources.keyed_table import KeyedTable
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Tables
from tests.support.expected import bag


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = Folder.scratch(spark, "job")
    second = Folder.scratch(spark, "job")
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_queries_can_read_catalog_tables(spark):
    spark.sql("SELECT 'u1' AS user_id, 'has_card' AS status").createTempView("registry")
    spark.sql("SELECT 'u2' AS online_user_id, 'Y' AS has_card_yn").createTempView(
        "kdt_mart"
    )
    tables = Tables.from_catalog(spark, {"card_status": "registry"})
    assert dict(card_ownership(spark, tables).collect()) == {"u1": True, "u2": False}


def test_upserts_keep_latest_row_per_key_across_snapshots(spark, folder):
    table = KeyedTable(folder, "t", ["k"], max_change_sets=2)
    expected = {}
    for version, keys in enumerate(
        [["a", "b", None], ["b"], ["b", None], ["c"], [], ["a"]]
    ):
        rows = dict.fromkeys(keys, version)
        table.upsert(spark.createDataFrame(rows.items(), "k string, v int"), version)
        expected |= rows
        assert bag(table.read().collect()) == bag(expected.items())
    assert len(list(Path(folder.path("t")).glob("*snapshot"))) == 2


def test_upsert_is_atomic_and_idempotent(spark, folder):
    table = KeyedTable(folder, "t", ["k"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.sql("SELECT 1 AS k, 'first' AS v"), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(2).selectExpr("1 AS k", "string(raise_error('stopped')) AS v"),
            1,
        )
    assert (table.latest_version(), table.read().collect()) == (0, [(1, "first")])
    table.upsert(spark.sql("SELECT 1 AS k, 'second' AS v"), 1)
    table.upsert(spark.sql("SELECT 1 AS k, 'repeat' AS v"), 1)
    assert table.read().collect() == [(1, "second")]


def test_keyed_table_can_keep_minimum_value_per_key(spark, folder):
    table = KeyedTable(folder, "t", ["k"], max_change_sets=2, least="v")
    for version, (value, expected_min) in enumerate(
        [(5, 5), (7, 5), (3, 3), (4, 3), (6, 3)]
    ):
        table.upsert(spark.sql(f"SELECT 1 AS k, {value} AS v"), version)
        assert table.read().collect() == [(1, expected_min)]
