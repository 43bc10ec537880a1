"""Tests for full and incremental profile builds, including a hand-computed example."""

import json
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest

from profilecast.plans import incremental
from profilecast.plans.incremental import ProfileStore, split_at_cutoff
from profilecast.plans.queries import (
    catalog_rebuild,
    profile_attribute_changes,
    profile_change_records,
    profile_upsert,
)
from profilecast.portable_sql import load_portable_sql
from profilecast.profiles.build import (
    build_profiles,
    serialize_list_columns,
    rebuild_in_catalog,
    rebuild_profiles,
)
from profilecast.profiles.history import ACTIVITY_ATTRIBUTES, build_change_records
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import SignupRule
from profilecast.session import run_concurrently
from profilecast.sources.catalog import Database
from profilecast.sources.contact_csv import NULL_VALUES
from profilecast.sources.schemas import LIST_COLUMNS, PROFILE_COLUMNS, PROFILE_INPUTS
from profilecast.sources.tables import Tables
from profilecast.uploads.queries import profile_attributes_direct
from tests.support.datasets import on_every_dataset, write_tables
from tests.support.expected import bag, build_json_records, run_sql

AS_OF = date(2025, 10, 28)


def at(*parts):
    return datetime(2025, *parts)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def kdt(user_id, start, stage, status, course, updated):
        funnel = {"title": stage, "context": {"title": status}}
        return (
            "a",
            {"onlineUserId": user_id},
            {"startDate": start},
            funnel,
            course,
            updated,
        )

    # All user data is synthetic.
    rows = {
        "users": [
            (
                "u1",
                "Ari",
                "1990",
                "0105",
                "+82",
                "01000000001",
                "a@example.com",
                True,
                at(1, 2),
            ),
            ("u2", None, None, None, "82", "01000000002", None, None, None, at(3, 4)),
            ("u3", "NA"),
        ],
        "events_a": [
            (1, "u1", "hh_signup_completed"),
            (2, "u1", "scc_signup_completed"),
            (3, "u9", "hh_signup_completed"),
        ],
        "events_b": [(1, "u2", "main_signup_join_completed", '{"business":"sc"}')],
        "kdt_applicants": [
            kdt("u1", at(9, 1, 9), "Joined", "최종합류", "AI", at(10, 28, 3)),
            kdt("u1", at(1, 6), "Hired", "취업현황제출", "Web", at(7, 1)),
            kdt("u2", at(8, 1), None, "최종합류", "Data", at(8, 1)),
        ],
        "kdt_mart": [
            ("u1", at(9, 1), at(12, 1), "최종합류", "true"),
            ("u1", at(1, 6), at(6, 30), "취업완료"),
            ("u2", at(9, 1), at(12, 1), "최종합류", "false"),
        ],
        "hh_applicants": [
            ("b", {"onlineUserId": "u1"}, "f1", at(5, 1, 9)),
            ("c", {"onlineUserId": "u2"}, "f1", at(5, 1)),
            ("d", {"onlineUserId": "u2"}, "f9", at(6, 1)),
        ],
        "hh_mart": [
            ("u1", "AI", "2", at(10, 1), at(11, 1), "결제완료"),
            ("u2", "Ops", "1", at(9, 1), at(10, 28), "결제완료"),
        ],
        "hh_funnels": [("f1", "Paid")],
        "card_status": [("u3", "has_card")],
        "override_users": [("u2",)],
    }
    return Tables.from_parquet(
        spark, write_tables(tmp_path_factory.mktemp("worked"), rows)
    )


def query_expected_profiles(data_dir, as_of="2025-10-28", arrived_before=None):
    """Return expected profiles by ID, optionally using only rows that arrived before a cutoff."""
    ts_cols = {
        "users": "created_at",
        "events_a": "received_at",
        "events_b": "received_at",
    }
    ts_cols |= {"kdt_applicants": "updatedAt", "hh_applicants": "updatedAt"}
    filters = {
        name: f"ifnull({col} < '{arrived_before}', true)"
        for name, col in ts_cols.items()
    }
    statement = load_portable_sql("user_profile").replace("2025-10-28", as_of)
    _, rows = run_sql(data_dir, statement, filters if arrived_before else None)
    return {row[0]: row for row in rows}


def test_rebuild_matches_hand_computed_profiles(tables, folder):
    rebuild_profiles(tables, date(2025, 1, 1), folder)
    profiles = rebuild_profiles(tables, AS_OF, folder).orderBy("external_id").collect()
    stage = '{"funnel_name":"%s","funnel_updated_at":"%s"}'
    expected = {
        "external_id": ["u1", "u2", "u3"],
        "phone": ["+821000000001", "8201000000002", None],
        "user_type": ["active"] * 3,
        "is_marketing": [True, None, None],
        "signup_date": [date(2025, 1, 2), date(2025, 3, 4), None],
        "business": ["sc", "hh", None],
        "applied_business": [["hh", "kdt"], ["hh", "kdt"], []],
        "in_progress_business": [["AI", "AI 2"], ["Data"], []],
        "completed_business": [["Web"], [], []],
        "is_test": [False] * 3,
        "kdt_funnel_stage": [stage % ("Joined", "2025-10-27T18:00:00Z"), "{}", "{}"],
        "hh_funnel_stage": [stage % ("Paid", "2025-05-01T00:00:00Z"), "{}", "{}"],
        "has_card": [True, False, True],
    }
    assert {name: [row[name] for row in profiles] for name in expected} == expected


@pytest.mark.parametrize(
    ("listed", "courses"), [([], []), (["u2", "u2", "u9"], ["Data"])]
)
def test_override_list_is_configurable(tables, listed, courses):
    profiles = build_profiles(tables.with_overrides(listed), AS_OF)
    assert profiles.filter("external_id = 'u2'").first().in_progress_business == courses


def test_signup_rules_are_configurable(tables):
    rules = [
        SignupRule("events_b", "main_signup_join_completed", from_property="business")
    ]
    assert get_signup_events(tables, rules).select("user_id", "business").collect() == [
        ("u2", "sc")
    ]


def test_direct_records_match_expected_json(spark, tables):
    records = dict(profile_attributes_direct(spark, tables).collect())
    assert records["u2"] == (
        '{"external_id":"u2","phone":"+8201000000002","user_type":"active",'
        '"signup_date":"2025-03-04","business":"hh","applied_business":["hh","kdt"],'
        '"in_progress_business":["Data"],"completed_business":[],"is_test":false,'
        '"kdt_funnel_stage":"{}","hh_funnel_stage":"{}","has_card":false}'
    )
    assert json.loads(records["u3"])["first_name"] == "NA"


@on_every_dataset
def test_direct_records_match_csv_round_trip(spark, data_dir):
    _, exported = run_sql(data_dir, load_portable_sql("profile_csv_export"))
    csv_safe_rows = [row for row in exported if not set(row) & set(NULL_VALUES)]
    direct = dict(profile_attributes_direct(spark, data_dir).collect())
    assert [direct.get(row[0] or "") for row in csv_safe_rows] == build_json_records(
        csv_safe_rows
    )


@on_every_dataset
def test_incremental_merge_matches_full_rebuild(spark, data_dir):
    old = query_expected_profiles(data_dir, arrived_before="2025-10-01")
    expected = [
        (
            *row,
            (
                "inserted"
                if user_id not in old
                else "unchanged" if row == old[user_id] else "updated"
            ),
        )
        for user_id, row in query_expected_profiles(data_dir).items()
    ]
    assert bag(profile_upsert(spark, data_dir).collect()) == bag(expected)


def test_merge_is_idempotent_and_does_not_read_historical_events(
    spark, awkward_dir, folder
):
    tables = Tables.from_parquet(spark, awkward_dir)
    initial_tables, increments = split_at_cutoff(tables, date(2025, 10, 1))
    for _ in range(2):
        store = ProfileStore(folder, AS_OF)
        store.initialize(initial_tables)
        store.merge(increments, tables.replace(events_a=None, events_b=None))
    expected = [
        (*row, "unchanged") for row in query_expected_profiles(awkward_dir).values()
    ]
    assert bag(serialize_list_columns(store.read()).collect()) == bag(expected)


def test_rebuilds_only_affected_users_with_auto_broadcast_off(
    tables, folder, settings, monkeypatch
):
    def build_profiles_spy(*args):
        rebuilt_ids.extend(build_profiles(*args).select("external_id").collect())
        return build_profiles(*args)

    store = ProfileStore(folder, AS_OF)
    rebuilt_ids = []
    store.initialize(tables)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(incremental, "build_profiles", build_profiles_spy)
    store.merge({"card_status": tables["card_status"]}, tables)
    assert rebuilt_ids == [("u3",)]


def test_merging_each_input_matches_full_rebuild(spark, awkward_dir, folder):
    tables = Tables.from_parquet(spark, awkward_dir)
    expected = bag(query_expected_profiles(awkward_dir).values())

    def assert_merge_matches_rebuild(name):
        store = ProfileStore(folder.child(name), AS_OF)
        store.initialize(tables.replace(**{name: tables[name].limit(0)}))
        store.merge({name: tables[name]}, tables)
        merged = serialize_list_columns(store.read()).collect()
        assert bag(row[:-1] for row in merged) == expected, name
        assert {row.change_kind for row in merged} != {"unchanged"}, name

    run_concurrently(
        spark, [partial(assert_merge_matches_rebuild, name) for name in PROFILE_INPUTS]
    )


def test_catalog_tables_are_created_and_replaced(spark, tables, folder):
    database = Database(spark, "marts")
    database.create(folder.root)
    database.replace("other", spark.range(3))
    initial_df = rebuild_in_catalog(tables, date(2025, 2, 1), database).orderBy(
        "external_id"
    )
    assert initial_df.first().completed_business == "[]"
    # An interrupted run can leave orphaned table files with no catalog entry.
    spark.sql("DROP TABLE marts.user_business")
    rebuild_in_catalog(tables, AS_OF, database)
    expected = serialize_list_columns(build_profiles(tables, AS_OF))
    assert bag(spark.table("marts.profile").collect()) == bag(expected.collect())
    assert [
        spark.table(f"marts.{name}").count() for name in ("user_business", "other")
    ] == [4, 3]


@on_every_dataset
def test_catalog_rebuild_matches_expected_profiles(spark, data_dir):
    signups = Counter(
        user_id
        for user_id, _ in run_sql(data_dir, load_portable_sql("signup_attribution"))[1]
    )
    expected = [
        (*row, signups[user_id])
        for user_id, row in query_expected_profiles(data_dir).items()
    ]
    assert bag(catalog_rebuild(spark, data_dir).collect()) == bag(expected)


def test_single_source_can_be_merged_independently(spark, tables, folder):
    store = ProfileStore(folder, AS_OF)
    store.initialize(tables)
    new_card_df = spark.sql("SELECT 'u2' AS user_id, 'has_card' AS status")
    all_cards_df = tables["card_status"].union(new_card_df)
    store.merge({"card_status": new_card_df}, tables.replace(card_status=all_cards_df))
    changed_df = store.read().filter("change_kind != 'unchanged'")
    assert changed_df.select("external_id", "has_card").collect() == [("u2", True)]


@on_every_dataset
def test_attribute_changes_match_snapshot_diff(spark, data_dir):
    old = query_expected_profiles(
        data_dir, as_of="2025-10-01", arrived_before="2025-10-01"
    )
    expected = [
        (user_id, name, before, after, user_id not in old)
        for user_id, row in query_expected_profiles(data_dir).items()
        for name, before, after in zip(
            PROFILE_COLUMNS, old.get(user_id, [None] * len(row)), row
        )
        if name in ACTIVITY_ATTRIBUTES and before != after
    ]
    assert bag(profile_attribute_changes(spark, data_dir).collect()) == bag(expected)


@on_every_dataset
def test_change_records_contain_only_changed_attributes(spark, data_dir):
    def parse_attributes(row):
        fields = {
            name: None if value == "" else value
            for name, value in zip(PROFILE_COLUMNS, row)
        }
        return fields | {name: json.loads(fields[name]) for name in LIST_COLUMNS}

    new = query_expected_profiles(data_dir)
    expected = {}
    for user_id, row in query_expected_profiles(
        data_dir, "2025-10-01", arrived_before="2025-10-01"
    ).items():
        before, after = parse_attributes(row), parse_attributes(new[user_id])
        changed = {
            name: value for name, value in after.items() if value != before[name]
        }
        if changed and user_id.strip():
            expected[user_id] = {"external_id": user_id.strip(), **changed}
    records = profile_change_records(spark, data_dir).collect()
    assert {user_id: json.loads(record) for user_id, record in records} == expected


def test_change_records_normalize_ids_and_empty_values_like_uploads(spark):
    values = {" a\t": ("hh", ""), "b": (None, ""), " ": ("", "hh")}
    changes = [(user_id, "business", *change) for user_id, change in values.items()]
    schema = "external_id STRING, attribute STRING, old_value STRING, new_value STRING"
    records = build_change_records(spark.createDataFrame(changes, schema)).collect()
    assert records == [(" a\t", '{"external_id":"a","business":null}')]
