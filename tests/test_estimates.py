"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from profilecast.audits import estimates
from profilecast.sources.schemas import USER_ID_COLUMNS
from profilecast.sources.tables import Tables
from tests.support.expected import fetch_sql_rows


def test_signup_reach(spark, data_dir):
    users = defaultdict(set)
    sql = "SELECT business, date_trunc('month', event_time)::DATE, user_id FROM signups"
    for business, month, user in fetch_sql_rows(data_dir, sql, uses="signups"):
        if None not in (business, month, user):
            users[business, month].add(user)
    rows = estimates.estimate_signup_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(users)
    for business, month, month_users, users_to_date in rows:
        cumulative_users = {
            u
            for (b, m), ids in users.items()
            if b == business and m <= month
            for u in ids
        }
        assert month_users == pytest.approx(
            len(users[business, month]), rel=0.05, abs=2
        )
        assert users_to_date == pytest.approx(len(cumulative_users), rel=0.05, abs=2)


def test_source_overlap(spark, data_dir):
    ids_by_table = defaultdict(set)
    sql = "FROM source_user_ids WHERE user_id IS NOT NULL"
    for table, user in fetch_sql_rows(data_dir, sql, uses="source_user_ids"):
        ids_by_table[table].add(user)
    rows = estimates.estimate_source_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(USER_ID_COLUMNS), 2)
    )
    for left, right, union_users, shared_users in rows:
        union_size = len(ids_by_table[left] | ids_by_table[right])
        tolerance = max(2, 0.04 * union_size)
        assert union_users == pytest.approx(union_size, abs=tolerance)
        assert shared_users == pytest.approx(
            len(ids_by_table[left] & ids_by_table[right]), abs=tolerance
        )
        assert 0 <= shared_users <= union_users


def test_arrival_delay(spark, data_dir):
    sql = """
        SELECT source_table, event_type,
            list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1e6))
        FROM logged_events WHERE event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    delays = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql, uses="logged_events")
    }
    rows = estimates.estimate_arrival_delay(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays)
    for table, event_type, n, *quantiles in rows:
        sorted_delays = delays[table, event_type]
        assert n == len(sorted_delays) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n) + 1
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, n) - 1]
            )


def test_heavy_hitter_users(spark, data_dir):
    sql = """
        SELECT user_id, count(*), if(_id IS NULL, NULL, is_test IS TRUE)
        FROM logged_events LEFT JOIN users ON _id = user_id WHERE user_id IS NOT NULL GROUP BY ALL
    """
    expected = {
        row[0]: row[1:] for row in fetch_sql_rows(data_dir, sql, uses="logged_events")
    }
    total = sum(n for n, _ in expected.values())
    actual = {
        row[0]: row[1:]
        for row in estimates.find_heavy_hitter_users(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        user for user, (n, _) in expected.items() if n >= 0.005 * total
    }
    for user, (estimate, is_test) in actual.items():
        assert expected[user][0] >= 0.0025 * total
        assert expected[user] == (pytest.approx(estimate, abs=0.001 * total), is_test)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, empty_dir):
    def build_events(start):
        user_id_expr = (
            "if(id % 200 = 0, 'heavy', if(id % 500 = 1, 'light', string(id)))"
        )
        return spark.range(start, start + 300_000).selectExpr(
            f"{user_id_expr} AS user_id",
            "'scc_signup_completed' AS event_type",
            "'{}' AS event_properties",
            "TIMESTAMP_NTZ '2025-03-08' AS event_time",
            f"event_time + make_dt_interval(0, 0, 0, id - {start}) AS received_at",
        )

    empty_tables = Tables.from_parquet(spark, empty_dir)
    tables = empty_tables.replace(
        events_a=build_events(0), events_b=build_events(100_000)
    )
    (heavy_hitter,) = estimates.find_heavy_hitter_users(spark, tables).collect()
    assert heavy_hitter == ("heavy", pytest.approx(3000, abs=300), None)
    overlaps = {
        row[:2]: row[2:]
        for row in estimates.estimate_source_overlap(spark, tables).collect()
    }
    assert overlaps["events_a", "events_b"] == pytest.approx(
        (397_202, 198_602), abs=8000
    )
    (reach,) = estimates.estimate_signup_reach(spark, tables).collect()
    assert reach[2:] == pytest.approx((297_902, 297_902), rel=0.05)
    for delays in estimates.estimate_arrival_delay(spark, tables).collect():
        assert delays[3:] == pytest.approx((150_000, 270_000, 297_000), abs=600)
