"""Tests for streaming jobs with late-arriving data, duplicates and restarts."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from profilecast.sources.schemas import SCHEMAS
from profilecast.sources.tables import Tables
from profilecast.streaming.profiles import LatestStages, ProfileSummaries
from profilecast.streaming.signups import (
    DailySignups,
    SignupAttribution,
    SignupToApplication,
)
from tests.support.datasets import write_rows, write_tables
from tests.support.expected import bag

NOON = datetime(2025, 3, 1, 12)
DAY = timedelta(days=1)


@pytest.fixture
def arrive(spark, tmp_path, folder):
    """Return a function that writes rows to the inbox, runs a new job and collects its result."""
    inbox, file_ids = tmp_path / "inbox", count()
    for name in SCHEMAS:
        (inbox / name).mkdir(parents=True)
    static_rows = {"users": [("u1",), ("u2",)], "hh_funnels": [("f1", "Paid")]}
    static_tables = Tables.from_parquet(spark, write_tables(tmp_path, static_rows))

    def write_and_run(job_class, *job_args, **rows_by_table):
        for name, rows in rows_by_table.items():
            write_rows(inbox / name / f"{next(file_ids)}.parquet", name, rows)
        job = job_class(
            Tables.from_inbox(spark, str(inbox)), static_tables, folder, *job_args
        )
        job.catch_up()
        return bag(job.result().collect())

    return write_and_run


def signup(event_id, user_id, at=NOON, received=NOON, kind="scc_signup_completed"):
    return event_id, user_id, kind, None, at, received


def application(user_id, at=NOON, **fields):
    return {"_id": "a", "user": {"onlineUserId": user_id}, "updatedAt": at, **fields}


def make_job_failing_after(job_class, method_name):
    """Return a job subclass that fails after ``method_name``, before Spark commits the batch."""

    def process_then_fail(self, batch_df, batch_id):
        getattr(job_class, method_name)(self, batch_df, batch_id)
        raise RuntimeError("stopped")

    return type("Stopping", (job_class,), {method_name: process_then_fail})


def test_signups_are_appended_exactly_once(arrive):
    arrive(
        SignupAttribution, events_a=[signup(1, "u1"), signup(2, "u1", kind="viewed")]
    )
    anonymous = signup(3, None, kind="main_signup_join_completed")
    second_batch = {"events_a": [signup(1, "u1")], "events_b": [anonymous]}
    expected = bag([("events_a", 1, "u1", "sc")] * 2 + [("events_b", 3, None, None)])
    assert arrive(SignupAttribution, **second_batch) == expected
    assert arrive(SignupAttribution) == expected


def test_on_time_duplicate_corrects_late_signup_count(arrive):
    midnight = datetime(2025, 3, 2)
    group_key = ("events_a", date(2025, 3, 1), "sc")
    first_batch = [
        signup(1, "u1", received=midnight),
        signup(2, None),
        signup(3, "u1", at=None),
    ]
    assert arrive(DailySignups, events_a=first_batch) == bag([(*group_key, 2, 1)])
    second_batch = [signup(1, "u1"), signup(2, None, received=NOON + 90 * DAY)]
    assert arrive(DailySignups, events_a=second_batch) == bag([(*group_key, 2, 0)])


def test_failure_between_upsert_and_commit_preserves_state(arrive):
    with pytest.raises(Exception, match="stopped"):
        arrive(
            make_job_failing_after(DailySignups, "_store"), events_a=[signup(1, "u1")]
        )
    result = arrive(DailySignups, events_a=[signup(2, "u2")])
    assert result == bag([("events_a", date(2025, 3, 1), "sc", 2, 0)])


def test_late_arriving_signup_shifts_conversion_window_earlier(arrive):
    applications = {
        "kdt_applicants": [
            application("u1", NOON - DAY),
            application("u1", NOON + 30 * DAY),
        ],
        "hh_applicants": [application("u1", NOON - DAY)],
    }
    assert not arrive(SignupToApplication, **applications)
    for signup_at, expected_activity in [
        (NOON, (NOON + 30 * DAY, "kdt")),
        (NOON - DAY, (NOON - DAY, "hh")),
        (NOON - 32 * DAY, (None, None)),
    ]:
        result = arrive(SignupToApplication, events_a=[signup(1, "u1", signup_at)])
        assert result == bag([("u1", signup_at, *expected_activity)])


def test_small_micro_batch_does_not_read_previous_batches(spark, tmp_path, folder):
    for name in SCHEMAS:
        (tmp_path / name).mkdir()
    streams = Tables.from_inbox(spark, str(tmp_path), files_per_trigger=1)
    job = SignupToApplication(streams, streams, folder)
    applications = [application(f"u{n}", NOON - n * DAY) for n in range(200)]
    write_rows(tmp_path / "hh_applicants/all.parquet", "hh_applicants", applications)
    write_rows(tmp_path / "events_a/first.parquet", "events_a", [signup(0, "u0")])
    job.catch_up()

    # Temporarily corrupt the first batch's output so the next five batches fail if they read it.
    backups = {path: path.read_bytes() for path in Path(folder.root).rglob("*.parquet")}
    for path in backups:
        path.write_bytes(b"unreadable")
    for n in range(1, 6):
        late_signups = [signup(n, "u5", NOON - n * DAY)]
        write_rows(tmp_path / f"events_a/{n}.parquet", "events_a", late_signups)
    query = job.start()
    query.awaitTermination()
    for path, content in backups.items():
        path.write_bytes(content)

    assert [
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    ] == [4] * 5
    earliest = NOON - 5 * DAY
    assert sorted(job.result().collect()) == [
        ("u0", NOON, NOON, "hh"),
        ("u5", earliest, earliest, "hh"),
    ]


def test_signup_overrides_fallback_business_and_card_flag_persists(arrive):
    inactive_profile = ("u2", None, "[]", False)
    first = arrive(
        ProfileSummaries,
        kdt_applicants=[application("u1"), application("stranger")],
        card_status=[("u1", "has_card")],
    )
    assert first == bag([("u1", "kdt", '["kdt"]', True), inactive_profile])
    second = arrive(
        ProfileSummaries, events_a=[signup(1, "u1")], card_status=[("u1", "expired")]
    )
    assert second == bag([("u1", "sc", '["kdt"]', True), inactive_profile])


def test_only_newer_application_updates_stage(arrive):
    paid_stage = '{"funnel_name":"Paid","funnel_updated_at":"2025-03-01T03:00:00Z"}'
    for updated_at, funnel, expected in [
        (NOON, "f1", (paid_stage, NOON)),
        (NOON - DAY, "gone", (paid_stage, NOON)),
        (NOON + DAY, "gone", (None, NOON + DAY)),
    ]:
        result = arrive(
            LatestStages, hh_applicants=[application("u1", updated_at, funnel=funnel)]
        )
        assert result == bag([("hh", "u1", *expected)])
