"""Tests for audit and audience queries, with hand-computed cases for ties, nulls and boundaries.

All user data and contact details are synthetic.
"""

import unicodedata
from datetime import date, datetime

import pytest

from profilecast.audiences import learners, reach
from profilecast.audits import inputs, profile_gaps, statuses
from profilecast.audits import uploads as upload_audits
from profilecast.identity import accounts
from profilecast.identity.uploads import upload_identity_resolution
from profilecast.uploads import queries as uploads
from tests.support.datasets import write_tables
from tests.support.expected import bag

ENROLLED, PAID = "최종합류", "결제완료"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, with all other tables empty."""
    return lambda query, **rows: bag(
        query(spark, write_tables(tmp_path, rows)).collect()
    )


def at(*parts):
    return datetime(2025, *parts)


def user(user_id, **fields):
    return {"_id": user_id, **fields}


def signup(user_id, business, event_time=None):
    return (
        1,
        user_id,
        "main_signup_join_completed",
        f'{{"business":"{business}"}}',
        event_time,
    )


def kdt(user_id, start=None, course=None, stage=None, updated=None, status=ENROLLED):
    funnel = {"title": stage, "context": {"title": status}}
    return "a", {"onlineUserId": user_id}, {"startDate": start}, funnel, course, updated


def hh(user_id, stage=None, updated=None):
    return "a", {"onlineUserId": user_id}, stage, updated


def make_active_enrollment(user_id, course):
    return user_id, course, "1", at(10, 1), at(12, 1), PAID


def make_completed_enrollment(user_id, course):
    return user_id, course, "1", at(1, 1), at(3, 1), PAID


def contacts(*rows):
    return [{"row_no": 10 * index, **row} for index, row in enumerate(rows, start=1)]


def test_card_source_agreement(run):
    flags = [("a", "true"), ("a", "true"), ("b", "true"), ("b", None)]
    flags += [("c", "TRUE"), (None, "true")]
    assert run(
        inputs.card_source_agreement,
        kdt_mart=[
            {"online_user_id": user_id, "has_card_yn": flag} for user_id, flag in flags
        ],
        card_status=[
            ("a", None),
            ("c", "has_card"),
            ("d", "has_card"),
            ("D", "has_card"),
        ],
    ) == bag(
        [
            ("yes", "no", 1),
            ("mixed", "absent", 1),
            ("no", "yes", 1),
            ("absent", "yes", 2),
        ]
    )


def test_event_property_inventory(run):
    events = [
        ("view", '{"a":1,"a":"x","A":{"b":2}}', at(1, 1, 23, 59)),
        ("view", '{"\\u0061":-2.5,"n":null}', at(1, 3)),
        ("view", '{"a":1', at(1, 9)),
        ("view", '[{"a":1}]', at(1, 9)),
        (None, '{"a":1}', at(1, 9)),
    ]
    rows = [
        (1, None, event_type, properties, None, ts)
        for event_type, properties, ts in events
    ]
    jan_1, jan_3 = date(2025, 1, 1), date(2025, 1, 3)
    assert run(inputs.event_property_inventory, events_a=rows) == bag(
        [
            ("events_a", "view", "a", "number", 2, jan_1, jan_3),
            ("events_a", "view", "A", "object", 1, jan_1, jan_1),
            ("events_a", "view", "n", "null", 1, jan_3, jan_3),
        ]
    )


def test_business_fallback_coverage(run):
    assert run(
        profile_gaps.business_fallback_coverage,
        users=[user("empty"), user("erased"), user("both", is_test=True), user("idle")],
        events_b=[
            signup("empty", ""),
            signup("erased", "sc"),
            signup("stranger", "hh"),
        ],
        kdt_applicants=[kdt("empty"), kdt("both")],
        hh_applicants=[hh("erased"), hh("both"), hh("both")],
    ) == bag(
        [
            ("signup", "", 1, 0.25),
            ("application", "hh", 2, 0.5),
            ("none", None, 1, 0.25),
        ]
    )


def test_signup_business_conflicts(run):
    events = [
        *(signup("tie", business, at(1, 1)) for business in ("kdt", "hh", "hh")),
        *(signup("undated", ""), signup("undated", "kdt", at(9, 9))),
        *(
            signup("single", "hh"),
            signup("single", "sc"),
            signup(None, "hh"),
            signup(None, "kdt"),
        ),
    ]
    assert run(profile_gaps.signup_business_conflicts, events_b=events) == bag(
        [("tie", 2, "kdt", "hh", True), ("undated", 2, "kdt", "kdt", False)]
    )


def test_override_candidates(run):
    mart = [
        (user_id, at(9, 1, 23), at(12, 1), ENROLLED)
        for user_id in ("off", "agrees", "undated")
    ]
    applications = [
        *(kdt("off", at(9, 2), "A"), kdt("off", at(8, 1), "A"), kdt("off", None, None)),
        kdt("off", at(9, 1), "B", status="탈락"),
        *(kdt("agrees", at(9, 1), "A"), kdt("agrees", at(9, 5), "B")),
        *(kdt("undated", None, "A"), kdt("ended", at(9, 5), "A")),
    ]
    assert run(
        profile_gaps.override_candidates,
        kdt_mart=[*mart, ("ended", at(9, 1), at(10, 28), ENROLLED)],
        kdt_applicants=applications,
        override_users=[("undated",), ("undated",)],
    ) == bag([("off", 1, 1, False), ("undated", None, 1, True)])


def test_enrolment_date_audit(run):
    date_ranges = [
        *((at(1, 1), at(10, 27, 23)), (at(11, 1), at(3, 1)), (None, at(3, 1))),
        *((at(1, 1), at(10, 28, 9)), (at(1, 1), at(10, 28)), (at(10, 28), at(12, 1))),
        *((at(10, 28, 9), at(12, 1)), (at(1, 1), None)),
    ]
    mart = [
        ("u", "A", "1", *bounds, status)
        for bounds in date_ranges
        for status in (PAID, None)
    ]
    assert run(profile_gaps.enrolment_date_audit, hh_mart=mart) == bag(
        [
            ("hh", "completed", 3, 1),
            ("hh", "in_progress", 1, 0),
            ("hh", "at_midnight", 2, 0),
            ("hh", "upcoming", 1, 0),
            ("hh", "undated", 1, 0),
        ]
    )


def test_empty_stage_reasons(run):
    assert run(
        profile_gaps.empty_stage_reasons,
        hh_funnels=[("named", ""), ("unnamed", None)],
        hh_applicants=[
            *(hh("tie", "named", at(1, 1)), hh("tie", "unnamed", at(1, 1))),
            *(hh("deleted", "gone", at(1, 2)), hh("deleted", "named")),
            *(hh("fine", "named", at(1, 1)), hh("fine", None, at(1, 1))),
        ],
        kdt_applicants=[kdt("undated"), kdt("blank", updated=at(1, 1))],
    ) == bag(
        [
            ("hh", "tie", "unnamed_stage", True),
            ("hh", "deleted", "unknown_stage", False),
            ("kdt", "undated", "no_time", False),
            ("kdt", "blank", "no_stage", False),
        ]
    )


def test_status_rule_audit(run):
    decomposed = unicodedata.normalize("NFD", PAID)
    assert run(
        statuses.status_rule_audit,
        hh_mart=[
            {"funnel_status": status}
            for status in (PAID, PAID, decomposed, ENROLLED, None)
        ],
        card_status=[(None, "HAS_ card\N{IDEOGRAPHIC SPACE}"), ("u", "")],
    ) == bag(
        [
            ("hh_mart.funnel_status", PAID, 2, True, False),
            ("hh_mart.funnel_status", decomposed, 1, False, True),
            ("hh_mart.funnel_status", ENROLLED, 1, False, False),
            ("card_status.status", "HAS_ card\N{IDEOGRAPHIC SPACE}", 1, False, True),
            ("card_status.status", "", 1, False, False),
        ]
    )


def test_attribute_coverage(run):
    rows = contacts(
        {
            "email": "a",
            "applied_business": "[ ]",
            "has_card": "0",
            "hh_funnel_stage": "{}",
        },
        {"email": " a", "applied_business": "[]", "has_card": "no", "first_name": "NA"},
        {"email": "A", "applied_business": "[hh]"},
        {"first_name": "rejected"},
    )
    result = run(upload_audits.attribute_coverage, upload_rows=rows)
    coverage = {name: counts for name, *counts in result}
    assert len(coverage) == 16
    assert {
        name: counts for name, counts in coverage.items() if counts != [0, 3, 0, 0]
    } == {
        "email": [3, 0, 0, 2],
        "applied_business": [3, 0, 2, 2],
        "has_card": [2, 1, 0, 1],
        "hh_funnel_stage": [1, 2, 1, 1],
    }


def test_birth_date_warnings(run):
    births = [("2000", "0229"), ("2001", "0229"), ("2025", "1028"), ("2025", "1029")]
    births += [("1990", "105"), ("1990", None)]
    rows = contacts(
        *({"email": "a", "birthyear": year, "birthday": day} for year, day in births)
    )
    assert run(upload_audits.birth_date_warnings, upload_rows=rows) == bag(
        [
            (20, "2001-02-29", "no_such_day"),
            (40, "2025-10-29", "implausible"),
            (50, "1990-10-5", "malformed"),
        ]
    )


def test_duplicate_identifiers(run):
    rows = contacts(
        {"external_id": "x", "email": "a", "is_marketing": "1"},
        {"external_id": "x\t", "email": "a", "is_marketing": "true"},
        {"external_id": "x"},
        {"email": "a", "is_marketing": "f"},
        {"external_id": "a", "email": "A"},
    )
    assert run(upload_audits.duplicate_identifiers, upload_rows=rows) == bag(
        [("external_id", "x", 3, 2, 10, 30, False), ("email", "a", 3, 2, 10, 40, True)]
    )


def test_upload_reconciliation(run):
    matching_user = user(
        "same", email=" a@x", country_code="", phone="0101", marketing=True
    )
    rows = contacts(
        {"external_id": "same", "email": "stale@x"},
        {"external_id": "same", "email": "a@x", "phone": "82101", "is_marketing": "y"},
        {"external_id": "other", "email": "B@x", "phone": "0101", "is_marketing": "y"},
        {"external_id": "stranger"},
        {"email": "only@x"},
    )
    users = [matching_user, user("other", email="b@x"), user("left out")]
    assert run(
        upload_audits.upload_reconciliation, users=users, upload_rows=rows
    ) == bag(
        [
            ("same", "both", 20, False, False, False),
            ("other", "both", 30, True, True, True),
            ("stranger", "file_only", 40, None, None, None),
            ("left out", "account_only", None, None, None, None),
        ]
    )


def test_duplicate_account_clusters(run):
    users = [
        user("b", email=" Kim@x "),
        user("c", email="kim@x", country_code="+82", phone="01-23456"),
        user("a", country_code="82", phone="123456"),
        *(
            user(user_id, email="no-at", country_code="+1", phone="234567")
            for user_id in "de"
        ),
        *(user(f"ten{n}", email="ten@x") for n in range(10)),
        *(user(f"eleven{n}", email="eleven@x") for n in range(11)),
    ]
    singleton_ids = [*"de", *(f"eleven{n}" for n in range(11))]
    assert run(accounts.duplicate_account_clusters, users=users) == bag(
        [(user_id, "a", 3) for user_id in "abc"]
        + [(f"ten{n}", "ten0", 10) for n in range(10)]
        + [(user_id, user_id, 1) for user_id in singleton_ids]
    )


def test_deduplicated_audience(run):
    users = [
        *(
            user(user_id, email="a@x", marketing=True, last_login_at=at(1, 1))
            for user_id in ("a1", "a2")
        ),
        user("a3", email="a@x", last_login_at=at(9, 1)),
        user("a4", email="a@x", marketing=False, is_test=True),
        *(
            user("b1", email="b@x", marketing=True),
            user("b2", email="b@x", marketing=False),
        ),
        *(user("silent"), user("never seen", marketing=True)),
    ]
    assert run(accounts.deduplicated_audience, users=users) == bag(
        [("a2", "a1", 4), ("never seen", "never seen", 1)]
    )


def test_upload_identity_resolution(run):
    pairs = [
        (None, "a"),
        ("x", "a"),
        ("x", "b"),
        ("y", "c"),
        ("z", "c"),
        (None, "c"),
        (None, "x"),
    ]
    rows = contacts(
        *({"external_id": user_id, "email": email} for user_id, email in pairs), {}
    )
    assert run(upload_identity_resolution, upload_rows=rows) == bag(
        [(row_no, 10, 3, 1, "x") for row_no in (10, 20, 30)]
        + [
            (40, 40, 3, 2, "y"),
            (50, 40, 3, 2, "z"),
            (60, 40, 3, 2, None),
            (70, 70, 1, 0, None),
        ]
    )


def test_course_learner_counts(run):
    assert run(
        learners.course_learner_counts,
        users=[user("a"), user("b"), user("test", is_test=True)],
        hh_mart=[
            *[make_active_enrollment("a", '"A"'), make_completed_enrollment("a", '"A"')]
            * 2,
            make_active_enrollment("test", "T"),
        ],
        kdt_mart=[("b", at(9, 1), at(12, 1), ENROLLED)],
        kdt_applicants=[
            kdt("b", at(9, 1, 9), course) for course in ('"A" 1', "", None)
        ],
    ) == bag([('"A" 1', 2, 1, 2), ("", 1, 0, 1)])


def test_course_progression(run):
    mart = [make_completed_enrollment(user_id, "A") for user_id in "wxyz"]
    mart += [make_active_enrollment("w", course) for course in "AbCDZ"] + [
        make_active_enrollment("x", "Z"),
        make_active_enrollment("x", "A"),
    ]
    assert run(
        learners.course_progression, users=list(map(user, "wxyz")), hh_mart=mart
    ) == bag(
        [
            ("A 1", 1, "Z 1", 2, 0.5),
            ("A 1", 2, "C 1", 1, 0.25),
            ("A 1", 3, "D 1", 1, 0.25),
        ]
    )


def test_daily_active_learners(run):
    assert run(
        learners.daily_active_learners,
        hh_mart=[
            ("a", None, "1", at(10, 23), at(10, 25), PAID),
            ("a", "A", "1", at(10, 23, 9), at(10, 24, 9), PAID),
            ("b", "A", "1", at(10, 27), at(12, 1), PAID),
        ],
        kdt_mart=[(user_id, at(10, 26), at(12, 1), ENROLLED) for user_id in "bc"],
        kdt_applicants=[kdt("b"), kdt("c")],
        override_users=[("b",)],
    ) == bag(
        (date(2025, 10, day), 1, *n) for day, *n in [(24, 0, 1), (27, 1, 0), (28, 1, 1)]
    )


def test_audience_reach_cube(run):
    users = [
        user("a", marketing=True, email="a@x", country_code="", phone=""),
        user("b", email="no-at", country_code="", phone="0101"),
        user("test", is_test=True),
    ]
    by_consent = [(True, 1, 1, 0), (None, 1, 0, 1)]
    has_card = {0: False, 1: None}
    assert run(reach.audience_reach_cube, users=users) == bag(
        [
            (mask, None, consent, has_card[mask & 1], *n)
            for mask in (0, 1, 4, 5)
            for consent, *n in by_consent
        ]
        + [(mask, None, None, has_card[mask & 1], 2, 1, 1) for mask in (2, 3, 6, 7)]
    )


def test_reengagement_audience(run):
    user_ids = ["quiet", "thirty days", "active", "undated", "graduate"]
    opted_in_users = [
        user(user_id, email="\tA@x ", marketing=True) for user_id in user_ids
    ]
    assert run(
        reach.reengagement_audience,
        users=[*opted_in_users, user("unasked", email="@")],
        hh_applicants=[
            *(
                hh(x, updated=at(9, 27, 23))
                for x in ("quiet", "active", "graduate", "unasked")
            ),
            *(hh("thirty days", updated=at(9, 28)), hh("undated")),
        ],
        kdt_applicants=[kdt("quiet"), kdt("active", updated=at(10, 20))],
        hh_mart=[make_completed_enrollment("graduate", "A")],
    ) == bag([("quiet", "A@x", '["hh","kdt"]', date(2025, 9, 27))])


def test_signup_cohort_conversion(run):
    users = [user("a", created_at=at(1, 31, 23)), user("b", marketing_date=at(1, 1))]
    assert run(
        reach.signup_cohort_conversion,
        users=[*users, user("c", created_at=at(2, 1)), user("undated")],
        events_b=[signup("c", "kdt")],
        hh_applicants=[hh("a"), hh("a")],
        hh_mart=[
            make_completed_enrollment("a", "A"),
            make_active_enrollment("a", "B"),
            make_active_enrollment("c", "B"),
        ],
    ) == bag(
        [
            (date(2025, 1, 1), None, 2, 0, 1, 1, 1, 0.5),
            (date(2025, 2, 1), "kdt", 1, 0, 0, 1, 0, 1.0),
        ]
    )


def test_funnel_stage_distribution(run):
    assert run(
        reach.funnel_stage_distribution,
        users=list(map(user, "abcd")),
        hh_funnels=[("1", "Paid"), ("2", "Paid"), ("3", "")],
        hh_applicants=[
            *(
                hh("a", "3", at(1, 1)),
                hh("a", "1", at(10, 24, 3)),
                hh("b", "2", at(10, 29)),
            ),
            *(hh("c", "3", at(10, 28, 23)), hh("d", "gone", at(10, 1))),
        ],
    ) == bag([("hh", "Paid", 2, 2 / 3, 1.5), ("hh", "", 1, 1 / 3, 0.0)])


def test_conversion_preview(run):
    first_row = {
        "email": "a",
        "applied_business": "[a, 'b']",
        "completed_business": "x",
    }
    first_row |= {
        "in_progress_business": "nan",
        "birthyear": "1990",
        "birthday": "0105",
    }
    rows = contacts(
        first_row, {}, {}, {"email": " "}, {"external_id": "0"}, {"email": "sixth"}
    )
    assert run(uploads.conversion_preview, upload_rows=rows[::-1]) == bag(
        [(10, '["a","b"]', None, '"x"', "1990-01-05"), (50, None, None, None, None)]
    )


def test_upload_rollback(run):
    rows = contacts(
        {
            "external_id": "a",
            "first_name": "Old",
            "is_marketing": "1",
            "applied_business": "[hh]",
        },
        {"external_id": " a", "first_name": "Ari", "email": "new@x", "phone": "1"},
        {"external_id": "same", "completed_business": "[ ]", "has_card": "0"},
        {"external_id": "stranger", "has_card": "1", "email": "s@x"},
        {"external_id": "bare"},
        {"email": "only@x", "phone": "1"},
    )
    users = [user("a", name="Ari", email="old@x", marketing=False), user("same")]
    record = (
        '{"email":"old@x","external_id":"a","is_marketing":false,"applied_business":[]}'
    )
    assert run(uploads.upload_rollback, users=users, upload_rows=rows) == bag(
        [("a", True, record, "phone"), ("stranger", False, None, "email,has_card")]
    )
