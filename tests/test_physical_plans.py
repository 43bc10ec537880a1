"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from profilecast.audiences import learners
from profilecast.audits.profile_gaps import override_candidates
from profilecast.delivery.queries import assign_batches
from profilecast.profiles.build import build_profiles
from profilecast.profiles.queries import active_courses, course_list_history
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import REPORT_DATE
from profilecast.sources.tables import Tables, read_upload_rows
from profilecast.uploads.queries import profile_attributes_direct
from profilecast.uploads.records import convert_rows


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that captures a physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        profile_attributes_direct,
        course_list_history,
        override_candidates,
        learners.daily_active_learners,
        learners.course_progression,
    ],
)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_udf(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("SinglePartition|Cartesian|Broadcast|EvalPython|InArrow", plan)


def test_batching_shuffles_only_section_totals_to_single_partition(
    spark, sample_dir, plan_of
):
    plan = plan_of(assign_batches(spark, sample_dir))
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert re.search(
        r"HashAggregate\(keys=\[.*_section#\w+\], functions=\[sum", exchange_child
    )
    assert not re.search("Cartesian|Broadcast|EvalPython|InArrow", plan)


def test_attribution_scans_each_log_once_without_a_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(get_signup_events(Tables.from_parquet(spark, sample_dir)))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 2
    assert len(re.findall(r"PushedFilters: \[[^\]]*event_type", plan)) == 2


def test_build_profiles_uses_one_merge_and_one_accounts_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_profiles(Tables.from_parquet(spark, sample_dir), REPORT_DATE))
    # The other four joins are the kdt course match, two override lookups and the stage name lookup.
    assert plan.count("Join") == 5
    assert "Window" not in plan


def test_course_scans_use_predicate_pushdown_and_nested_schema_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(active_courses(spark, sample_dir))
    assert plan.count("GreaterThan(round_end_date,2025-10-28T00:00)") == 2
    assert "funnel:struct<context:struct<title:string>>" in plan


def test_conversion_runs_in_single_jvm_stage(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Python|Arrow",
        plan_of(convert_rows(read_upload_rows(spark, sample_dir))),
    )
