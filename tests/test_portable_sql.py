"""Every query that SQL can state must equal that SQL, on usual, awkward and empty tables."""

from functools import partial

import pytest

from profilecast.audiences import learners, reach
from profilecast.audits import inputs, profile_gaps, statuses
from profilecast.audits import uploads as upload_audits
from profilecast.delivery import queries as delivery
from profilecast.identity.accounts import (
    deduplicated_audience,
    duplicate_account_clusters,
)
from profilecast.identity.uploads import upload_identity_resolution
from profilecast.portable_sql import load_portable_sql
from profilecast.profiles import queries as profiles
from profilecast.session import run_concurrently
from profilecast.uploads import queries as uploads
from tests.support.expected import assert_matches_sql

QUERIES = [
    profiles.signup_attribution,
    profiles.user_profile,
    profiles.user_contact_fields,
    profiles.signup_business,
    profiles.application_history,
    profiles.active_courses,
    profiles.completed_courses,
    profiles.card_ownership,
    profiles.latest_stage_embedded,
    profiles.latest_stage_lookup,
    profiles.course_list_history,
    uploads.clean_upload_fields,
    uploads.parse_list_cells,
    uploads.upload_rejects,
    uploads.phone_warnings,
    uploads.conversion_preview,
    uploads.conversion_summary,
    uploads.profile_csv_export,
    uploads.merge_sparse_records,
    delivery.assign_batches,
    inputs.source_orphans,
    inputs.card_source_agreement,
    inputs.event_property_inventory,
    statuses.status_rule_audit,
    profile_gaps.business_fallback_coverage,
    profile_gaps.signup_business_conflicts,
    profile_gaps.override_candidates,
    profile_gaps.enrolment_date_audit,
    profile_gaps.empty_stage_reasons,
    upload_audits.attribute_coverage,
    upload_audits.birth_date_warnings,
    upload_audits.duplicate_identifiers,
    upload_audits.upload_reconciliation,
    duplicate_account_clusters,
    deduplicated_audience,
    upload_identity_resolution,
    learners.course_learner_counts,
    learners.course_progression,
    learners.daily_active_learners,
    reach.audience_reach_cube,
    reach.reengagement_audience,
    reach.signup_cohort_conversion,
    reach.funnel_stage_distribution,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_equals_its_sql(spark, query, sample_dir, awkward_dir, empty_dir):
    def check(data_dir):
        assert_matches_sql(
            query(spark, data_dir), data_dir, load_portable_sql(query.__name__)
        )

    run_concurrently(
        spark,
        [partial(check, tables) for tables in (sample_dir, awkward_dir, empty_dir)],
    )


def test_unknown_statement_is_an_error():
    with pytest.raises(KeyError):
        load_portable_sql("no_such_query")
