"""Tests that the models are deterministic and outperform a naive baseline on holdout users."""

import numpy as np
import pytest

from profilecast.models.imputation import business_imputation
from profilecast.models.propensity import enrolment_propensity
from profilecast.models.segments import audience_segments
from profilecast.sources.tables import Tables
from tests.support.datasets import on_every_dataset
from tests.support.expected import bag, fetch_sql_rows

COUNT_COLUMNS = ["n_events", "n_applications", "n_courses"]


def index_by_user(df):
    return df.toPandas().set_index("external_id").sort_index()


def read_evaluation_metric(folder, metric):
    return folder.read("evaluation", f"{metric} DOUBLE", "json").first()[0]


def repartition_tables(tables):
    return Tables(lambda name: tables[name].repartition(3))


def test_imputation_beats_baseline_without_label_leakage(spark, sample_dir, folder):
    users = index_by_user(business_imputation(spark, sample_dir, folder.root))
    sql = """
        SELECT _id, if(business IN ('sc', 'kdt', 'hh'), business, NULL),
            regexp_matches(_id, '[0-3]$')
        FROM users LEFT JOIN signup_business ON user_id = _id
    """
    labels = users[["known_business", "held_out"]].itertuples()
    assert bag(labels) == bag(fetch_sql_rows(sample_dir, sql, uses="signup_business"))
    assert users.confidence.between(1 / 3, 1).all()

    holdout = users[users.held_out & users.known_business.notna()]
    accuracy = (holdout.predicted_business == holdout.known_business).mean()
    assert accuracy > holdout.known_business.value_counts(normalize=True).max() + 0.15
    assert read_evaluation_metric(folder, "accuracy") == pytest.approx(accuracy)

    tables = Tables.from_parquet(spark, sample_dir)
    label_filter = (
        "(user_id RLIKE '[0-3]$' AND contains(lower(event_type), 'signup')) IS NOT TRUE"
    )
    masked_tables = tables.replace(
        **{log: tables[log].where(label_filter) for log in ("events_a", "events_b")}
    )
    masked_result = index_by_user(
        business_imputation(spark, repartition_tables(masked_tables))
    )
    prediction_columns = ["predicted_business", "confidence"]
    assert masked_result[prediction_columns].equals(users[prediction_columns])


def test_propensity_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, folder
):
    users = index_by_user(enrolment_propensity(spark, sample_dir, folder.root))
    sql = """
        SELECT _id, EXISTS (
            FROM kdt_mart JOIN accepted_statuses USING (status)
            WHERE online_user_id = _id AND source_column = 'kdt_mart.status'
        ) FROM users SEMI JOIN applications ON external_id = _id AND business_line = 'kdt'
    """
    expected = fetch_sql_rows(sample_dir, sql, uses="accepted_statuses, applications")
    assert bag(users.enrolled.items()) == bag(expected)

    holdout = users[users.held_out]
    pos_scores = holdout.score[holdout.enrolled].to_numpy()
    neg_scores = holdout.score[~holdout.enrolled].to_numpy()
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.62
    assert read_evaluation_metric(folder, "auc") == pytest.approx(auc, abs=1e-3)

    tables = Tables.from_parquet(spark, sample_dir)
    masked_tables = tables.replace(
        kdt_mart=tables["kdt_mart"].where("online_user_id NOT RLIKE '[0-3]$'")
    )
    assert index_by_user(
        enrolment_propensity(spark, repartition_tables(masked_tables))
    ).score.equals(users.score)


def test_segments_are_compact_and_deterministic(spark, sample_dir, folder):
    users = index_by_user(audience_segments(spark, sample_dir, output_dir=folder.root))
    features = np.log1p(users[COUNT_COLUMNS])
    inertia = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert inertia <= 0.4 * ((features - features.mean()) ** 2).sum().sum()

    schema = "segment INT, n_users BIGINT, centre ARRAY<DOUBLE>"
    segments, sizes, centroids = zip(
        *sorted(folder.read("segments", schema, "json").collect())
    )
    assert (
        segments == (0, 1, 2, 3, 4)
        and list(sizes) == np.bincount(users.segment).tolist()
    )
    distances = ((features.to_numpy()[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).all()

    tables = repartition_tables(Tables.from_parquet(spark, sample_dir))
    assert index_by_user(audience_segments(spark, tables)).equals(users)


@on_every_dataset
def test_segment_counts_ignore_duplicates(spark, data_dir):
    sql = """
        SELECT u._id,
            (SELECT count(DISTINCT (source_table, event_id))
                FROM logged_events WHERE user_id = u._id),
            (SELECT count(DISTINCT a._id) FROM kdt_applicants a WHERE a.user.onlineUserId = u._id)
            + (SELECT count(DISTINCT a._id) FROM hh_applicants a WHERE a.user.onlineUserId = u._id),
            (SELECT count(*) FROM learner_courses WHERE external_id = u._id)
        FROM users u WHERE is_test IS NOT TRUE
    """
    counts = (
        audience_segments(spark, data_dir)
        .dropna()
        .select("external_id", *COUNT_COLUMNS)
        .collect()
    )
    assert bag(counts) == bag(
        fetch_sql_rows(data_dir, sql, uses="logged_events, learner_courses")
    )


@pytest.mark.parametrize("model", [business_imputation, enrolment_propensity])
def test_classifiers_handle_edge_case_and_empty_tables(
    spark, model, awkward_dir, empty_dir
):
    probabilities = [row[-1] for row in model(spark, awkward_dir).collect()]
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    assert model(spark, empty_dir).isEmpty()
