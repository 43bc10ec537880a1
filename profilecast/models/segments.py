"""Engagement segmentation using k-means on per-user event, application and course counts."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from profilecast.models import features
from profilecast.models.reports import write_report
from profilecast.profiles.build import get_non_test_users
from profilecast.profiles.courses import completed, get_enrolments, in_progress
from profilecast.rules import REPORT_DATE
from profilecast.session import run_concurrently
from profilecast.sources.storage import Folder, materialize
from profilecast.sources.tables import Source, Tables, open_tables

# k-means only finds a local optimum, so fit with two seeds and keep the lower-cost model.
_SEEDS = (1, 2)
_POINTS_PER_TASK = 100_000


def audience_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    n_segments: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each non-test user to a segment, numbered from least to most engaged.

    The feature vector is ``ln(1 + count)`` of the three counts. The centroid and size of each
    segment are logged and written to ``segments`` in ``output_dir``.
    """
    folder = Folder.at(spark, output_dir, "segments")
    users, feature_cols = _build_engagement_features(open_tables(spark, source), as_of)
    users = folder.replace("features", users)

    centroids = _fit_centroids(users, feature_cols, n_segments)
    segmented = users.withColumn(
        "segment", _find_nearest_centroid(centroids, feature_cols)
    )
    sizes = segmented.groupBy("segment").agg(expr("count(*) AS n_users"))
    write_report(
        folder, "segments", sizes.withColumn("centre", get(lit(centroids), "segment"))
    )
    return segmented


def _build_engagement_features(
    tables: Tables, as_of: date
) -> tuple[DataFrame, list[str]]:
    events = tables.events().select("source_table", "user_id", "event_id").distinct()
    courses = get_enrolments(tables, in_progress(as_of), completed(as_of))
    courses = courses.selectExpr("external_id AS user_id", "course").distinct()
    return features.with_counts(
        get_non_test_users(tables).selectExpr("_id AS external_id"),
        features.build_indicators(events, {"n_events": "true"}),
        features.build_indicators(
            features.distinct_applications(tables), {"n_applications": "true"}
        ),
        features.build_indicators(courses, {"n_courses": "course IS NOT NULL"}),
    )


def _fit_centroids(
    users: DataFrame, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by user count, as they are far fewer than users."""
    distinct_points = materialize(users.groupBy(*feature_cols).count(), "points")
    n_points = distinct_points.count()
    if not n_points:
        return [[0.0] * len(feature_cols)]
    # MLlib samples initial centroids per partition, so partitioning and row order must depend
    # only on the data.
    points = (
        distinct_points.repartition(
            math.ceil(n_points / _POINTS_PER_TASK), *feature_cols
        )
        .sortWithinPartitions(*feature_cols)
        .withColumn("features", features.get_distinct_applications(feature_cols))
    )
    estimators = [
        KMeans(k=k, seed=seed, weightCol="count", maxIter=100) for seed in _SEEDS
    ]
    models = run_concurrently(
        users.sparkSession, [partial(est.fit, points) for est in estimators]
    )
    best = min(
        models, key=lambda model: round(model.summary.trainingCost, features.DECIMALS)
    )
    centroids = (
        centroid.round(features.DECIMALS).tolist() for centroid in best.clusterCenters()
    )
    return sorted(centroids, key=sum)


def _find_nearest_centroid(
    centroids: list[list[float]], feature_cols: Sequence[str]
) -> Column:
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(log1p({col}) - {x}D, 2)" for col, x in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)})).segment")
