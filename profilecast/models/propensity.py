"""Enrolment propensity model for kdt applicants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from profilecast import rules
from profilecast.models import features
from profilecast.models.logistic import CountClassifier
from profilecast.models.reports import write_report
from profilecast.profiles.courses import has_status, get_kdt_mart_rows
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Source, Tables, open_tables

# Scores are rounded to this many decimal places when computing the AUC.
_CURVE_DECIMALS = 4


def enrolment_propensity(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Score each kdt applicant from browsing, marketing consent, card checks and application count.

    The ROC AUC on the holdout set is logged and written to ``evaluation`` in
    ``output_dir``.
    """
    folder = Folder.at(spark, output_dir, "propensity")
    applicants_df, feature_names = _build_labelled_features(open_tables(spark, source))
    applicants_df = folder.replace("features", applicants_df)

    train_df = applicants_df.filter("NOT held_out").selectExpr(
        "bigint(enrolled) AS label", *feature_names
    )
    model = CountClassifier.fit(train_df, feature_names, n_classes=2)
    scores_df = model.with_probabilities(applicants_df).selectExpr(
        "external_id", "enrolled", "held_out", "probabilities[1] AS score"
    )
    write_report(folder, "evaluation", compute_holdout_auc(scores_df))
    return scores_df


def compute_holdout_auc(scores_df: DataFrame) -> DataFrame:
    """Compute the holdout ROC AUC from a score histogram with at most 10,001 bins."""
    return (
        scores_df.filter("held_out")
        .groupBy("held_out", F.round("score", _CURVE_DECIMALS).alias("score"))
        .agg(expr("count_if(enrolled) AS yes"), expr("count_if(NOT enrolled) AS no"))
        .withColumn(
            "no_so_far",
            F.sum("no").over(Window.partitionBy("held_out").orderBy("score")),
        )
        .selectExpr(
            "nvl(sum(yes + no), 0) AS n_users",
            "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc",
        )
    )


def _build_labelled_features(tables: Tables) -> tuple[DataFrame, list[str]]:
    enrolled_df = (
        get_kdt_mart_rows(tables)
        .filter(has_status(rules.KDT_MART_COMPLETED))
        .selectExpr("external_id", "true AS enrolled")
        .distinct()
    )
    users_df = (
        tables["users"]
        .selectExpr("_id AS external_id", "bigint(marketing IS TRUE) AS consents")
        .join(enrolled_df, "external_id", "left")
        .fillna({"enrolled": False})
        .selectExpr("*", features.HOLDOUT_EXPR)
    )
    browsing_conditions = {
        **features.SITE_VIEWS,
        "apply_clicks": "event_type = 'apply_clicked'",
    }
    column, value = rules.HAS_CARD_CONDITIONS["card_status"]
    card_conditions = {
        "cards_shown": f"{column} = '{value}'",
        "cards_not_shown": f"{column} != '{value}'",
    }
    users_df, feature_names = features.with_counts(
        users_df,
        features.build_indicators(
            features.with_site(tables.events()), browsing_conditions
        ),
        features.build_indicators(tables["card_status"], card_conditions),
        features.build_indicators(
            features.distinct_applications(tables, ("kdt",)), {"applications": "true"}
        ),
    )
    return users_df.filter("applications > 0"), [*feature_names, "consents"]
