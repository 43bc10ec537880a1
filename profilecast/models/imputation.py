"""Impute the signup business for users with no signup event that records it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from profilecast.models import features
from profilecast.models.features import BUSINESSES
from profilecast.models.logistic import CountClassifier
from profilecast.models.reports import write_report
from profilecast.profiles.facts import merge_facts, build_signup_facts
from profilecast.profiles.signups import get_signup_events
from profilecast.sources.schemas import APPLICANT_TABLES
from profilecast.sources.storage import Folder
from profilecast.sources.tables import Source, Tables, open_tables


def business_imputation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict each user's signup business from their site view and application counts.

    Holdout accuracy is logged and written to ``evaluation`` in ``output_dir``.
    """
    folder = Folder.at(spark, output_dir, "imputation")
    users_df, feature_names = _build_labelled_features(open_tables(spark, source))
    users_df = folder.replace("features", users_df)

    labels_expr = f"array{BUSINESSES}"
    train_df = users_df.filter(
        "known_business IS NOT NULL AND NOT held_out"
    ).selectExpr(
        f"array_position({labels_expr}, known_business) - 1 AS label", *feature_names
    )
    model = CountClassifier.fit(train_df, feature_names, len(BUSINESSES))
    argmax_expr = "array_position(probabilities, array_max(probabilities)) - 1"
    predictions_df = model.with_probabilities(users_df).selectExpr(
        "external_id",
        "known_business",
        "held_out",
        f"{labels_expr}[{argmax_expr}] AS predicted_business",
        "array_max(probabilities) AS confidence",
    )
    write_report(folder, "evaluation", compute_holdout_accuracy(predictions_df))
    return predictions_df


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy on the holdout set, alongside the majority-class baseline."""
    return (
        predictions_df.filter("held_out AND known_business IS NOT NULL")
        .groupBy("known_business")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(predicted_business = known_business) AS hits"),
        )
        .selectExpr(
            "nvl(sum(n), 0) AS n_users",
            "sum(hits) / sum(n) AS accuracy",
            "max(n) / sum(n) AS majority_share",
        )
    )


def _build_labelled_features(tables: Tables) -> tuple[DataFrame, list[str]]:
    signups_df = merge_facts(build_signup_facts(get_signup_events(tables))).toDF(
        "external_id", "known_business"
    )
    users_df = (
        tables["users"]
        .selectExpr("_id AS external_id")
        .join(
            signups_df.filter(col("known_business").isin(*BUSINESSES)),
            "external_id",
            "left",
        )
        .selectExpr("*", features.HOLDOUT_EXPR)
    )
    # Exclude signup events: they would leak the label, and users who need imputation have none.
    browsing_events_df = tables.events().filter(
        "NOT contains(lower(event_type), 'signup')"
    )
    return features.with_counts(
        users_df,
        features.build_indicators(
            features.with_site(browsing_events_df), features.SITE_VIEWS
        ),
        features.build_indicators(
            features.distinct_applications(tables),
            {
                f"applications_{line}": f"business_line = '{line}'"
                for line in APPLICANT_TABLES
            },
        ),
    )
