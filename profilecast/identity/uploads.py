"""Identity resolution for upload rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from profilecast.operators.components import connected_components
from profilecast.operators.relational import salted_lookup_join
from profilecast.sources.storage import materialize
from profilecast.sources.tables import Source, read_upload_rows
from profilecast.uploads.records import get_valid_attributes


def upload_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Link rows by shared IDs and emails, and assign email-only rows an ID if it is unambiguous.

    Each identifier is represented by the first row that contains it, so each row is an edge
    between two representatives. Most edges are self-loops, and only real conflicts reach the
    connected components search. All joins are salted to handle skew from a frequent ID, a large
    group or null IDs.
    """
    valid_df = get_valid_attributes(read_upload_rows(spark, source)).select(
        "row_no", "external_id", "email"
    )
    edges_df = valid_df
    for key_col, first_row_col in {
        "external_id": "id_row",
        "email": "email_row",
    }.items():
        first_rows_df = valid_df.groupBy(key_col).agg(
            F.min("row_no").alias(first_row_col)
        )
        edges_df = salted_lookup_join(
            edges_df, first_rows_df, key_col, spread_by="row_no"
        )
    edges_df = edges_df.drop("email").withColumn(
        "node", coalesce("id_row", "email_row")
    )
    edges_df = materialize(edges_df, "identities")

    components_df = connected_components(edges_df, "id_row", "email_row")
    grouped_df = salted_lookup_join(edges_df, components_df, "node", spread_by="row_no")
    grouped_df = grouped_df.withColumn("group_row_no", coalesce("component", "node"))
    grouped_df = materialize(
        grouped_df.drop("email_row", "node", "component"), "groups"
    )
    group_stats_df = grouped_df.groupBy("group_row_no").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(row_no = id_row) AS n_external_ids"),
        expr("max(external_id) AS group_id"),
    )
    return salted_lookup_join(
        grouped_df, group_stats_df, "group_row_no", spread_by="row_no"
    ).selectExpr(
        "row_no",
        "group_row_no",
        "n_rows",
        "n_external_ids",
        "if(n_external_ids = 1, group_id, external_id) AS resolved_id",
    )
