"""End-to-end jobs exposed as queries. By default they send to a stub endpoint."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from profilecast.delivery.policy import UNTHROTTLED
from profilecast.functions.times import midnight
from profilecast.plans.backfill import backfill_files
from profilecast.plans.incremental import ProfileStore, split_at_cutoff
from profilecast.plans.refresh import refresh_and_deliver
from profilecast.profiles.build import (
    build_activity_facts,
    serialize_list_columns,
    build_partial_profiles,
    rebuild_in_catalog,
)
from profilecast.profiles.history import diff_attributes, build_change_records
from profilecast.profiles.signups import get_signup_events
from profilecast.rules import PREVIOUS_REPORT_DATE, REPORT_DATE
from profilecast.sources.catalog import Database
from profilecast.sources.schemas import PROFILE_INPUTS, SCHEMAS
from profilecast.sources.storage import Folder, materialize, qualify_path
from profilecast.sources.tables import Source, Tables, open_tables


def catalog_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    first_as_of: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Build the catalog tables in a new database, rebuild them for a later date, and query them.

    Inputs are also read through the catalog. Returns each profile with its signup event count.
    """
    database = Database(spark, f"profiles_{uuid.uuid4().hex}")
    database.create(Folder.scratch(spark, "catalog").root)
    table_names = {name: database.qualified(name) for name in PROFILE_INPUTS}
    for name, qualified_name in table_names.items():
        path = qualify_path(spark, f"{data_dir}/{name}.parquet")
        spark.catalog.createTable(
            qualified_name, path, "parquet", StructType.fromDDL(SCHEMAS[name])
        )
    for day in (first_as_of, as_of):
        rebuild_in_catalog(Tables.from_catalog(spark, table_names), day, database)

    signups = database.read("user_business").groupBy("user_id").count()
    profiles = database.read("profile")
    joined = profiles.join(
        signups.toDF("external_id", "n_signups"), "external_id", "left"
    )
    return joined.fillna({"n_signups": 0})


def profile_upsert(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    since: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Build and store profiles from the rows before ``since``, then merge in the later rows."""
    tables = open_tables(spark, source)
    baseline, updates = split_at_cutoff(tables, since)
    store = ProfileStore(Folder.scratch(spark, "warehouse"), as_of)
    store.initialize(baseline)
    store.merge(updates, tables)
    return serialize_list_columns(store.read())


def profile_attribute_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    since: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Return the attributes that changed after the upload on ``since`` and need to be sent."""
    tables = open_tables(spark, source)
    baseline, _ = split_at_cutoff(tables, since)
    # Materialize the signups: both builds need them, and the event scan dominates their cost.
    signups = get_signup_events(tables).select("user_id", "business", "received_at")
    signups = materialize(signups, "signups")
    baseline_signups = signups.filter(col("received_at") < midnight(since))
    return diff_attributes(
        old=build_partial_profiles(
            baseline["users"], *build_activity_facts(baseline, since, baseline_signups)
        ),
        new=build_partial_profiles(
            tables["users"], *build_activity_facts(tables, as_of, signups)
        ),
    )


def profile_change_records(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORT_DATE,
    since: date = PREVIOUS_REPORT_DATE,
) -> DataFrame:
    """Build the minimal change records needed to update the users uploaded on ``since``."""
    changes = profile_attribute_changes(spark, source, as_of, since)
    return build_change_records(changes.filter("NOT is_new_user"))
