"""Streaming jobs that incrementally update profile attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from profilecast.profiles import facts, stages
from profilecast.profiles.build import serialize_list_columns, with_profile_columns
from profilecast.profiles.signups import get_signup_events
from profilecast.streaming.base import UpsertJob


class ProfileSummaries(UpsertJob):
    """Maintains each account's business, applied businesses and card flag.

    The streaming state uses the same fact aggregation as the full build. ``users`` is static.
    """

    table_name = "profile_summary"
    table_schema = (
        "external_id STRING, business STRING, applied_business STRING, has_card BOOLEAN"
    )
    table_keys = ("external_id",)

    def _updates(self) -> DataFrame:
        merged_df = facts.merge_facts(
            facts.build_signup_facts(get_signup_events(self.streams)),
            facts.build_application_facts(self.streams).drop("last_applied_at"),
            facts.build_card_facts(self.streams).filter("shows_card"),
        )
        columns = ["external_id", "business", "applied_business", "has_card"]
        return serialize_list_columns(with_profile_columns(merged_df).select(columns))

    def _changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Materialize the batch so its size is known and small batches avoid shuffling all accounts.
        return self.folder.replace("last_updates", batch_df).join(
            self._accounts(), "external_id"
        )

    def _writer(self) -> DataStreamWriter:
        seed_df = self._accounts().selectExpr(
            "*",
            "string(NULL) AS business",
            "'[]' AS applied_business",
            "false AS has_card",
        )
        self.table.upsert(seed_df, version=0)
        return super()._writer()

    def _accounts(self) -> DataFrame:
        return self.static["users"].selectExpr("_id AS external_id")


class LatestStages(UpsertJob):
    """Maintains each applicant's latest stage per business line. ``hh_funnels`` is static."""

    table_name = "latest_stage"
    table_schema = """
        business_line STRING, external_id STRING, funnel_stage STRING, updated_at TIMESTAMP_NTZ
    """
    table_keys = ("business_line", "external_id")

    def _updates(self) -> DataFrame:
        tables = self.streams.replace(hh_funnels=self.static["hh_funnels"])
        return stages.get_latest_stages(tables).select(
            *self.table_keys,
            stages.stage_to_json(col("stage")).alias("funnel_stage"),
            "stage.updated_at",
        )
