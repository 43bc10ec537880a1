"""Streaming jobs that process signup events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, explode, expr
from pyspark.sql.streaming import DataStreamWriter

from profilecast.operators.deduplication import deduplicate_stream
from profilecast.operators.relational import union_all, union_tagged
from profilecast.profiles.signups import get_signup_events
from profilecast.sources.schemas import APPLICANT_TABLES
from profilecast.streaming.base import StreamJob, UpsertJob


class SignupAttribution(StreamJob):
    """Appends every signup event to ``user_business``, exactly once."""

    def result(self) -> DataFrame:
        schema = "source_table STRING, event_id BIGINT, user_id STRING, business STRING"
        return self.folder.read("user_business", schema)

    def _writer(self) -> DataStreamWriter:
        return (
            get_signup_events(self.streams)
            .select("source_table", "event_id", "user_id", "business")
            .writeStream.format("parquet")
            .option("path", self.folder.path("user_business"))
        )


class DailySignups(UpsertJob):
    """Counts distinct signups per day and business, and how many arrived after the day ended.

    A signup is no longer late once an on-time duplicate is processed, so late signups cannot be
    counted on arrival. Each signup is tagged once as ``seen`` and at most once as ``punctual``;
    the late count is the difference.
    """

    table_name = "daily_signups"
    table_schema = """
        source_table STRING, signup_day DATE, business STRING, n_signups BIGINT, n_late BIGINT
    """
    table_keys = ("source_table", "signup_day", "business")

    def _updates(self) -> DataFrame:
        tags_sql = "if(date(received_at) <= signup_day, array('seen', 'punctual'), array('seen'))"
        tagged_df = (
            get_signup_events(self.streams)
            .filter("event_time IS NOT NULL")
            .withColumn("signup_day", expr("date(event_time)"))
            .selectExpr(*self.table_keys, "event_id", f"explode({tags_sql}) AS mark")
        )
        daily_groups = deduplicate_stream(tagged_df).groupBy(*self.table_keys)
        return daily_groups.agg(
            expr("count_if(mark = 'seen') AS n_signups"),
            expr("count_if(mark = 'seen') - count_if(mark = 'punctual') AS n_late"),
        )


class SignupToApplication(UpsertJob):
    """Maintains each user's first signup and first application activity in the following 30 days.

    A late-arriving signup can shift a user's window earlier, so any past application may become
    relevant. A stream-stream join would pair every signup with every application. Instead, state
    is keyed by user and time bucket (``period``), which also splits hot keys. Each bucket holds its
    application timestamps and the earliest signup whose window overlaps it. An updated bucket
    emits a candidate row and the table keeps the earliest, so a micro-batch reads only the state
    it updates.
    """

    table_name = "signup_to_application"
    table_schema = """
        user_id STRING, signup_at TIMESTAMP_NTZ, activity_at TIMESTAMP_NTZ, business_line STRING
    """
    table_keys = ("user_id",)
    table_least = (
        "struct(signup_at, activity_at IS NULL AS is_idle, activity_at, business_line)"
    )
    window_days = 30
    period_days = 10

    def _updates(self) -> DataFrame:
        def build_period_sql(timestamp_sql: str) -> str:
            return f"floor(unix_date(date({timestamp_sql})) / {self.period_days})"

        applications_by_line = {
            line: self.streams[table].selectExpr(
                "user.onlineUserId AS user_id", "updatedAt AS at"
            )
            for line, table in APPLICANT_TABLES.items()
        }
        activity_df = (
            union_tagged(applications_by_line, "business_line")
            .dropna()
            .selectExpr(
                "user_id",
                f"{build_period_sql('at')} AS period",
                "(at, business_line) AS activity",
            )
        )
        window_periods_sql = f"sequence({build_period_sql('signup_at')}, {build_period_sql(self._window_end)})"
        signups_df = (
            get_signup_events(self.streams)
            .selectExpr("user_id", "event_time AS signup_at")
            .dropna()
            .withColumn("period", explode(expr(window_periods_sql)))
        )
        return (
            union_all([signups_df, activity_df])
            .groupBy("user_id", "period")
            .agg(
                expr("min(signup_at) AS signup_at"),
                expr("collect_set(activity) AS activity"),
            )
        )

    def _changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        window_activity_sql = (
            f"filter(activity, x -> x.at BETWEEN signup_at AND {self._window_end})"
        )
        return (
            batch_df.filter("signup_at IS NOT NULL")
            .withColumn("first", array_min(expr(window_activity_sql)))
            .selectExpr(
                "user_id", "signup_at", "first.at AS activity_at", "first.business_line"
            )
            .groupBy("user_id")
            .agg(expr(f"min_by(struct(*), {self.table_least}) AS best"))
            .select("best.*")
        )

    @property
    def _window_end(self) -> str:
        return f"signup_at + INTERVAL {self.window_days} DAYS"
