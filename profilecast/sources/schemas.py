"""Declared schemas of the input tables, and the column contract of contact files."""

# Columns of the profile table, which are also the columns allowed in a contact CSV.
PROFILE_COLUMNS = (
    "external_id",
    "first_name",
    "birthyear",
    "birthday",
    "phone",
    "email",
    "user_type",
    "is_marketing",
    "signup_date",
    "business",
    "applied_business",
    "in_progress_business",
    "completed_business",
    "is_test",
    "kdt_funnel_stage",
    "hh_funnel_stage",
    "has_card",
)
LIST_COLUMNS = ("applied_business", "in_progress_business", "completed_business")
FLAG_COLUMNS = ("is_marketing", "is_test", "has_card")

_EVENT_LOG_SCHEMA = """
    event_id BIGINT, user_id STRING, event_type STRING, event_properties STRING,
    event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ
"""

SCHEMAS = {
    "events_a": _EVENT_LOG_SCHEMA,
    "events_b": _EVENT_LOG_SCHEMA,
    "users": """
        _id STRING, name STRING, birthyear STRING, birthday STRING, country_code STRING,
        phone STRING, email STRING, marketing BOOLEAN, created_at TIMESTAMP_NTZ,
        last_login_at TIMESTAMP_NTZ, marketing_date TIMESTAMP_NTZ, is_test BOOLEAN
    """,
    "kdt_applicants": """
        _id STRING, user STRUCT<onlineUserId: STRING>, round STRUCT<startDate: TIMESTAMP_NTZ>,
        funnel STRUCT<title: STRING, context: STRUCT<title: STRING>>,
        marketingRoundTitle STRING, updatedAt TIMESTAMP_NTZ
    """,
    "kdt_mart": """
        online_user_id STRING, round_start_date TIMESTAMP_NTZ, round_end_date TIMESTAMP_NTZ,
        status STRING, has_card_yn STRING
    """,
    "hh_applicants": """
        _id STRING, user STRUCT<onlineUserId: STRING>, funnel STRING, updatedAt TIMESTAMP_NTZ
    """,
    "hh_mart": """
        online_user_id STRING, product_title STRING, round_title STRING,
        round_start_date TIMESTAMP_NTZ, round_end_date TIMESTAMP_NTZ, funnel_status STRING
    """,
    "hh_funnels": "_id STRING, name STRING",
    "card_status": "user_id STRING, status STRING",
    "override_users": "user_id STRING",
    "upload_rows": "row_no BIGINT, "
    + ", ".join(f"{name} STRING" for name in PROFILE_COLUMNS),
    "upload_files": "file_key STRING, uploaded_at TIMESTAMP_NTZ, content STRING",
    "upload_object": "piece_no BIGINT, content STRING",
}

# Source tables for the profile build.
PROFILE_INPUTS = tuple(name for name in SCHEMAS if not name.startswith("upload_"))

EVENT_LOGS = ("events_a", "events_b")

# Applicant table for each business line.
APPLICANT_TABLES = {"hh": "hh_applicants", "kdt": "kdt_applicants"}

# Foreign key to ``users._id`` in each source table.
USER_ID_COLUMNS = {
    "card_status": "user_id",
    "events_a": "user_id",
    "events_b": "user_id",
    "hh_applicants": "user.onlineUserId",
    "hh_mart": "online_user_id",
    "kdt_applicants": "user.onlineUserId",
    "kdt_mart": "online_user_id",
}
