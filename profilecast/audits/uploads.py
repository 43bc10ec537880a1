"""Data quality audits to review before sending an upload."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    get,
    lit,
    sort_array,
    when,
)

from profilecast.functions.phones import normalize_phone
from profilecast.functions.text import clean_identifier
from profilecast.functions.times import day
from profilecast.profiles.build import select_account_fields
from profilecast.rules import REPORT_DATE
from profilecast.sources.csv_files import parse_csv_files
from profilecast.sources.schemas import LIST_COLUMNS, PROFILE_COLUMNS
from profilecast.sources.tables import Source, open_tables, read_upload_rows
from profilecast.uploads.records import (
    ATTRIBUTES,
    attribute_records,
    explode_identifiers,
    get_valid_attributes,
)

_MIN_BIRTH_DATE = date(1900, 1, 1)


def csv_header_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each pending CSV is readable, and list missing, unknown and duplicate columns."""
    expected_columns = lit(list(PROFILE_COLUMNS))
    checks = {
        "absent_columns": array_except(expected_columns, "header"),
        "unknown_columns": array_except("header", expected_columns),
        "repeated_columns": expr(
            "array_distinct(filter(header, (name, i) -> array_position(header, name) <= i))"
        ),
    }
    return parse_csv_files(open_tables(spark, source)["upload_files"]).select(
        "file_key",
        expr("problem IS NULL AS readable"),
        expr("bigint(array_size(records)) AS n_rows"),
        expr("arrays_overlap(header, array('email', 'external_id')) AS has_identifier"),
        *(
            array_join(sort_array(columns), ",").alias(name)
            for name, columns in checks.items()
        ),
    )


def attribute_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the present, absent, empty and distinct values of each attribute in an upload.

    Empty values (``[]`` and ``'{}'``) matter because they overwrite existing data in the service.
    """
    cast_exprs = ", ".join(f"string({name})" for name in ATTRIBUTES)
    unpivoted = (
        get_valid_attributes(read_upload_rows(spark, source))
        .selectExpr(f"array({cast_exprs}) AS texts")
        .selectExpr("posexplode_outer(texts) AS (i, value)", "1L AS n")
    )
    # Add a zero-count row per attribute so that all are reported even if the upload is empty.
    defaults = spark.range(len(ATTRIBUTES)).selectExpr(
        "int(id) AS i", "NULL AS value", "0L AS n"
    )
    # List values are serialized as JSON, so the string '{}' is quoted.
    is_empty = f"""if(attribute IN {LIST_COLUMNS}, value IN ('[]', '"{{}}"'), value = '{{}}')"""
    return (
        unpivoted.unionByName(defaults)
        .groupBy("i", "value")
        .agg(expr("sum(n) AS n"))
        .withColumn("attribute", get(lit(list(ATTRIBUTES)), "i"))
        .groupBy("attribute")
        .agg(
            expr("sum(nvl2(value, n, 0)) AS n_present"),
            expr("sum(nvl2(value, 0, n)) AS n_absent"),
            expr(f"sum(if({is_empty}, n, 0)) AS n_empty"),
            expr("count(value) AS n_distinct"),
        )
    )


def birth_date_warnings(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """List invalid or implausible birth dates that would be sent, with the reason for each."""
    dob = col("dob")
    parsed_dob = dob.try_cast("date")
    reason = (
        when(~dob.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "malformed")
        .when(dob.isNotNull() & parsed_dob.isNull(), "no_such_day")
        .when(~parsed_dob.between(day(_MIN_BIRTH_DATE), day(as_of)), "implausible")
    )
    attributes = get_valid_attributes(read_upload_rows(spark, source))
    return attributes.select("row_no", "dob", reason.alias("problem")).dropna()


def duplicate_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids and emails in an upload, and report whether their records conflict.

    Records are compared by SHA-256 digest to avoid shuffling their full text.
    """
    records = attribute_records(read_upload_rows(spark, source)).selectExpr(
        "row_no",
        "external_id",
        "email",
        "is_marketing",
        "unhex(sha2(record, 256)) AS digest",
    )
    return (
        explode_identifiers(records)
        .groupBy("id_kind", "identifier")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT digest) AS n_variants"),
            expr("min(row_no) AS first_row_no"),
            expr("max(row_no) AS last_row_no"),
            expr(
                "min(is_marketing) IS DISTINCT FROM max(is_marketing) AS consent_conflict"
            ),
        )
        .filter("n_records > 1")
    )


def upload_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the last upload record for each id against its current account.

    Reports unknown ids, accounts missing from the upload, stale contact details and marketing
    consent that the account does not confirm.
    """
    latest_records = (
        get_valid_attributes(read_upload_rows(spark, source))
        .filter("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(expr("max(struct(row_no, email, phone, is_marketing)) AS file"))
    )
    accounts = (
        select_account_fields(open_tables(spark, source)["users"])
        .withColumns(
            {"email": clean_identifier("email"), "phone": normalize_phone(col("phone"))}
        )
        .selectExpr("external_id", "struct(email, phone, is_marketing) AS account")
    )
    checks = {
        "email_differs": "file.email IS NOT NULL AND file.email IS DISTINCT FROM account.email",
        "phone_differs": "file.phone IS NOT NULL AND file.phone IS DISTINCT FROM account.phone",
        "unbacked_consent": "file.is_marketing IS TRUE AND account.is_marketing IS NOT TRUE",
    }
    presence_expr = """CASE WHEN account IS NULL THEN 'file_only'
        WHEN file IS NULL THEN 'account_only' ELSE 'both' END"""
    return (
        latest_records.join(accounts, "external_id", "full")
        .withColumn("presence", expr(presence_expr))
        .selectExpr(
            "external_id",
            "presence",
            "file.row_no",
            *(
                f"if(presence = 'both', {check}, NULL) AS {name}"
                for name, check in checks.items()
            ),
        )
    )
