"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    lit,
    substring_index,
    translate,
)


def day(value: date) -> Column:
    """Return a date literal. ``F.lit`` would convert it using the JVM's default time zone."""
    return expr(f"DATE '{value.isoformat()}'")


def midnight(value: date) -> Column:
    """Return 00:00 on the given date as a ``timestamp_ntz``."""
    return day(value).cast("timestamp_ntz")


def format_utc_timestamp(local_time: Column, time_zone: str) -> Column:
    """Write a wall time of ``zone`` as UTC, such as ``2025-10-27T18:00:00Z``.

    ``date_format`` goes through the session time zone and is an hour off in that zone's
    daylight-saving gaps, so the text is cut from a cast instead.
    """
    utc = convert_timezone(lit(time_zone), lit("UTC"), local_time).cast("string")
    return concat(translate(substring_index(utc, ".", 1), " ", "T"), lit("Z"))
