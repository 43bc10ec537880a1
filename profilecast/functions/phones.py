"""Phone number formatting, normalization and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, overlay, regexp_replace, when

# E.164: a plus sign followed by 2 to 15 digits, with no leading zero.
E164_PATTERN = r"^\+[1-9]\d{1,14}$"


def compose_phone(country_code: Column, number: Column) -> Column:
    """Prepend the country code to a national number, dropping the Korean trunk prefix ``0``."""
    korean_number = when(country_code == "+82", regexp_replace(number, r"\A0", ""))
    return concat(country_code, korean_number.otherwise(number))


def normalize_phone(phone: Column) -> Column:
    """Convert Korean ``010`` and ``82`` prefixes to international format; keep others as is."""
    return (
        when(phone.startswith("010"), overlay(phone, lit("+82"), 1, 1))
        .when(phone.startswith("82"), concat(lit("+"), phone))
        .otherwise(phone)
    )


def is_e164(phone: Column) -> Column:
    """Check whether a phone number is in E.164 format, returning null for null input.

    Accepts any Unicode digit after the first digit, and a single trailing line feed.
    """
    return phone.rlike(f"(?Ud){E164_PATTERN}")
