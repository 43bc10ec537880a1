"""Signup attribution: map each signup event to a business line."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, get, lit, when
from pyspark.sql.types import DataType

from profilecast.functions.json_text import extract_property_text
from profilecast.operators.relational import union_tagged
from profilecast.rules import SIGNUP_RULES, SignupRule
from profilecast.sources.tables import Tables


def get_signup_events(
    tables: Tables, rules: Sequence[SignupRule] = SIGNUP_RULES
) -> DataFrame:
    """Return the signup events from all logs with their ``source_table`` and ``business``.

    Duplicate events and events with a null user id are kept. Each log is scanned once with no
    shuffle, so the logs may be streaming DataFrames.
    """
    rules_by_log = {
        rule.log: [other for other in rules if other.log == rule.log] for rule in rules
    }
    return union_tagged(
        {
            log: _attribute_signups(tables[log], log_rules)
            for log, log_rules in rules_by_log.items()
        },
        "source_table",
    )


def _attribute_signups(events_df: DataFrame, rules: Sequence[SignupRule]) -> DataFrame:
    event_type = col("event_type")
    properties_type = events_df.schema["event_properties"].dataType
    cases = [
        when(event_type == rule.event_type, _business(rule, properties_type))
        for rule in rules
    ]
    return (
        events_df.filter(event_type.isin([rule.event_type for rule in rules]))
        .withColumn("business", coalesce(*cases))
        .drop("event_type", "event_properties")
    )


@cache
def _business(rule: SignupRule, properties_type: DataType) -> Column:
    if rule.from_property is None:
        return lit(rule.business)
    value = extract_property_text(
        col("event_properties"), properties_type, rule.from_property
    )
    if rule.ignore is None:
        return value
    # Avoid nullif, which would evaluate the property twice inside a conditional.
    return get(array_remove(array(value), rule.ignore), 0)
