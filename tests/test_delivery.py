"""Tests for delivery batching and delivery policies."""

import io
import json
import logging
import os
import time
import tracemalloc
import urllib.error
import urllib.response
from dataclasses import replace
from pathlib import Path

import pytest
from profilecast.delivery.batching import (
    assign_batch_numbers,
    pack_batches,
    unpack_batches,
)
from profilecast.delivery.policy import UNTHROTTLED, DeliveryPolicy

SEQUENTIAL_POLICY = DeliveryPolicy(pause_seconds=0)
# Dummy token for tests, not a real credential.
TOKEN = "example-token"


@pytest.fixture
def records(spark):
    record_expr = """format_string('{"external_id":"%d","first_name":"한🙂"}', id)"""
    return spark.range(120).selectExpr(
        "'f' AS file_key", "id * 3 AS row_no", f"{record_expr} AS record"
    )


def test_pack_unpack_round_trip_preserves_records(records):
    batches_df = pack_batches(assign_batch_numbers(records, 7))
    unpacked_df = unpack_batches(batches_df).orderBy("batch_no", "record_no")
    assert unpacked_df.select(records.columns).collect() == records.collect()


def test_wave_size_is_bounded_by_time_or_batches_per_sender():
    policies = (
        DeliveryPolicy(),
        SEQUENTIAL_POLICY,
        UNTHROTTLED,
        replace(UNTHROTTLED, wave_batches=7),
    )
    assert [policy.wave_size(cores=16) for policy in policies] == [60, 1000, 16_000, 7]


@pytest.mark.parametrize(
    "change", [{"batch_size": 0}, {"senders": 0}, {"pause_seconds": 1}]
)
def test_invalid_policy_raises(change):
    with pytest.raises(ValueError):
        replace(UNTHROTTLED, **change)
