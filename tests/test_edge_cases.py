"""Parsing, validation and detection on small made-up rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import clean, detect
from cardwatch.operators.ingest import parse_messages
from cardwatch.schema import BRONZE_SCHEMA, MESSAGES_SCHEMA

T = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)

# Made-up message bodies covering the dirty cases a producer sends.
GOOD = (
    '{"transactionId": "t1", "userId": "u1", "merchantId": "m1", "amount": 12.5, "currency": "CHF", '
    '"country": "CH", "channel": "pos", "timestamp": "2026-03-01T10:00:00.5+00:00", "deviceId": "d1", '
    '"isInjectedAnomaly": false}'
)
BODIES = [
    (1, GOOD),
    (2, '{"transactionId": "t2", "amount": "12.50", "isInjectedAnomaly": "true", "timestamp": "2026-03-01T10:00:00Z"}'),
    (3, '{"transactionId": "t3", "userId": 12345, "amount": 7, "timestamp": "2026-03-01T11:00:00+01:00"}'),
    (4, '{"transactionId": "t4", "amount": NaN, "timestamp": "2026-03-01T10:00:00"}'),
    (5, '{"UserId": "u9", "transactionId": "t5", "extra": {"nested": [1, 2]}, "timestamp": "not-a-time"}'),
    (6, '{"transactionId": "t6", "amount": 1.0'),
    (7, "[1, 2, 3]"),
    (8, "{}"),
    (9, "null"),
    (10, ""),
    (11, None),
]


@pytest.fixture()
def messages(spark):
    rows = [(s, 0, T, None if b is None else bytearray(b.encode())) for s, b in BODIES]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_parsing_nulls_only_the_mismatched_field(messages):
    got = {r.sequence_number: r for r in parse_messages(messages, keep=("sequence_number",)).collect()}
    assert got[1].amount == 12.5 and got[1].event_time == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert got[2].transaction_id == "t2" and got[2].amount is None and got[2].is_injected_anomaly is None
    assert got[3].user_id == "12345" and got[3].amount == 7.0
    assert got[3].event_time == dt.datetime(2026, 3, 1, 10, 0)
    assert got[4].amount != got[4].amount  # NaN stays NaN
    assert got[4].event_time == dt.datetime(2026, 3, 1, 10, 0)
    assert got[5].user_id is None and got[5].transaction_id == "t5" and got[5].event_time is None
    for seq in (6, 7, 8, 9, 10, 11):
        assert all(v is None for v in list(got[seq].asDict().values())[1:]), seq


def _bronze(spark, rows):
    full = [
        (tid, user, "m", amount, cur, "CH", "pos", "x", "d", False, T + dt.timedelta(seconds=i) if ok else None)
        for i, (tid, user, amount, cur, ok) in enumerate(rows)
    ]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_validation_bounds_and_reasons(spark):
    rows = [
        ("a", "u", 0.01, "CHF", True),
        ("b", "u", 9999.99, "chf", True),
        ("c", "u", 0.0, "CHF", True),
        ("d", "u", -1.0, "CHF", True),
        ("e", "u", 10000.0, "CHF", True),
        ("f", "u", None, "CHF", True),
        ("g", "u", float("nan"), "CHF", True),
        ("h", "u", 5.0, "EUR", True),
        ("i", "u", 5.0, None, True),
        ("j", "u", 5.0, " CHF", True),
        (None, "u", 5.0, "CHF", True),
        ("k", "u", 5.0, "CHF", False),
        ("", None, 5.0, "CHF", True),
    ]
    df = _bronze(spark, rows)
    assert sorted(r.transaction_id for r in clean.valid_only(df).collect()) == ["", "a", "b"]
    reasons = {(r.transaction_id, r.reject_reason) for r in clean.rejected(df).collect()}
    assert reasons == {
        ("c", "amount_out_of_range"),
        ("d", "amount_out_of_range"),
        ("e", "amount_out_of_range"),
        ("f", "missing_amount"),
        ("g", "amount_out_of_range"),
        ("h", "wrong_currency"),
        ("i", "wrong_currency"),
        ("j", "wrong_currency"),
        (None, "missing_id"),
        ("k", "missing_event_time"),
    }


def test_batch_dedup_prefers_earliest_then_lowest_amount(spark):
    rows = [
        ("x", "u2", 30.0, "CHF", True),
        ("x", "u1", 20.0, "CHF", True),
        ("x", "u0", 10.0, "EUR", True),
    ]
    df = _bronze(spark, rows).withColumn("event_time", F.lit(T))
    (row,) = clean.silver(df).collect()
    assert row.amount == 20.0 and row.user_id == "u1"


@pytest.mark.parametrize(
    "amounts,alert",
    [
        ([2500.0], True),
        ([2000.0], False),
        ([10.0] * 9 + [1900.0], False),
        ([10.0] * 10 + [1900.0], True),
        ([10.0] * 10 + [11.0], True),
        ([10.0] * 10 + [3000.0], True),
        ([10.0] * 10 + [1900.0, 1900.0], False),
        ([50.0] * 12, False),
    ],
)
def test_detection_rules_on_one_window(spark, amounts, alert):
    rows = [(f"t{i}", "u", a, "CHF", True) for i, a in enumerate(amounts)]
    flagged = detect.flag_anomalies(detect.user_window_profile(_bronze(spark, rows)))
    (row,) = flagged.collect()
    assert row.is_anomaly is alert
    assert row.tx_count == len(amounts)
