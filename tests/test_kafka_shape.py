"""Kafka-shaped rows in and out (no broker: the shaping is what is tested)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyloom.plans import balances
from keyloom.functions.wire import long_to_bytes
from keyloom.sinks import to_kafka_rows
from keyloom.sources.records import RECORD_SCHEMA, kafka_to_records
from tests.helpers import rows_of

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_rows_become_records(spark):
    when = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame(
        [
            ("AC1".encode(), '{"amount":1}'.encode(), "t", 0, 5, when, 0),
            (None, "line".encode(), "t", 0, 6, when, 0),
            ("u1".encode(), None, "t", 1, 7, when, 0),
        ],
        KAFKA_SCHEMA,
    )
    got = kafka_to_records(raw)
    assert got.schema == RECORD_SCHEMA
    assert [r[:3] for r in rows_of(got)] == [(5 << 16, "AC1", '{"amount":1}'), (6 << 16, None, "line"), ((7 << 16) + 1, "u1", None)]


def test_partitions_with_equal_offsets_all_count(spark):
    when = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    value = b'{"amount":1,"time":"2026-01-05T00:00:00Z"}'
    raw = spark.createDataFrame([(b"AC%d" % p, value, "t", p, o, when, 0) for p in range(3) for o in range(4)], KAFKA_SCHEMA)
    got = rows_of(balances.account_balances(kafka_to_records(raw)).select("account", "count"))
    assert got == [("AC0", 4), ("AC1", 4), ("AC2", 4)]


def test_counts_go_out_as_eight_bytes(spark):
    df = spark.createDataFrame([("red", 3), ("blue", 0)], "key string, n long").select("key", long_to_bytes(F.col("n")).alias("value"))
    out = dict(rows_of(to_kafka_rows(df)))
    assert out == {"red": bytes([0] * 7 + [3]), "blue": bytes(8)}
