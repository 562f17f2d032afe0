"""Enrichment between partitioned topics: at rest, and as streams cut anywhere."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyloom.operators import lookup
from keyloom.plans.topics import INNER_TOPIC, LEFT_TOPIC, enrich_purchases_topics, start_enrich_purchases_topics
from tests.helpers import rows_of

KAFKA = "key binary, value binary, partition int, offset long, timestamp timestamp"
SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])


def topic(rng, n, values, partitions):
    """Made-up records with many equal times; offsets differ very much between partitions."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    times = sorted(start + dt.timedelta(milliseconds=rng.randrange(40), microseconds=rng.randrange(1000)) for _ in range(n))
    offsets = {p: 10 ** (6 * p) for p in range(partitions)}
    rows = []
    for ts in times:
        p = rng.randrange(partitions)
        offsets[p] += 1
        key = rng.choice([b"a", b"b", b"", None])
        rows.append((key, rng.choice(values), p, offsets[p], ts))
    return rows


def expected(profiles, purchases):
    def place(r, kind):
        return (r[4] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1), r[2], r[3], kind

    events = sorted([(place(r, 0), r) for r in profiles] + [(place(r, 1), r) for r in purchases])
    state, out = {}, []
    for (_, p, offset, kind), (key, value, *_) in events:
        if key is None or (kind and value is None):
            continue
        if not kind:
            state[key] = value
            continue
        user, text, has = key.decode(), value.decode(), state.get(key)
        if has is None:
            out.append((LEFT_TOPIC, p, offset, user, f"Purchase={text},UserInfo=null"))
        else:
            out.append((LEFT_TOPIC, p, offset, user, f"Purchase= {text}, UserInfo = [{has.decode()}]"))
            out.append((INNER_TOPIC, p, offset, user, f"Purchase={text}, UserInfo = [{has.decode()}]"))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def topics():
    rng = random.Random(8)
    return topic(rng, 60, [b"P", b"Q", b"", None], 2), topic(rng, 120, [b"x", "é".encode(), None], 3)


def test_topics_at_rest(spark, topics):
    profiles, purchases = topics
    again = [spark.createDataFrame(rows + rows[:7], KAFKA) for rows in topics]
    got = enrich_purchases_topics(*again)
    assert got.columns == ["topic", "source_partition", "source_offset", "key", "value"]
    assert rows_of(got) == expected(profiles, purchases)


def test_topics_at_rest_shuffle_each_column_once(spark, topics, monkeypatch):
    calls, running = [], lookup.running_by_key

    def watched(rows, *args, **kw):
        calls.append((rows, kw["sizing"]))
        return running(rows, *args, **kw | {"rows_per_split": 5})

    monkeypatch.setattr(lookup, "running_by_key", watched)
    again = [spark.createDataFrame(rows + rows[:7], KAFKA) for rows in topics]
    assert rows_of(enrich_purchases_topics(*again)) == expected(*topics)
    rows, sizing = calls[0]
    assert sorted(rows.columns) == ["_change", "_side", "key", "ms", "offset", "partition", "value"]
    assert rows.schema["_change"].dataType.names == ["profile"]
    assert "Exchange" not in sizing._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cuts", [(), (5, 17, 30)])
def test_topics_as_streams(spark, topics, tmp_path, cuts):
    """Both topics are cut at the same times, and the job is stopped and started again in between."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    bounds = [dt.timedelta(milliseconds=c) for c in (0, *cuts, 1000)]
    for name in ("profiles", "purchases"):
        os.makedirs(tmp_path / name)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        for name, rows in zip(("profiles", "purchases"), topics):
            part = [r for r in rows if low <= r[4] - start < high]
            pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(zip(*part), SCHEMA)], schema=SCHEMA), tmp_path / name / f"{i}.parquet")
        streams = [spark.readStream.schema(KAFKA).parquet(str(tmp_path / name)) for name in ("profiles", "purchases")]
        start_enrich_purchases_topics(*streams, checkpoint=str(tmp_path / "checkpoint"), output=str(tmp_path / "out")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("topic", "source_partition", "source_offset", "key", "value")
    assert rows_of(got) == expected(*topics)
