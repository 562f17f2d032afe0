"""Properties: micro-batch cuts, invariants, plan shape and recovery after a failed commit."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.plans import catalog, colours, enrichment
from keyloom.sources.records import read_records, table_path, table_pattern
from keyloom.streaming import jobs
from keyloom.streaming.batches import per_batch_writer, read_latest
from keyloom.streaming.processors import ProfileAsOf, VoteDeltas


class _State:
    """An in-memory stand-in for a processor's value state, for driving it without Spark."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class _Handle:
    def __init__(self):
        self.states = {}

    def getValueState(self, name, schema):
        return self.states.setdefault(name, _State())


def _drive(processor_cls, key, frames):
    processor = processor_cls()
    processor.init(_Handle())
    out = []
    for frame in frames:
        # Rows of one key may reach the processor in several chunks.
        chunks = [frame.iloc[i : i + 2] for i in range(0, len(frame), 2)] or [frame]
        out.extend(f for f in processor.handleInputRows((key,), iter(chunks), None))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


def _cuts(n):
    return st.lists(st.integers(min_value=0, max_value=n), max_size=5).map(lambda c: sorted(set(c)))


VOTES = pd.DataFrame(
    {"seq": [1, 2, 3, 3, 5, 8, 9, 12, 13], "colour": ["red", "red", "blue", "blue", "green", "red", "red", "blue", "red"]}
)


@settings(max_examples=60, deadline=None)
@given(_cuts(len(VOTES)))
def test_vote_deltas_do_not_depend_on_cuts(cuts):
    bounds = [0, *cuts, len(VOTES)]
    frames = [VOTES.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    got = _drive(VoteDeltas, "u", frames)
    whole = _drive(VoteDeltas, "u", [VOTES])
    assert got.to_dict("records") == whole.to_dict("records")
    assert whole["delta"].tolist() == [1, -1, 1, -1, 1, -1, 1, -1, 1, -1, 1]


EVENTS = pd.DataFrame(
    {
        "seq": [1, 2, 4, 5, 6, 6, 7, 9, 10],
        "kind": [1, 0, 1, 0, 1, 1, 0, 1, 1],
        "value": ["p1", "A", "p2", None, "p3", "p3", "B", "p4", "p5"],
    }
)


@settings(max_examples=60, deadline=None)
@given(_cuts(len(EVENTS)))
def test_profile_as_of_does_not_depend_on_cuts(cuts):
    bounds = [0, *cuts, len(EVENTS)]
    frames = [EVENTS.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    got = _drive(ProfileAsOf, "u", frames)
    assert got[["seq", "found", "profile"]].astype(object).where(got.notna(), None).values.tolist() == [
        [1, None, None],
        [4, True, "A"],
        [6, False, None],
        [9, True, "B"],
        [10, True, "B"],
    ]


def test_invariants(spark, data_root):
    base = os.path.join(data_root, "odd")
    votes = read_records(spark, table_path(base, "colour_votes"))
    counts = dict(catalog.colour_counts(spark, base).collect())
    users = colours.latest_vote_per_user(votes).count()
    assert min(counts.values()) >= 0 and sum(counts.values()) == users
    tokens = catalog.line_tokens(spark, base).count()
    assert catalog.word_count(spark, base).agg(F.sum("count")).first()[0] == tokens
    p, q = read_records(spark, table_path(base, "user_profiles")), read_records(spark, table_path(base, "user_purchases"))
    left = enrichment.enrich_purchases_left(p, q)
    assert left.count() == catalog.purchases_per_user(spark, base).agg(F.sum("purchases")).first()[0]
    hits = enrichment.profiles_at_purchase(p, q).where(F.col("found")).select("seq", "key")
    assert sorted(hits.collect()) == sorted(enrichment.enrich_purchases_inner(p, q).select("seq", "key").collect())


BATCH_QUERIES = [
    "word_count", "word_count_changelog", "top_words", "colour_counts", "colour_counts_changelog",
    "account_balances", "account_balances_changelog", "late_transactions", "overdrawn_accounts",
    "repeated_transactions", "enrich_purchases_left", "enrich_purchases_snapshot_left", "enrichment_drift",
    "live_profiles_changelog", "profile_history", "daily_closing_balances",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_plans_have_no_python_and_no_nested_loops(spark, data_root, name):
    df = getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_failed_commit_is_replayed_once(spark, tmp_path):
    """A micro-batch that wrote its output but failed before committing is replayed
    on restart and overwrites the same folder: nothing is counted twice."""
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame([(i, f"k{i % 3}") for i in range(30)], "seq long, key string").write.parquet(src)
    write = per_batch_writer(out)
    failed = []

    def write_then_fail_once(batch, batch_id):
        write(batch, batch_id)
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure after the write, before the commit")

    def run(fn):
        stream = spark.readStream.schema("seq long, key string").parquet(src)
        counts = stream.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        q = counts.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(fn)
        return q.trigger(availableNow=True).start()

    with pytest.raises(Exception):
        run(write_then_fail_once).awaitTermination()
    run(write).awaitTermination()
    got = sorted(read_latest(spark, out, ["key"], ["n"]).collect())
    assert [tuple(r) for r in got] == [("k0", 10), ("k1", 10), ("k2", 10)]


def test_misbooked_transactions_parse_each_value_once(spark, data_root):
    plan = catalog.misbooked_transactions(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # The second parse is for values with a bracket only.
    assert 1 <= plan.lower().count("parse_json") + plan.lower().count("parsejson") <= 2


def test_daily_closing_balances_are_hashed(spark, data_root):
    plan = catalog.daily_closing_balances(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", ["colour_counts", "enrich_purchases", "backfill_purchases"])
def test_streams_call_no_processor_for_each_key(spark, data_root, tmp_path, job):
    base = os.path.join(data_root, "sf0.001")
    run = {"output": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"}
    logs = [table_pattern(base, name) for name in ("user_profiles", "user_purchases")]
    if job == "colour_counts":
        query = jobs.start_colour_counts_stream(spark, table_pattern(base, "colour_votes"), quarantine=f"{tmp_path}/bad", **run)
    elif job == "enrich_purchases":
        query = jobs.start_enrich_purchases_stream(spark, *logs, start="earliest", **run)
    else:
        query = jobs.start_backfill_purchases_stream(spark, *logs, **run)
    jobs.wait_all(query)
    assert query[0].lastProgress["numInputRows"] > 0 and query[0].lastProgress["stateOperators"] == []
