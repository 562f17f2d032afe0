"""Running aggregates: splitting hot keys gives the same rows as not splitting."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from keyloom.operators.running import Running, _hot_keys, running_by_key, split_hot_keys
from keyloom.plans import enrichment
from tests.helpers import records, rows_of


def _brute(pdf: pd.DataFrame, inclusive: bool) -> list[tuple]:
    out = []
    for _, grp in pdf.sort_values(["k", "seq"]).groupby("k", sort=False):
        total, best, last = 0, None, None
        for row in grp.itertuples(index=False):
            if inclusive:
                total += row.v
                best = row.v if best is None else max(best, row.v)
                last = row.v
                out.append((row.k, row.seq, row.v, total, best, last))
            else:
                out.append((row.k, row.seq, row.v, total if best is not None else None, best, last))
                total += row.v
                best = row.v if best is None else max(best, row.v)
                last = row.v
    return sorted(out, key=repr)


def test_split_equals_brute_force(spark):
    rng = random.Random(3)
    # One key holds about a third of all rows; the rest are spread thin.
    rows = []
    for seq in range(3000):
        k = "hot" if rng.random() < 0.34 else f"k{rng.randrange(40)}"
        rows.append((k, seq * 7 + rng.randrange(5), rng.randrange(-50, 100)))
    pdf = pd.DataFrame(rows, columns=["k", "seq", "v"]).drop_duplicates("seq")
    df = spark.createDataFrame(pdf).repartition(5)
    aggs = [
        Running("total", "sum", F.col("v").cast("long")),
        Running("best", "max", F.col("v")),
        Running("last", "last", F.col("v")),
    ]
    for inclusive in (True, False):
        for split in (10_000, 97, 13):
            got = running_by_key(df, ["k"], "seq", aggs, inclusive=inclusive, rows_per_split=split)
            assert rows_of(got.select("k", "seq", "v", "total", "best", "last")) == _brute(pdf, inclusive), (
                inclusive,
                split,
            )


def test_copies_dropped_inside_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("a", 2, 1), ("b", 1, 2)], "k string, seq long, v long")
    got = running_by_key(df, ["k"], "seq", [Running("t", "sum", F.col("v"))], rows_per_split=1, distinct=True)
    assert rows_of(got.select("k", "seq", "t")) == [("a", 1, 5), ("a", 2, 6), ("b", 1, 2)]


def test_plan_has_no_python_and_no_nested_loop(spark):
    df = spark.range(100).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("k"), F.lit(1).alias("v"))
    got = running_by_key(df, ["k"], "seq", [Running("t", "sum", F.col("v"))], rows_per_split=10)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan


def test_hot_group_of_copies_is_combined_before_the_shuffle(spark):
    rows = [(7, "a", 1)] * 5000 + [(i, "a", 1) for i in range(8, 40)] + [(i, "b", 2) for i in range(10)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(6)
    got = running_by_key(df, ["k"], "seq", [Running("t", "sum", F.col("v"))], rows_per_split=8, distinct=True)
    by_key = {}
    for k, seq, t in rows_of(got.select("k", "seq", "t")):
        by_key.setdefault(k, []).append((seq, t))
    assert sorted(by_key["a"]) == [(s, i + 1) for i, s in enumerate([7, *range(8, 40)])]
    # The distinct runs as a partial aggregate in each task and a final one after its shuffle.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("functions=[]") >= 2, "copies must be combined before the first shuffle"


def test_a_late_burst_is_split_by_rows(spark):
    rows_per_split = 1000
    burst = spark.range(20_000).select((F.col("id") + 10**9).alias("seq"))
    df = spark.range(1).select(F.col("id").alias("seq")).unionByName(burst).select(F.lit("hot").alias("k"), "seq")
    hot = _hot_keys(df, ["k"], "seq", rows_per_split)
    split = split_hot_keys(df, hot, 21, ["k"], "seq", df, rows_per_split)
    sizes = [r["count"] for r in split.groupBy("_bucket").count().collect()]
    assert sum(sizes) == 20_001 and max(sizes) <= 2 * rows_per_split


def test_joins_with_an_aggregated_table_split_a_hot_key(spark):
    small = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    profiles = records(spark, [(i, f"u{i}", f"First=A{i}") for i in range(200)])
    bought = spark.range(200, 40_200).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, "u1").otherwise(F.concat(F.lit("u"), F.col("id") % 200)).alias("key"), F.lit("map").alias("value")
    )
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        got = enrichment.enrich_purchases_snapshot_left(profiles, bought.repartition(8))
        assert len(got.collect()) == 40_000
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
