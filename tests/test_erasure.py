"""Erasing deleted users from stored outputs."""

from __future__ import annotations

import glob
import os

from keyloom.plans import enrichment, erasure
from tests.helpers import records, rows_of


def _files(folder):
    return {(p, os.path.getmtime(p)) for p in glob.glob(f"{folder}/*/*.parquet")}


def test_only_micro_batches_of_deleted_users_are_written_again(spark, tmp_path):
    profiles = records(spark, [(1, "a", "A"), (2, "b", "B, UserInfo = [x"), (3, "c", ""), (6, "b", None), (8, "b", "B2"), (9, None, None)])
    bought = [(4, "a", "x"), (5, "b", " y, UserInfo = [z]"), (7, "b", "y"), (10, "b", "later"), (11, "c", "q"), (12, "d", "q")]
    purchases = records(spark, bought)
    inner, left = enrichment.enrich_as_of(enrichment.profiles_at_purchase(profiles, purchases))
    for name, rows in (("inner", inner), ("left", left)):
        rows.selectExpr("*", "CAST(seq DIV 2 AS long) AS batch_id").write.partitionBy("batch_id").parquet(str(tmp_path / name))
    before = {name: _files(tmp_path / name) for name in ("inner", "left")}
    untouched = spark.read.parquet(str(tmp_path / "left")).where("key <> 'b' OR seq > 6")
    expected = [*rows_of(untouched.select("seq", "key", "value")), (5, "b", "Purchase= y, UserInfo = [z],UserInfo=null")]

    # Position 5 shares its micro-batch with 4 in both outputs.
    assert erasure.erase_deleted_profiles(spark, str(tmp_path), profiles, purchases) == (1, 1)
    assert rows_of(spark.read.parquet(str(tmp_path / "left")).select("seq", "key", "value")) == sorted(expected, key=repr)
    assert [r[0] for r in rows_of(spark.read.parquet(str(tmp_path / "inner")).select("seq"))] == [10, 11, 4]
    after = {name: _files(tmp_path / name) for name in ("inner", "left")}
    for name in after:
        assert {f for f in before[name] if "batch_id=2" not in f[0]} == {f for f in after[name] if "batch_id=2" not in f[0]}
    assert erasure.erase_deleted_profiles(spark, str(tmp_path), profiles, purchases) == (0, 0)
    assert after == {name: _files(tmp_path / name) for name in ("inner", "left")}

    # A micro-batch of which nothing is left holds no old file either.
    everyone = profiles.unionByName(records(spark, [(20, k, None) for k in "abc"]))
    assert erasure.erase_deleted_profiles(spark, str(tmp_path), everyone, purchases) == (2, 2)
    assert spark.read.parquet(str(tmp_path / "inner")).count() == 0
    assert spark.read.parquet(str(tmp_path / "left")).where("value NOT LIKE '%UserInfo=null'").count() == 0
