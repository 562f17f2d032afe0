"""Purchase enrichment as of arrival, snapshot lookups and profile history."""

from __future__ import annotations

from keyloom.plans import enrichment
from tests.helpers import records, rows_of

PROFILES = [(1, "u1", "A"), (4, "u1", "B"), (7, "u3", "C"), (9, "u3", None), (10, "u4", "D"), (11, "u4", None)]
PURCHASES = [(2, "u1", "p1"), (3, "u2", "p2"), (5, "u1", "p3"), (6, "u3", "p4"), (8, "u3", "p5"), (12, "u4", "p6")]


def test_as_of_outputs(spark):
    p, q = records(spark, PROFILES), records(spark, PURCHASES)
    assert rows_of(enrichment.enrich_purchases_inner(p, q)) == [
        (2, "u1", "Purchase=p1, UserInfo = [A]"),
        (5, "u1", "Purchase=p3, UserInfo = [B]"),
        (8, "u3", "Purchase=p5, UserInfo = [C]"),
    ]
    assert rows_of(enrichment.enrich_purchases_left(p, q)) == [
        (12, "u4", "Purchase=p6,UserInfo=null"),
        (2, "u1", "Purchase= p1, UserInfo = [A]"),
        (3, "u2", "Purchase=p2,UserInfo=null"),
        (5, "u1", "Purchase= p3, UserInfo = [B]"),
        (6, "u3", "Purchase=p4,UserInfo=null"),
        (8, "u3", "Purchase= p5, UserInfo = [C]"),
    ]


def test_as_of_with_split_hot_user(spark):
    profiles = [(s, "hot", f"v{s}") for s in range(0, 400, 4)] + [(401, "hot", None)]
    purchases = [(s, "hot", f"p{s}") for s in range(1, 404, 2)]
    p, q = records(spark, profiles), records(spark, purchases)
    want = {}
    for s, _, v in purchases:
        prior = [r for r in profiles if r[0] <= s]
        prof = prior[-1][2] if prior else None
        want[s] = f"Purchase= {v}, UserInfo = [{prof}]" if prof is not None else f"Purchase={v},UserInfo=null"
    for split in (None, 7):
        got = enrichment.enrich_left_as_of(
            enrichment.purchase_facts(q), enrichment.profile_changes(p).withColumnRenamed("value", "profile"),
            rows_per_split=split,
        )
        assert {r[0]: r[2] for r in rows_of(got)} == want


def test_snapshot_and_drift(spark):
    p, q = records(spark, PROFILES), records(spark, PURCHASES)
    assert rows_of(enrichment.current_profiles(p)) == [("u1", "B", 4)]
    assert rows_of(enrichment.enrich_purchases_snapshot_inner(p, q)) == [
        (2, "u1", "Purchase=p1, UserInfo = [B]"),
        (5, "u1", "Purchase=p3, UserInfo = [B]"),
    ]
    assert rows_of(enrichment.enrichment_drift(p, q)) == [(2, "u1", "A", "B"), (8, "u3", "C", None)]
    assert rows_of(enrichment.unmatched_purchases(p, q)) == [
        (12, "u4", "p6", "deleted"),
        (3, "u2", "p2", "no profile"),
        (6, "u3", "p4", "no profile"),
    ]


def test_history_orphans_and_live_count(spark):
    rows = PROFILES + [(13, "u5", None), (14, "u1", None), (15, "u1", None), (16, "u1", "")]
    p = records(spark, rows)
    hist = rows_of(enrichment.profile_history(p))
    assert ("u1", "A", 1, 4) in hist and ("u1", "", 16, None) in hist and ("u3", "C", 7, 9) in hist
    assert rows_of(enrichment.orphan_profile_deletes(p)) == [(13, "u5"), (15, "u1")]
    for split in (None, 3):
        got = dict(rows_of(enrichment.live_profiles_changelog(p, rows_per_split=split)))
        assert [got[s] for s in sorted(got)] == [1, 1, 2, 1, 2, 1, 1, 0, 0, 1]
    compacted = rows_of(enrichment.compacted_profile_log(p).select("seq", "key", "value"))
    assert compacted == [(11, "u4", None), (13, "u5", None), (16, "u1", ""), (9, "u3", None)]


def test_purchases_count_under_the_buyers_last_valid_colour(spark):
    votes = records(spark, [(1, None, "ann,red"), (2, None, "ann,blue"), (3, None, "ann,Red"), (4, None, "bob,blue,x"), (5, None, None)])
    bought = records(spark, [(1, "ann", "map"), (1, "ann", "map"), (2, "ann", "cup"), (3, "bob", ""), (4, "eve", "pen"), (5, None, "hat"), (6, "eve", None)])
    assert rows_of(enrichment.purchases_by_colour(votes, bought)) == [("blue", 3, 2), ("none", 1, 1)]
