"""The running-aggregate queries give the reference SQL's rows when hot keys are split.

With the default thresholds no key of the test tables is hot; here tiny
thresholds make most keys hot, and a tiny broadcast bound makes the split
coarsen until its tables fit under the bound.
"""

from __future__ import annotations

import os

import pytest

from keyloom.plans import catalog
from keyloom.plans.reference_sql import by_query
from tests.helpers import duckdb_rows, rows_of

RUNNING_QUERIES = [
    "word_count_changelog",
    "account_balances_changelog",
    "late_transactions",
    "overdrawn_accounts",
    "daily_closing_balances",
    "vote_deltas",
    "colour_counts_changelog",
    "enrich_purchases_left",
    "enrich_purchases_inner",
    "unmatched_purchases",
    "enrichment_drift",
    "profile_history",
    "orphan_profile_deletes",
    "live_profiles_changelog",
]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.keyloom.rowsPerSplit", "40")
    yield
    spark.conf.unset("spark.keyloom.rowsPerSplit")
    spark.conf.unset("spark.keyloom.broadcastRows")


@pytest.mark.parametrize("broadcast_rows", ["100000", "3"])
@pytest.mark.parametrize("name", RUNNING_QUERIES)
def test_split_matches_reference_sql(spark, data_root, tiny_splits, name, broadcast_rows):
    spark.conf.set("spark.keyloom.broadcastRows", broadcast_rows)
    data_dir = os.path.join(data_root, "odd")
    got = getattr(catalog, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, by_query()[name])
    assert got.columns == cols
    assert rows_of(got) == expected
