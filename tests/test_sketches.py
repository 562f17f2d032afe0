"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from keyloom.plans import catalog
from tests.helpers import duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = catalog.word_count(spark, base).count()
    (est,) = catalog.distinct_words_approx(spark, base).first()
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_words_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(catalog.word_count(spark, base).collect())
    n = sum(exact.values())
    got = dict(catalog.frequent_words_approx(spark, base).collect())
    assert {w for w, c in exact.items() if c >= n / 1000} <= set(got)
    for word, est in got.items():
        assert exact[word] >= n / 2000
        assert exact[word] <= est <= exact[word] + n / 10000


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_quantiles_rank_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    balances = sorted(r[0] for r in catalog.account_balances(spark, base).select("balance").collect())
    n = len(balances)
    got = catalog.balance_quantiles_approx(spark, base).orderBy("q").collect()
    assert [r["q"] for r in got] == [0.5, 0.9, 0.99]
    for q, value in got:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, b in enumerate(balances) if b == value]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n
    assert [r["balance"] for r in got] == sorted(r["balance"] for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_buyers_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    _, exact = duckdb_rows(
        base,
        "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT key) AS buyers FROM user_purchases "
        "WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1",
    )
    got = {r[0]: r[1] for r in catalog.daily_buyers_approx(spark, base).select(F.col("day").cast("timestamp"), "buyers").collect()}
    assert len(got) == len(exact)
    for day, buyers in exact:
        est = got[day]
        assert est >= 1 and abs(est - buyers) <= 0.05 * buyers
