"""Results do not depend on the session time zone."""

from __future__ import annotations

import os

from keyloom.plans import balances, enrichment
from keyloom.sources.records import read_records, table_path
from tests.helpers import rows_of


def test_results_ignore_session_zone(spark, data_root):
    base = os.path.join(data_root, "odd")
    tx = read_records(spark, table_path(base, "bank_transactions"))
    buys = read_records(spark, table_path(base, "user_purchases"))
    jobs = [
        lambda: balances.account_balances(tx),
        lambda: balances.account_daily_totals(tx),
        lambda: balances.parsed_transactions(tx),
        lambda: enrichment.daily_buyers_approx(buys),
    ]
    before = [rows_of(j()) for j in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        after = [rows_of(j()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
