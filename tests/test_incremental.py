"""Daily merges: reruns change nothing, and catching up equals merging day by day."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyloom.plans import balances, enrichment, incremental, wordcount
from keyloom.sources.records import RECORD_SCHEMA, read_records, table_path
from tests.helpers import TS, records, rows_of


def _log(spark, data_root, name):
    return read_records(spark, table_path(os.path.join(data_root, "sf0.001"), name))


def test_word_counts_rerun_is_a_no_op(spark, data_root, tmp_path):
    lines = _log(spark, data_root, "text_lines")
    store = str(tmp_path / "store")
    first = rows_of(incremental.word_count_incremental(spark, lines, store))
    assert first == rows_of(wordcount.word_count(lines))
    versions = incremental._applied(spark, store)[1]
    assert incremental.apply_days(spark, store, lines, wordcount.word_count, incremental.merge_word_counts) == 0
    assert incremental._applied(spark, store)[1] == versions
    assert rows_of(incremental.read_store(spark, store)) == first


def test_balances_day_by_day_equals_catch_up(spark, data_root, tmp_path):
    tx = _log(spark, data_root, "bank_transactions")
    days = incremental.days_of(tx)
    half = days[len(days) // 2]
    early = tx.where(F.col("ts") < F.lit(str(half)).cast("timestamp"))
    one = str(tmp_path / "one")
    incremental.account_balances_incremental(spark, early, one, days_per_version=1)
    got = incremental.account_balances_incremental(spark, tx, one, days_per_version=1)
    assert incremental._applied(spark, one)[1] == len(days)
    assert rows_of(got) == rows_of(balances.account_balances(tx))
    caught = incremental.account_balances_incremental(spark, tx, str(tmp_path / "all"))
    assert rows_of(caught) == rows_of(got)


def test_profiles_late_records_do_not_revive(spark, tmp_path):
    import datetime as dt

    def day(d, h=0):
        return dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)

    rows = [
        (1, "u1", "A", day(5)),
        (3, "u1", None, day(6)),
        (2, "u1", "old", day(7)),  # arrives late, in a later day, with an older seq
        (4, "u2", "B", day(7)),
        (5, "u2", "C", day(6, 1)),
    ]
    df = records(spark, rows)
    store = str(tmp_path / "p")
    got = incremental.profiles_upsert_merge(spark, df, store, days_per_version=1)
    assert rows_of(got) == [("u2", "C", 5)]
    assert rows_of(got) == rows_of(enrichment.current_profiles(df))


def test_records_of_a_merged_day_that_come_later_are_added(spark, tmp_path):
    import datetime as dt

    when = dt.datetime(2026, 1, 5, 8, tzinfo=dt.timezone.utc)
    store = str(tmp_path / "w")
    morning = [(1, None, "a b", when), (2, None, "a", when)]
    incremental.word_count_incremental(spark, records(spark, morning), store)
    both = records(spark, [*morning, (3, None, "a c", when + dt.timedelta(hours=9))])
    assert rows_of(incremental.word_count_incremental(spark, both, store)) == [("a", 3), ("b", 1), ("c", 1)]
    assert rows_of(incremental.word_count_incremental(spark, both, store)) == [("a", 3), ("b", 1), ("c", 1)]


def test_late_records_of_a_quiet_kafka_partition_are_added(spark, tmp_path):
    store = str(tmp_path / "w")

    def merged(*offsets):
        log = records(spark, [((offset << 16) + partition, None, word) for partition, offset, word in offsets])
        return rows_of(incremental.word_count_incremental(spark, log, store))

    first = [(0, 1_000_000, "a"), (1, 499, "b")]
    assert merged(*first) == [("a", 1), ("b", 1)]
    later = [*first, (1, 500, "b"), (2, 3, "c")]
    assert merged(*later) == merged(*later) == [("a", 1), ("b", 2), ("c", 1)]


def test_a_store_without_positions_of_partitions_goes_on(spark, tmp_path):
    store = str(tmp_path / "w")
    old = records(spark, [(1, None, "a b"), (2, None, "a")])
    incremental.merge_word_counts(None, wordcount.word_count(old)).write.parquet(f"{store}/versions/v=1")
    spark.createDataFrame([(1, "2026-01-05", 2)], incremental.APPLIED_SCHEMA).write.json(f"{store}/applied/v=1")
    both = records(spark, [(1, None, "a b"), (2, None, "a"), (3, None, "c")])
    assert rows_of(incremental.word_count_incremental(spark, both, store)) == [("a", 2), ("b", 1), ("c", 1)]


def test_a_version_without_its_log_is_merged_again(spark, tmp_path):
    lines = records(spark, [(1, None, "a b"), (2, None, "a")])
    store = str(tmp_path / "w")
    increment = wordcount.word_count(lines)
    incremental.merge_word_counts(None, increment).write.parquet(f"{store}/versions/v=1")  # stopped before its log
    assert incremental.read_store(spark, store) is None
    assert rows_of(incremental.word_count_incremental(spark, lines, store)) == [("a", 2), ("b", 1)]


def test_a_merge_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    import glob

    store = str(tmp_path / "w")

    def merged(n):
        log = records(spark, [(i, None, f"w{i}") for i in range(n)])
        return incremental.word_count_incremental(spark, log, store).count()

    assert merged(60) == 60
    first = set(glob.glob(f"{store}/versions/v=1/*/*.parquet"))
    assert merged(61) == 61
    assert len(glob.glob(f"{store}/versions/v=2/bucket=*")) == 1
    read = {f.removeprefix("file://") for f in incremental.read_store(spark, store).inputFiles()}
    assert len(read & first) == len(first) - 1


def test_each_day_of_a_merge_is_logged(spark, tmp_path):
    import datetime as dt

    def day(d):
        return dt.datetime(2026, 1, d, 23, tzinfo=dt.timezone.utc)

    lines = [(1, None, "a b", day(5)), (2, None, None, day(5)), (3, None, "a c", day(6)), (4, None, None, day(8))]
    money = [(1, "k", '{"amount":1,"time":"2026-01-05T00:00:00Z"}', day(5)), (2, "k", "x", day(5)), (3, None, "x", day(6))]
    users = [(1, "u", "A", day(5)), (5, "u", None, day(6)), (4, "u", "late", day(7)), (6, "v", "", day(7)), (7, None, "x", day(7))]
    want = [
        ("balances", 5, 2, 1, 1), ("balances", 6, 1, 0, 1),
        ("users", 5, 1, 0, 1), ("users", 6, 1, 0, 0), ("users", 7, 3, 0, 1),
        ("words", 5, 2, 1, 2), ("words", 6, 1, 0, 3), ("words", 8, 1, 1, 3),
    ]

    def run(store, *logs):
        log = incremental.daily_merge_run(spark, *(records(spark, rows) for rows in logs), str(tmp_path / store)).collect()
        return sorted((r.stored_table, r.day.day, r.records, r.errors, r.table_rows) for r in log)

    assert run("all", lines, money, users) == want
    assert run("all", lines, money, users) == want
    late = [*lines, (9, None, "d", day(5))]
    assert run("all", late, money, users) == sorted([*want, ("words", 5, 1, 0, 4)])
    # Merged one day after the other, the days do the same.
    for d in (5, 6, 7, 8):
        found = run("daily", *([r for r in rows if r[3] <= day(d)] for rows in (lines, money, users)))
    assert found == want


def test_a_merge_reads_and_parses_its_log_once(spark, tmp_path):
    good, when = '{"amount":%d,"time":"2026-01-05T00:00:00Z"}', TS
    rows = [(1, "a", good % 5, when), (2, "a", "x", when), (3, None, "x", when), (4, "b", None, when), (5, "b", good % 7, when)]
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    copies = rows + rows[:3]
    log = spark.createDataFrame(spark.sparkContext.parallelize(copies, 2).map(read), RECORD_SCHEMA)
    store = str(tmp_path / "store")
    table = incremental.account_balances_incremental(spark, log, store, log=True)
    # Once for the days and positions, once for the values.
    assert reads.value == 2 * len(copies)
    assert [r[:3] for r in rows_of(table)] == [("a", 1, 5), ("b", 1, 7)]
    assert [tuple(r)[2:] for r in incremental.merge_log(spark, store).collect()] == [(5, 1, 2)]
    assert rows_of(spark.read.parquet(f"{store}/quarantine/v=1")) == [(2, "a", "x", "not a json object")]
    assert rows_of(spark.read.parquet(f"{store}/positions/v=1")) == [("2026-01-05", n, n) for n in range(1, 6)]
