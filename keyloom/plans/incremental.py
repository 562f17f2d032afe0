"""Stored tables maintained by merging one increment (one day) at a time.

A store is a folder.  Its table is cut into buckets by a hash of the key, and
a merge writes only the buckets that have a key of the increment:

    <store>/versions/v=<n>/bucket=<b>/   the buckets that merge n wrote
    <store>/buckets/v=<n>/               their numbers and live rows
    <store>/incoming/v=<n>/              what was merged, by key and day
    <store>/positions/v=<n>/             how far into each day and partition those merges got
    <store>/merges/v=<n>/                what each day did to the table
    <store>/quarantine/v=<n>/            the bad records of those days
    <store>/applied/v=<n>/               one file that lists the days merged into version n

The last of these files makes the merge count: a failure before it leaves only
unreferenced folders, which the retry overwrites.  Readers take each bucket
from its newest version that has such a file, so they never see half a merge.

Positions are the greatest ``seq`` of each day and partition, since offsets of
a Kafka topic rise only within a partition.  Records of that day that arrive
later are merged by the next run, and a rerun without new records is a no-op.
Increments are the UTC days of the records' arrival time ``ts``, read with a
pushed-down time range.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyloom.functions.instants import millis_to_instant_text, utc_date
from keyloom.operators.tables import latest_by_key
from keyloom.plans import balances, wordcount
from keyloom.session import setting
from keyloom.streaming.position import partition_of

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


APPLIED_SCHEMA = "version long, increment string, through long"
POSITIONS_SCHEMA = "increment string, partition long, through long, v long"
BUCKETS_SCHEMA = "version long, buckets int, bucket int, rows long"
MERGES_SCHEMA = "version long, day date, records long, errors long, table_rows long"
#: Buckets of a new store, unless ``spark.keyloom.storeBuckets`` says otherwise; a store keeps its number.
BUCKETS = 16


def applied_increments(spark: SparkSession, store: str) -> DataFrame | None:
    """The log ``(version, increment, through)`` of applied increments, or None if empty."""
    try:
        return spark.read.schema(APPLIED_SCHEMA).option("recursiveFileLookup", True).json(f"{store}/applied")
    except AnalysisException:
        return None


def _applied(spark: SparkSession, store: str) -> tuple[dict[str, int], int]:
    """How far each increment is applied, and the newest version (a few rows per merge, a small log)."""
    log = applied_increments(spark, store)
    if log is None:
        return {}, 0
    through: dict[str, int] = {}
    version = 0
    for row in log.collect():
        through[row["increment"]] = max(row["through"], through.get(row["increment"], row["through"]))
        version = max(version, row["version"])
    return through, version


def _day() -> Column:
    return utc_date(F.col("ts")).cast("string")


def not_applied(spark: SparkSession, store: str, records: DataFrame) -> DataFrame:
    """The records behind the applied position of their day and partition."""
    log = applied_increments(spark, store)
    if log is None:
        return records
    try:
        by_partition = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{store}/positions")
    except AnalysisException:
        by_partition = spark.createDataFrame([], POSITIONS_SCHEMA)
    merges = log.select(F.col("version").alias("v")).distinct()
    # A version from before partitions had positions has one for each whole day.
    for_all = log.withColumnRenamed("version", "v").join(by_partition.select("v").distinct(), "v", "left_anti")
    positions = by_partition.join(merges, "v", "left_semi").select("increment", "partition", "through")
    positions = positions.union(for_all.select("increment", F.lit(None).cast("long"), "through"))
    positions = positions.groupBy("increment", "partition").agg(F.max("through").alias("through"))
    own = positions.where("partition IS NOT NULL").select(F.col("increment").alias("_day"), F.col("partition").alias("_part"), F.col("through").alias("_own"))
    whole = positions.where("partition IS NULL").select(F.col("increment").alias("_all_day"), F.col("through").alias("_all"))
    joined = records.join(own, (_day() == F.col("_day")) & (partition_of() == F.col("_part")), "left")
    joined = joined.join(F.broadcast(whole), _day() == F.col("_all_day"), "left")
    through = F.greatest("_own", "_all")
    return joined.where(through.isNull() | (F.col("seq") > through)).select(records.columns)


def _bucket_versions(spark: SparkSession, store: str, version: int) -> dict[int, tuple[int, int, int]]:
    """``(version, rows, number of buckets)`` of each bucket, from the merges up to ``version`` (one small row each)."""
    try:
        log = spark.read.schema(BUCKETS_SCHEMA).option("recursiveFileLookup", True).json(f"{store}/buckets")
    except AnalysisException:
        return {}
    newest = latest_by_key(log.where(F.col("version") <= version), ["bucket"], "version", ["version", "rows", "buckets"])
    return {r["bucket"]: (r["version"], r["rows"], r["buckets"]) for r in newest.collect()}


def _read_buckets(spark: SparkSession, store: str, versions: dict[int, int]) -> DataFrame | None:
    if not versions:
        return None
    paths = [f"{store}/versions/v={v}/bucket={bucket}" for bucket, v in sorted(versions.items())]
    return spark.read.parquet(*paths)


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored table as of the newest applied increment (None before the first)."""
    version = _applied(spark, store)[1]
    if not version:
        return None
    buckets = _bucket_versions(spark, store, version)
    if not buckets:  # written before tables had buckets
        return spark.read.parquet(f"{store}/versions/v={version}")
    return _read_buckets(spark, store, {b: v for b, (v, _, _) in buckets.items()})


def merge_log(spark: SparkSession, store: str) -> DataFrame:
    """What each merged day did: ``(version, day, records, errors, table_rows)``."""
    log = spark.read.schema(MERGES_SCHEMA).option("recursiveFileLookup", True).json(f"{store}/merges")
    return log.where(F.col("version") <= _applied(spark, store)[1])


def rows_added(current: DataFrame | None, incoming: DataFrame, live: Column) -> DataFrame:
    """By how many live rows each day changes the table: ``(day, added)``.

    A key's row after a day is that with the greatest ``seq`` so far, if the
    table has one.  Days may be merged together: each still counts by itself.
    """
    key = incoming.columns[0]
    order = F.col("seq") if "seq" in incoming.columns else F.lit(0)
    changes = incoming.select("day", key, F.struct(order.alias("seq"), live.alias("live")).alias("row"))
    if current is not None:
        before = current.select(F.lit(None).cast("date").alias("day"), key, F.struct(order.alias("seq"), live.alias("live")).alias("row"))
        changes = changes.unionByName(before)
    by_day = Window.partitionBy(key).orderBy("day")
    known = changes.withColumn("now", F.max("row").over(by_day)["live"].cast("int"))
    steps = known.select("day", (F.col("now") - F.coalesce(F.lag("now").over(by_day), F.lit(0))).alias("step"))
    return steps.where("day IS NOT NULL").groupBy("day").agg(F.sum("step").alias("added"))


def apply_increments(
    spark: SparkSession,
    store: str,
    through: dict[str, int],
    positions: DataFrame,
    increment: DataFrame,
    merge: Merge,
    quarantine: DataFrame | None = None,
    records: DataFrame | None = None,
    live: Column | None = None,
) -> None:
    """Merge the aggregate of one or more increments into the store as one new version.

    ``through`` names the increments and the greatest ``seq`` of each, and
    ``positions`` has that for each partition.  ``increment`` is the aggregate
    of records that are not applied yet, see :func:`not_applied`; its first
    column is the table's key.  The merge functions here are associative, so
    merging several pending increments at once gives the table that merging
    them one by one would.

    With ``records (day, records)``, how many came on each day, and a ``day``
    in the increment and the quarantine, each day's effect is logged.  Rows of
    the table for which ``live`` is false are markers and do not count.
    """
    last = _applied(spark, store)[1]
    version = last + 1
    held = _bucket_versions(spark, store, last)
    count = next(iter(held.values()))[2] if held else setting(spark, "storeBuckets", BUCKETS)
    live = F.lit(True) if live is None else live
    bucket = F.pmod(F.xxhash64(increment.columns[0]), F.lit(count)).cast("int").alias("bucket")

    positions.write.mode("overwrite").parquet(f"{store}/positions/v={version}")
    if quarantine is not None:
        quarantine.drop("day").write.mode("overwrite").parquet(f"{store}/quarantine/v={version}")
    increment.select("*", bucket).write.mode("overwrite").parquet(f"{store}/incoming/v={version}")
    incoming = spark.read.parquet(f"{store}/incoming/v={version}")
    touched = {r["bucket"] for r in incoming.select("bucket").distinct().collect()}
    incoming = incoming.drop("bucket")
    if last and not held:
        current = read_store(spark, store)
    else:
        current = _read_buckets(spark, store, {b: v for b, (v, _, _) in held.items() if b in touched})

    merged = merge(current, incoming.drop("day"))
    # Rebalancing gives each bucket a file, and a large one several.
    merged.select("*", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/versions/v={version}")
    if touched or current is not None:
        written = spark.read.parquet(f"{store}/versions/v={version}").groupBy("bucket").agg(F.count_if(live).alias("rows"))
        sizes = written.select(F.lit(version).alias("version"), F.lit(count).alias("buckets"), "bucket", "rows")
        sizes.coalesce(1).write.mode("overwrite").json(f"{store}/buckets/v={version}")
    if records is not None and "day" in incoming.columns:
        before = sum(rows for _, rows, _ in held.values()) if held or current is None else current.where(live).count()
        days = records.withColumn("errors", F.lit(0))
        if quarantine is not None:
            bad = quarantine.groupBy("day").agg(F.count_distinct("seq").alias("bad"))
            days = records.join(bad, "day", "left").select("day", "records", F.coalesce("bad", F.lit(0)).alias("errors"))
        days = days.join(rows_added(current, incoming, live), "day", "left")
        total = F.lit(before) + F.sum(F.coalesce("added", F.lit(0))).over(Window.orderBy("day"))  # one row for each day
        effect = days.select(F.lit(version).alias("version"), "day", "records", "errors", total.alias("table_rows"))
        effect.coalesce(1).write.mode("overwrite").json(f"{store}/merges/v={version}")
    log = spark.createDataFrame([(version, i, seq) for i, seq in through.items()], APPLIED_SCHEMA)
    log.coalesce(1).write.mode("overwrite").json(f"{store}/applied/v={version}")


def days_of(records: DataFrame) -> list[datetime.date]:
    """The UTC days present in a log, in order (one small row per day)."""
    return [r[0] for r in records.select(utc_date(F.col("ts")).alias("d")).distinct().orderBy("d").collect()]


def days_slice(records: DataFrame, days: list[datetime.date]) -> DataFrame:
    """The records that arrived (UTC) on one of ``days``; the time range pushes down to the scan."""
    first = datetime.datetime(days[0].year, days[0].month, days[0].day, tzinfo=datetime.timezone.utc)
    last = datetime.datetime(days[-1].year, days[-1].month, days[-1].day, tzinfo=datetime.timezone.utc)
    in_range = (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last + datetime.timedelta(days=1)))
    return records.where(in_range & utc_date(F.col("ts")).isin(*days))


def apply_days(
    spark: SparkSession,
    store: str,
    records: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Merge,
    errors: Callable[..., DataFrame] | None = None,
    days_per_version: int | None = None,
    live: Column | None = None,
    log: bool = False,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Apply every record not yet applied, by day and in date order.

    A daily run finds one pending day.  After an outage several are pending;
    by default they are merged together in one new version (one job instead
    of one per day), otherwise ``days_per_version`` at a time.
    With ``log`` each day's effect is kept, see :func:`merge_log`.  ``parse``
    is an expensive step that ``aggregate`` and ``errors`` share; what several
    jobs read waits on the executors' disks.  Returns how many days were merged.
    """
    records = not_applied(spark, store, records)
    arrived = records.select(utc_date(F.col("ts")).alias("day"), "seq")
    with ExitStack() as stack:
        arrived = _kept(arrived.distinct() if log else arrived, stack)
        found = arrived.groupBy("day").agg(F.max("seq").alias("through")).orderBy("day").collect()
        size = days_per_version or max(len(found), 1)
        for group in [found[i : i + size] for i in range(0, len(found), size)]:
            days = [r["day"] for r in group]
            through = {r["day"].isoformat(): r["through"] for r in group}
            here = arrived.where(F.col("day").isin(*days))
            by_partition = here.groupBy("day", partition_of().alias("partition")).agg(F.max("seq").alias("through"))
            positions = by_partition.select(F.col("day").cast("string").alias("increment"), "partition", "through")
            seen = here.groupBy("day").agg(F.count(F.lit(1)).alias("records")) if log else None
            with ExitStack() as used:
                part = days_slice(records, days).withColumn("day", utc_date(F.col("ts")))
                part = _kept(parse(part), used) if parse is not None else part
                bad = _kept(errors(part, carry=["day"]), used) if errors is not None else None
                apply_increments(spark, store, through, positions, aggregate(part), merge, bad, seen, live)
    return len(found)


def _kept(frame: DataFrame, stack: ExitStack) -> DataFrame:
    """The frame, computed once and kept on the executors' disks until ``stack`` closes."""
    stack.callback(frame.persist(StorageLevel.DISK_ONLY).unpersist)
    return frame


# Word counts.


def _daily_words(records: DataFrame) -> DataFrame:
    tokens = wordcount.line_tokens(records, carry=["ts"])
    return tokens.groupBy(F.col("token").alias("word"), utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("count"))


def merge_word_counts(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Add counts of known words, insert new words."""
    both = increment if current is None else current.unionByName(increment)
    return both.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def word_count_incremental(
    spark: SparkSession, lines: DataFrame, store: str, days_per_version: int | None = None, log: bool = False
) -> DataFrame:
    """Bring the stored word table up to date with every pending day of lines, and return it."""
    apply_days(spark, store, lines, _daily_words, merge_word_counts, wordcount.null_lines, days_per_version, log=log)
    return read_store(spark, store).select("word", "count")


# Account balances.


def _balance_increment(records: DataFrame) -> DataFrame:
    return (
        balances.dated_transactions(records)
        .groupBy("account", "day")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("balance"), F.max("time_ms").alias("ms"))
    )


def merge_balances(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Add counts and balances per account, keep the greater time; insert new accounts."""
    both = increment if current is None else current.unionByName(increment)
    return both.groupBy("account").agg(
        F.sum("count").cast("long").alias("count"),
        F.sum("balance").cast("long").alias("balance"),
        F.greatest(F.max("ms"), F.lit(0)).alias("ms"),
    )


def account_balances_incremental(
    spark: SparkSession, transactions: DataFrame, store: str, days_per_version: int | None = None, log: bool = False
) -> DataFrame:
    """Bring the stored balance table up to date with every pending day, and return it."""
    errors, parse = balances.rejected_transactions, balances.with_verdicts
    apply_days(spark, store, transactions, _balance_increment, merge_balances, errors, days_per_version, log=log, parse=parse)
    table = read_store(spark, store)
    return table.select("account", "count", "balance", millis_to_instant_text(F.col("ms")).alias("time"))


# Profiles.


def _profile_increment(records: DataFrame) -> DataFrame:
    keyed = records.where(F.col("key").isNotNull()).withColumn("day", utc_date(F.col("ts")))
    return latest_by_key(keyed, ["key", "day"], "seq", ["value", "seq"]).select(
        F.col("key").alias("user"), F.col("value").alias("profile"), "seq", "day"
    )


def merge_profiles(current: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Upsert or delete users; the record with the greater ``seq`` wins.

    Deletes stay in the store as markers, so that a late, older upsert in a
    later increment cannot bring a deleted user back.
    """
    both = increment if current is None else current.unionByName(increment)
    return latest_by_key(both, ["user"], "seq", ["profile", "seq"])


def profiles_upsert_merge(
    spark: SparkSession, profiles: DataFrame, store: str, days_per_version: int | None = None, log: bool = False
) -> DataFrame:
    """Bring the stored user table up to date with every pending day of changes; return live users."""
    live = F.col("profile").isNotNull()
    apply_days(spark, store, profiles, _profile_increment, merge_profiles, days_per_version=days_per_version, live=live, log=log)
    return read_store(spark, store).where(live).select("user", "profile", "seq")


# The scheduled run.


def daily_merge_run(spark: SparkSession, lines: DataFrame, transactions: DataFrame, profiles: DataFrame, store: str) -> DataFrame:
    """Merge every pending day into the stored word, balance and user tables under ``store``.

    Returns the log of all merges so far, one row for each day and table:
    ``(day, stored_table, records, errors, table_rows)``.  A day has another row
    for records that were merged later.
    """
    runs = {"words": (word_count_incremental, lines), "balances": (account_balances_incremental, transactions), "users": (profiles_upsert_merge, profiles)}
    log = None
    for name, (run, records) in runs.items():
        run(spark, records, f"{store.rstrip('/')}/{name}", log=True)
        done = merge_log(spark, f"{store.rstrip('/')}/{name}").select("day", F.lit(name).alias("stored_table"), "records", "errors", "table_rows")
        log = done if log is None else log.unionByName(done)
    return log
