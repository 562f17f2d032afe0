"""Account balances folded from JSON transactions.

A transaction record is keyed by its account; the JSON ``name`` is never
read.  Records with a null key or value are skipped.  Values that break the
rules of :mod:`keyloom.functions.transactions` are errors: they are skipped
by every balance and reported with their reason by
:func:`rejected_transactions`.  Each account starts from count 0, balance 0
and time epoch 0; the time kept is the greatest transaction time seen, so a
late record leaves it unchanged.  Records carry no transaction id, so a
transaction sent twice under two positions counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.instants import millis_to_instant_text, millis_to_utc_date, utc_date
from keyloom.functions.transactions import with_parsed_transaction
from keyloom.operators.running import Running, running_by_key
from keyloom.operators.sketches import quantiles
from keyloom.sources.records import distinct_records


def with_verdicts(records: DataFrame) -> DataFrame:
    """The keyed records as the parse finds them: ``(seq, account, day, reason, amount, time_ms, bad_value)``.

    ``day`` is the UTC day of arrival, and the value text rides along only for
    rejected records.  Copies remain.  :func:`dated_transactions` and
    :func:`rejected_transactions` take this in place of the raw log, so that a
    job that needs both can persist it and parse each value once.
    """
    kept = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    parsed = with_parsed_transaction(kept.select("seq", F.col("key").alias("account"), "value", utc_date(F.col("ts")).alias("day")))
    bad_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("bad_value")
    return parsed.select("seq", "account", "day", "reason", "amount", "time_ms", bad_value)


def _has_verdicts(records: DataFrame) -> bool:
    return "bad_value" in records.columns


def parsed_transactions(records: DataFrame) -> DataFrame:
    """One row per valid record: ``(seq, account, amount, time_ms)``."""
    return _valid(records)


def dated_transactions(records: DataFrame) -> DataFrame:
    """As :func:`parsed_transactions`, with the UTC ``day`` on which each record arrived."""
    if _has_verdicts(records):
        return _single(records, ["amount", "time_ms", "day"])
    return _valid(records, day=utc_date(F.col("ts")))


def _valid(records: DataFrame, **carry: Column) -> DataFrame:
    """``(seq, account, amount, time_ms)`` of every valid record, and the fixed-width columns ``carry``."""
    kept = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    parsed = with_parsed_transaction(kept.select("seq", F.col("key").alias("account"), "value", *[c.alias(n) for n, c in carry.items()]))
    return _single(parsed, ["amount", "time_ms", *carry])


def _single(parsed: DataFrame, names: list[str]) -> DataFrame:
    """The valid records of a parsed log, each once: ``(seq, account)`` and the fixed-width columns ``names``.

    Copies are combined by aggregates of numbers and dates only, so Spark
    hashes them and never sorts the log.  The check of the error mark comes
    after that, where it cannot be pushed into the parse.
    """
    marked = parsed.withColumn("_bad", F.col("reason").isNotNull().cast("int"))
    single = marked.groupBy("seq", "account").agg(*[F.max(n).alias(n) for n in names], F.max("_bad").alias("_bad"))
    return single.where(F.col("_bad") == 0).select("seq", "account", *names)


def misbooked_transactions(records: DataFrame) -> DataFrame:
    """Money booked under another account than its transaction names.

    Returns ``(account, wrong_count, wrong_total, missing_count, missing_total)``
    for every account that such transactions are booked under or name.  An
    account's balance less its wrong total plus its missing total is right.
    Records without a key are booked nowhere; those without a text name, like
    all that the balance job rejects, are left out.

    Only misbooked records leave the parse, through a generator: a filter
    would be pushed into the parse and repeat it.  Copies are removed from
    those few.
    """
    parsed = with_parsed_transaction(records.where(F.col("value").isNotNull()).select("seq", "key", "value"), texts=("name",))
    misbooked = F.col("reason").isNull() & F.col("name").isNotNull() & ~F.col("key").eqNullSafe(F.col("name"))
    wrong = parsed.select(F.inline(F.when(misbooked, F.array(F.struct("seq", "key", "name", "amount"))))).distinct()
    sides = F.array(F.struct(F.col("key").alias("account"), F.lit(True).alias("booked")), F.struct(F.col("name").alias("account"), F.lit(False).alias("booked")))
    each = wrong.select("amount", F.inline(sides)).where(F.col("account").isNotNull())

    def sums(name: str, side: Column) -> list[Column]:
        total = F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast("long")
        return [F.count_if(side).alias(f"{name}_count"), total.alias(f"{name}_total")]

    return each.groupBy("account").agg(*sums("wrong", F.col("booked")), *sums("missing", ~F.col("booked")))


def rejected_transactions(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The quarantine: ``(seq, account, value, reason)`` of every error record, and its columns ``carry``.

    Only error records leave the parse, through a generator: a filter would be
    pushed into the parse and repeat it.  Copies are removed from those few.
    """
    parsed = records if _has_verdicts(records) else with_verdicts(records)
    row = F.struct("seq", "account", F.col("bad_value").alias("value"), "reason", *carry)
    return parsed.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(row)))).dropDuplicates(["seq"])


def fold_balances(transactions: DataFrame) -> DataFrame:
    """``(account, count, balance, time)`` from one row per valid transaction.

    A single aggregate: Spark folds each task's rows per account before the
    shuffle, so a hot account costs no more than a cold one.
    """
    folded = transactions.groupBy("account").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        F.max("time_ms").alias("_ms"),
    )
    return folded.select(
        "account", "count", "balance", millis_to_instant_text(F.greatest(F.col("_ms"), F.lit(0))).alias("time")
    )


def _sizing(records: DataFrame) -> DataFrame:
    """Keys and positions of the raw log, for sizing accounts without parsing JSON."""
    return records.select(F.col("key").alias("account"), "seq")


def balance_changelog(
    transactions: DataFrame,
    distinct: bool = False,
    rows_per_split: int | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """``(seq, account, count, balance, time)`` after every valid transaction, in seq order.

    With ``distinct``, rows sharing a ``seq`` are copies of one record.
    ``sizing`` optionally gives ``(account, seq)`` rows to size accounts from.
    """
    running = running_by_key(
        transactions,
        ["account"],
        "seq",
        [
            Running("count", "sum", F.lit(1).cast("long")),
            Running("balance", "sum", F.col("amount").cast("long")),
            Running("_ms", "max", F.col("time_ms")),
        ],
        rows_per_split=rows_per_split,
        distinct=distinct,
        sizing=sizing,
    )
    return running.select(
        "seq",
        "account",
        "count",
        "balance",
        millis_to_instant_text(F.greatest(F.col("_ms"), F.lit(0))).alias("time"),
    )


def account_balances(records: DataFrame) -> DataFrame:
    """The balance table: ``(account, count, balance, time)``."""
    return fold_balances(parsed_transactions(records))


def account_balances_changelog(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Each account's count, balance and time after every valid transaction."""
    return balance_changelog(parsed_transactions(records), rows_per_split=rows_per_split, sizing=_sizing(records))


def to_keyed_json(balances: DataFrame) -> DataFrame:
    """Balances as keyed JSON text ``{"count":C,"balance":B,"time":"T"}``."""
    return balances.select(
        F.col("account").alias("key"), F.to_json(F.struct("count", "balance", "time")).alias("value")
    )


def account_balances_json(records: DataFrame) -> DataFrame:
    """The balance table published as keyed JSON records."""
    return to_keyed_json(account_balances(records))


def balances_as_of(records: DataFrame, at_seq: int) -> DataFrame:
    """The balance table over the records with ``seq <= at_seq``."""
    return account_balances(records.where(F.col("seq") <= F.lit(at_seq)))


def account_daily_totals(records: DataFrame) -> DataFrame:
    """``(account, day, count, total)`` per UTC day of each transaction's own time."""
    return (
        parsed_transactions(records)
        .groupBy("account", millis_to_utc_date(F.col("time_ms")).alias("day"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("total"))
    )


def top_accounts_by_balance(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest balance, ``(rank, account, balance)``."""
    top = account_balances(records).orderBy(F.col("balance").desc(), F.col("account").asc()).limit(n)
    ranked = Window.orderBy(F.col("balance").desc(), F.col("account").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "account", "balance")


def overdrawn_accounts(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Accounts whose running balance fell below zero: ``(account, first_seq, min_balance)``."""
    running = running_by_key(
        parsed_transactions(records),
        ["account"],
        "seq",
        [Running("balance", "sum", F.col("amount").cast("long"))],
        rows_per_split=rows_per_split,
        sizing=_sizing(records),
    )
    return (
        running.where(F.col("balance") < 0)
        .groupBy("account")
        .agg(F.min("seq").alias("first_seq"), F.min("balance").alias("min_balance"))
    )


def balance_quantiles_approx(records: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of final balances, rank error at most 0.01% of accounts."""
    return quantiles(account_balances(records), "balance", list(qs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("balance")
    )


def late_transactions(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Valid records older than a time their account already saw: ``(seq, account, time_ms, behind_ms)``."""
    running = running_by_key(
        parsed_transactions(records),
        ["account"],
        "seq",
        [Running("_seen", "max", F.col("time_ms"))],
        inclusive=False,
        rows_per_split=rows_per_split,
        sizing=_sizing(records),
    )
    return running.where(F.col("_seen") > F.col("time_ms")).select(
        "seq", "account", "time_ms", (F.col("_seen") - F.col("time_ms")).alias("behind_ms")
    )


def repeated_transactions(records: DataFrame) -> DataFrame:
    """Records whose exact key and value text arrived before: ``(seq, account, first_seq)``.

    Copies of one record are combined before any shuffle; the first position
    of each (key, value) is a partial aggregate.  It is shuffled once more for
    the join back, so that adaptive execution can split a hot (key, value).
    """
    kept = distinct_records(
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("seq", "key", "value")
    )
    first = kept.groupBy("key", "value").agg(F.min("seq").alias("first_seq"))
    repeats = kept.join(first.hint("rebalance"), on=["key", "value"]).where(F.col("seq") > F.col("first_seq"))
    return repeats.select("seq", F.col("key").alias("account"), "first_seq")


def daily_closing_balances(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Each account's count, balance and time at the close of every UTC day it had a transaction.

    ``(account, day, count, balance, time)``, where ``day`` is the UTC date of
    arrival (``ts``) and the values are those after the day's last valid
    transaction by ``seq``, as a daily statement shows them.  The running
    values come from the changelog.  The close of each day is a partial
    aggregate of numbers per (account, day), which Spark hashes and does not
    sort; counts and times never fall, so their greatest are the last.
    """
    parsed = _valid(records, day=utc_date(F.col("ts")))
    running = running_by_key(
        parsed,
        ["account"],
        "seq",
        [
            Running("count", "sum", F.lit(1).cast("long")),
            Running("balance", "sum", F.col("amount").cast("long")),
            Running("_ms", "max", F.col("time_ms")),
        ],
        rows_per_split=rows_per_split,
        sizing=_sizing(records),
    )
    close = running.groupBy("account", "day").agg(
        F.max("count").alias("count"), F.max_by("balance", "seq").alias("balance"), F.max("_ms").alias("_ms")
    )
    return close.select(
        "account",
        "day",
        "count",
        "balance",
        millis_to_instant_text(F.greatest(F.col("_ms"), F.lit(0))).alias("time"),
    )
