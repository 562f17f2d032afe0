"""Profiles and purchases: the user table as a changelog, and enrichment.

``user_profiles`` is a changelog of the user table: each record upserts the
profile of user ``key``, and a null value deletes it.  Purchases share one
arrival order (``seq``) with the profile changes.  A purchase is enriched
with the profile its buyer had when it arrived: that of the buyer's profile
record with the greatest smaller ``seq``, none when there is no such record
or it is a delete.  Records with a null key are skipped, and so are
purchases with a null value.  Values are copied exactly; an empty string is
a live profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.instants import utc_date
from keyloom.operators.lookup import asof_lookup, lookup
from keyloom.operators.running import Running, running_by_key
from keyloom.operators.tables import compact_changelog, latest_by_key
from keyloom.plans.colours import latest_vote_per_user
from keyloom.sources.records import distinct_records

NO_PROFILE = "no profile"
DELETED = "deleted"


def inner_text(purchase: Column, profile: Column) -> Column:
    """Enriched text of the inner output: ``Purchase=P, UserInfo = [U]``."""
    return F.concat(F.lit("Purchase="), purchase, F.lit(", UserInfo = ["), profile, F.lit("]"))


def left_text(purchase: Column, profile: Column, hit: Column) -> Column:
    """Enriched text of the left output: ``Purchase= P, UserInfo = [U]`` on a hit,
    ``Purchase=P,UserInfo=null`` on a miss."""
    return F.when(
        hit, F.concat(F.lit("Purchase= "), purchase, F.lit(", UserInfo = ["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))


def profile_changes(profiles: DataFrame) -> DataFrame:
    """Profile records with a key, copies not removed: ``(seq, key, value, ts)``."""
    return profiles.where(F.col("key").isNotNull()).select("seq", "key", "value", "ts")


def purchase_facts(purchases: DataFrame) -> DataFrame:
    """Purchases with key and value, copies not removed: ``(seq, key, value)``."""
    return purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("seq", "key", "value")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """The current user table ``(user, profile, seq)``; deleted users are absent."""
    last = latest_by_key(profile_changes(profiles), ["key"], "seq", ["value", "seq"])
    return last.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("profile"), "seq"
    )


def compacted_profile_log(profiles: DataFrame) -> DataFrame:
    """The last record per user, delete markers kept: ``(seq, key, value, ts)``."""
    return compact_changelog(profile_changes(profiles), "key", "seq", ("seq", "value", "ts")).select(
        "seq", "key", "value", "ts"
    )


def profiles_at_purchase(profiles: DataFrame, purchases: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """One row per purchase: ``(seq, key, value, found, profile)``.

    ``found`` is null when the buyer had no profile record before the
    purchase, false when that record is a delete, true otherwise.
    """
    changes = profile_changes(profiles).select("seq", "key", F.col("value").alias("profile"))
    sizing = profiles.select("key", "seq").unionByName(purchases.select("key", "seq"))
    facts = asof_lookup(
        purchase_facts(purchases),
        changes,
        "key",
        "seq",
        carry=["seq", "profile"],
        rows_per_split=rows_per_split,
        distinct=True,
        sizing=sizing,
    )
    return facts.select(
        "seq",
        "key",
        "value",
        F.when(F.col("asof_seq").isNotNull(), F.col("asof_profile").isNotNull()).alias("found"),
        F.col("asof_profile").alias("profile"),
    )


def enrich_left_as_of(
    facts: DataFrame,
    changes: DataFrame,
    change_order: tuple[Column, ...] = (),
    distinct: bool = False,
    rows_per_split: int | None = None,
) -> DataFrame:
    """The left output ``(seq, key, value)`` for facts ``(seq, key, value)`` and
    profile changes ``(seq, key, profile)``, a null profile being a delete.

    A change applies to facts at the same or a later ``seq``; ``change_order``
    ranks changes sharing a ``seq`` (the greatest wins).
    """
    at = asof_lookup(
        facts,
        changes,
        "key",
        "seq",
        carry=["seq", "profile"],
        change_order=change_order,
        rows_per_split=rows_per_split,
        distinct=distinct,
    )
    hit = F.col("asof_seq").isNotNull() & F.col("asof_profile").isNotNull()
    return at.select("seq", "key", left_text(F.col("value"), F.col("asof_profile"), hit).alias("value"))


def enrich_as_of(at_purchase: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inner and left outputs ``(seq, key, value)`` from :func:`profiles_at_purchase`."""
    hit = F.coalesce(F.col("found"), F.lit(False))
    inner = at_purchase.where(hit).select("seq", "key", inner_text(F.col("value"), F.col("profile")).alias("value"))
    left = at_purchase.select("seq", "key", left_text(F.col("value"), F.col("profile"), hit).alias("value"))
    return inner, left


def enrich_purchases_inner(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases with the buyer's profile at arrival; purchases without one dropped."""
    return enrich_as_of(profiles_at_purchase(profiles, purchases))[0]


def enrich_purchases_left(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every purchase with the buyer's profile at arrival, or the miss text."""
    return enrich_as_of(profiles_at_purchase(profiles, purchases))[1]


def _snapshot(profiles: DataFrame, purchases: DataFrame, how: str) -> DataFrame:
    # Shuffled once more after its aggregate, so that adaptive execution can split a hot buyer's purchases.
    table = current_profiles(profiles).select(F.col("user").alias("key"), "profile").hint("rebalance")
    facts = distinct_records(purchase_facts(purchases))
    return lookup(facts, table, "key", how)


def enrich_purchases_snapshot_inner(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases enriched from the final profile table; buyers without a live profile dropped."""
    joined = _snapshot(profiles, purchases, "inner")
    return joined.select("seq", "key", inner_text(F.col("value"), F.col("profile")).alias("value"))


def enrich_purchases_snapshot_left(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every purchase enriched from the final profile table, or the miss text."""
    joined = _snapshot(profiles, purchases, "left")
    hit = F.col("profile").isNotNull()
    return joined.select("seq", "key", left_text(F.col("value"), F.col("profile"), hit).alias("value"))


def unmatched_purchases(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases that found no profile on arrival: ``(seq, user, purchase, reason)``."""
    at = profiles_at_purchase(profiles, purchases)
    return at.where(F.col("found").isNull() | ~F.col("found")).select(
        "seq",
        F.col("key").alias("user"),
        F.col("value").alias("purchase"),
        F.when(F.col("found").isNull(), F.lit(NO_PROFILE)).otherwise(F.lit(DELETED)).alias("reason"),
    )


def next_profiles(missed: DataFrame, live: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Purchases ``(seq, key, value)`` with their buyer's next of the profiles ``live (key, profile_seq, profile)``, null if none.

    Looking back from the end of the log, the next profile is the last one seen.
    """
    facts = missed.withColumn("_back", -F.col("seq"))
    live = live.withColumn("_back", -F.col("profile_seq"))
    found = asof_lookup(facts, live, "key", "_back", carry=["profile_seq", "profile"], rows_per_split=rows_per_split, distinct=True)
    return found.select("seq", "key", "value", F.col("asof_profile_seq").alias("profile_seq"), F.col("asof_profile").alias("profile"))


def backfilled_purchases(profiles: DataFrame, purchases: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Purchases that found no profile on arrival, with their buyer's next one: ``(seq, key, profile_seq, value)``.

    Purchases whose buyer never gets a profile are left out.
    """
    missed = unmatched_purchases(profiles, purchases).select("seq", F.col("user").alias("key"), F.col("purchase").alias("value"))
    live = profile_changes(profiles).where(F.col("value").isNotNull()).select("key", F.col("seq").alias("profile_seq"), F.col("value").alias("profile"))
    found = next_profiles(missed, live, rows_per_split).where(F.col("profile_seq").isNotNull())
    return found.select("seq", "key", "profile_seq", left_text(F.col("value"), F.col("profile"), F.lit(True)).alias("value"))


def enrichment_drift(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases whose profile at arrival differs from the final one:
    ``(seq, user, profile_then, profile_now)``, null meaning none."""
    at = profiles_at_purchase(profiles, purchases)
    now = current_profiles(profiles).select(F.col("user").alias("key"), F.col("profile").alias("profile_now"))
    joined = at.join(now.hint("rebalance"), on="key", how="left")
    return joined.where(~F.col("profile").eqNullSafe(F.col("profile_now"))).select(
        "seq", F.col("key").alias("user"), F.col("profile").alias("profile_then"), "profile_now"
    )


def purchases_by_colour(votes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases and buyers by the buyer's current favourite colour: ``(colour, purchases, buyers)``.

    Buyers without a valid vote count under ``none``.  Purchases are counted
    per buyer before the join, so a frequent buyer is one row in it.
    """
    buyers = distinct_records(purchase_facts(purchases).select("seq", "key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    colours = latest_vote_per_user(votes).select(F.col("user").alias("key"), "colour")
    by_colour = buyers.join(colours, "key", "left").groupBy(F.coalesce("colour", F.lit("none")).alias("colour"))
    return by_colour.agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers"))


def user_overview(profiles: DataFrame, votes: DataFrame, purchases: DataFrame) -> DataFrame:
    """What is known of every user: ``(user, profile, colour, purchases, last_purchase)``.

    Users have a live profile, a valid vote or a purchase; what they lack is
    null, or 0 purchases.  Each log is reduced to one row per user before the
    tables meet.
    """
    facts = distinct_records(purchase_facts(purchases)).groupBy(F.col("key").alias("user"))
    bought = facts.agg(F.count(F.lit(1)).alias("purchases"), F.max_by("value", "seq").alias("last_purchase"))
    known = current_profiles(profiles).select("user", "profile").join(latest_vote_per_user(votes).select("user", "colour"), "user", "full")
    found = known.join(bought, "user", "full")
    return found.select("user", "profile", "colour", F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"), "last_purchase")


def profile_history(profiles: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Validity intervals ``(user, profile, valid_from, valid_to)`` of each profile record."""
    changes = profile_changes(profiles).select("seq", "key", "value").withColumn("_back", -F.col("seq"))
    nxt = running_by_key(
        changes,
        ["key"],
        "_back",
        [Running("_next", "last", F.col("seq"))],
        inclusive=False,
        rows_per_split=rows_per_split,
        distinct=True,
    )
    return nxt.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"),
        F.col("value").alias("profile"),
        F.col("seq").alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )


def _with_previous(profiles: DataFrame, rows_per_split: int | None) -> DataFrame:
    """Each distinct profile record with whether the user's previous record was live."""
    changes = profile_changes(profiles).select("seq", "key", "value")
    return running_by_key(
        changes,
        ["key"],
        "seq",
        [Running("_prev_live", "last", F.col("value").isNotNull())],
        inclusive=False,
        rows_per_split=rows_per_split,
        distinct=True,
    )


def orphan_profile_deletes(profiles: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Deletes of users who had no live profile then: ``(seq, user)``."""
    prev = _with_previous(profiles, rows_per_split)
    orphan = F.col("value").isNull() & ~F.coalesce(F.col("_prev_live"), F.lit(False))
    return prev.where(orphan).select("seq", F.col("key").alias("user"))


def live_profiles_changelog(profiles: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """The number of live users after every profile record: ``(seq, live_profiles)``.

    Each record turns into a change of -1, 0 or +1; a running sum over the
    whole log follows.  That sum has a single group, which the running
    operator splits into ranges of ``seq`` like any other hot key.
    """
    prev = _with_previous(profiles, rows_per_split)
    was = F.when(F.coalesce(F.col("_prev_live"), F.lit(False)), 1).otherwise(0)
    now = F.when(F.col("value").isNotNull(), 1).otherwise(0)
    deltas = prev.select("seq", (now - was).cast("long").alias("delta"), F.lit(0).alias("_all"))
    sizing = profiles.select(F.lit(0).alias("_all"), "seq")
    total = running_by_key(
        deltas,
        ["_all"],
        "seq",
        [Running("live_profiles", "sum", F.col("delta"))],
        rows_per_split=rows_per_split,
        sizing=sizing,
    )
    return total.select("seq", "live_profiles")


def purchases_per_user(purchases: DataFrame) -> DataFrame:
    """Purchase records per user key: ``(user, purchases)``.

    Copies are removed on the projected ``(key, seq)`` pairs only.
    """
    pairs = purchase_facts(purchases).select("key", "seq").dropDuplicates(["key", "seq"])
    return pairs.groupBy(F.col("key").alias("user")).agg(F.count(F.lit(1)).alias("purchases"))


def daily_buyers_approx(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct buyers per UTC day of arrival (HyperLogLog, under 1% standard error, exact on small days)."""
    facts = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return facts.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", precision)).alias("buyers")
    )


def profile_purchase_log_export(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """Profile changes and purchases as one keyed log ``(seq, source, key, value)``.

    Null profile values stay as delete markers and null purchase values as nulls.
    """
    p = profiles.where(F.col("key").isNotNull()).select("seq", F.lit("profile").alias("source"), "key", "value")
    q = purchases.where(F.col("key").isNotNull()).select("seq", F.lit("purchase").alias("source"), "key", "value")
    return distinct_records(p.unionByName(q))
