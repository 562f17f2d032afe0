"""Users per current favourite colour, from ``user,colour`` vote lines.

The record key is ignored; the user is the first field of the value and the
colour the second (see :mod:`keyloom.functions.votes`).  A vote counts only
when its colour is exactly one of the allowed colours; any other vote leaves
the user's earlier valid vote standing, so no input deletes a vote.  A user's
current colour is that of their valid vote with the greatest ``seq``.  When a
user changes colour the old colour loses them: a colour that was emptied
stays in the table with count 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.votes import ALLOWED_COLOURS, field, vote_error, vote_fields as split_vote
from keyloom.functions.wire import long_to_bytes
from keyloom.operators.retraction import membership_deltas, running_group_counts
from keyloom.sources.records import distinct_records


def _fields(records: DataFrame) -> DataFrame:
    """Well-formed votes, copies not yet removed: ``(seq, user, colour)``."""
    ok = records.where(F.col("value").contains(",") & vote_error(F.col("value")).isNull())
    parts = split_vote(F.col("value"))
    return ok.select("seq", field(parts, 0).alias("user"), field(parts, 1).alias("colour"))


def valid_votes_with(records: DataFrame, *extra: str) -> DataFrame:
    """Valid votes ``(seq, user, colour, *extra)``, copies not removed, keeping ``extra`` record columns."""
    ok = records.where(F.col("value").contains(",") & vote_error(F.col("value")).isNull())
    parts = split_vote(F.col("value"))
    votes = ok.select("seq", field(parts, 0).alias("user"), field(parts, 1).alias("colour"), *extra)
    return votes.where(F.col("colour").isin(*ALLOWED_COLOURS))


def _valid(records: DataFrame) -> DataFrame:
    return _fields(records).where(F.col("colour").isin(*ALLOWED_COLOURS))


def vote_fields(records: DataFrame) -> DataFrame:
    """One row per well-formed vote: ``(seq, user, colour)``, before the allow-list."""
    return distinct_records(_fields(records))


def invalid_votes(records: DataFrame) -> DataFrame:
    """The quarantine: ``(seq, key, value, reason)`` of malformed vote records."""
    bad = records.select("seq", "key", "value", vote_error(F.col("value")).alias("reason"))
    return distinct_records(bad.where(F.col("reason").isNotNull()))


def allowed_votes(records: DataFrame) -> DataFrame:
    """Votes for an allowed colour: ``(seq, user, colour)``."""
    return distinct_records(_valid(records))


def _colour_index(colour: Column) -> Column:
    """1-based position of an allowed colour, so aggregates can carry an int, not text."""
    return F.array_position(F.array(*[F.lit(c) for c in ALLOWED_COLOURS]), colour).cast("int")


def _colour_name(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in ALLOWED_COLOURS]), index)


def latest_vote_per_user(records: DataFrame) -> DataFrame:
    """Each user's current colour: ``(user, colour, seq)``.

    The colour travels as its allow-list index, so both aggregates have
    fixed-width buffers and Spark runs them as a hash aggregate.
    """
    latest = _valid(records).groupBy("user").agg(
        F.max_by(_colour_index(F.col("colour")), F.col("seq")).alias("_c"), F.max("seq").alias("seq")
    )
    return latest.select("user", _colour_name(F.col("_c")).alias("colour"), "seq")


def vote_deltas(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Signed membership changes ``(seq, user, colour, delta)`` in seq order."""
    deltas = membership_deltas(_valid(records), "user", "colour", "seq", rows_per_split=rows_per_split)
    return deltas.select("seq", "user", "colour", F.col("delta").cast("int").alias("delta"))


def votes_per_user(valid_votes: DataFrame) -> DataFrame:
    """``(user, colour, seq, voted)``: the current colour, and a bitmask of all that the user voted for."""
    index = _colour_index(F.col("colour"))
    per_user = valid_votes.groupBy("user").agg(
        F.max_by(index, F.col("seq")).alias("_c"), F.max("seq").alias("seq"), F.bit_or(F.call_function("shiftleft", F.lit(1), index)).alias("voted")
    )
    return per_user.select("user", _colour_name(F.col("_c")).alias("colour"), "seq", "voted")


def moved_users(changes: DataFrame) -> DataFrame:
    """``(colour, delta)``: users that each colour won less those it lost, from ``changes (colour, voted, before)``.

    A colour that was only voted for in between has a change of 0.
    """
    def touched(i: int, name: str) -> Column:
        here = (F.bit_get("voted", F.lit(i + 1)) == 1) | F.col("before").eqNullSafe(F.lit(name))
        gain = (F.col("colour") == name).cast("long") - F.col("before").eqNullSafe(F.lit(name)).cast("long")
        return F.when(here, F.struct(F.lit(name).alias("colour"), gain.alias("delta")))

    each = changes.select(F.inline(F.array_compact(F.array(*[touched(i, name) for i, name in enumerate(ALLOWED_COLOURS)]))))
    return each.groupBy("colour").agg(F.sum("delta").alias("delta"))


def count_current(valid_votes: DataFrame, order: Column | None = None) -> DataFrame:
    """``(colour, count)`` from valid votes ``(seq, user, colour)``, emptied colours at 0.

    One linear plan, so the votes are scanned once: a partial aggregate per
    user gives the current colour (as its allow-list index, so with the
    default order the buffers are fixed-width and Spark hashes) and a bitmask
    of every colour the user ever voted; an aggregate per current colour (at
    most one row per allowed colour) counts users and unions their masks; a
    final one-row aggregate turns the masks into the colours that ever had a
    vote.  ``order`` ranks a user's votes (default: ``seq``); the greatest wins.
    """
    rank = F.col("seq") if order is None else order
    index = _colour_index(F.col("colour"))
    per_user = valid_votes.groupBy("user").agg(
        F.max_by(index, rank).alias("_c"), F.bit_or(F.call_function("shiftleft", F.lit(1), index)).alias("_ever")
    )
    per_colour = per_user.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"), F.bit_or("_ever").alias("_mask"))
    # per_colour has at most one row per allowed colour, so collecting it into one map is bounded.
    summary = per_colour.agg(
        F.bit_or("_mask").alias("_mask"), F.map_from_entries(F.collect_list(F.struct("_c", "_n"))).alias("_counts")
    )
    indexes = F.array(*[F.lit(i + 1) for i in range(len(ALLOWED_COLOURS))])
    voted = summary.select(
        F.explode(F.filter(indexes, lambda i: F.bit_get(F.col("_mask"), i) == 1)).alias("_c"), "_counts"
    )
    return voted.select(
        _colour_name(F.col("_c")).alias("colour"),
        F.coalesce(F.element_at(F.col("_counts"), F.col("_c")), F.lit(0)).cast("long").alias("count"),
    )


def colour_counts(records: DataFrame) -> DataFrame:
    """The colour table ``(colour, count)``; emptied colours stay at 0."""
    return count_current(_valid(records))


def colour_counts_changelog(records: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """Every intermediate count ``(seq, step, colour, count)``: step 0 leaves, step 1 joins."""
    valid = _valid(records)
    deltas = membership_deltas(valid, "user", "colour", "seq", rows_per_split=rows_per_split)
    counts = running_group_counts(
        deltas, "colour", "seq", rows_per_split=rows_per_split, sizing=valid.select("colour", "seq")
    )
    return counts.select("seq", F.col("step").cast("int").alias("step"), "colour", "count")


def colour_counts_binary(records: DataFrame) -> DataFrame:
    """The colour table as keyed records whose value is the count in 8 bytes."""
    return colour_counts(records).select(F.col("colour").alias("key"), long_to_bytes(F.col("count")).alias("value"))


def colour_counts_as_of(records: DataFrame, at_seq: int) -> DataFrame:
    """The colour table over the vote records with ``seq <= at_seq``."""
    return colour_counts(records.where(F.col("seq") <= F.lit(at_seq)))
