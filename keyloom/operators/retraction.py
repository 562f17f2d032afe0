"""Regrouping a changing table: signed membership changes and their counts.

When a member moves from one group to another (a user changes their
favourite colour), the old group loses one and the new group gains one.
Chaining "latest per member" and "count per group" as two aggregates loses
both the intermediate counts and the zero rows of groups that were emptied,
so the change is made explicit: each move becomes a ``-1`` row for the old
group (step 0) and a ``+1`` row for the new group (step 1).  A move to the
group the member already holds gives nothing.  Summing the deltas per group
gives the current counts, zero rows included; a running sum in
``(position, step)`` order gives the count after every change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.running import Running, running_by_key


def membership_deltas(
    df: DataFrame,
    member: str,
    group: str,
    position: str = "seq",
    rows_per_split: int | None = None,
) -> DataFrame:
    """Signed changes ``(position, member, group, step, delta)`` of a changing table.

    ``df`` holds one row per assignment of ``member`` to ``group``, ordered
    by ``position``; identical copies of an assignment give no extra rows.
    """
    with_prev = running_by_key(
        df.select(position, member, group),
        [member],
        position,
        [Running("_prev", "last", F.col(group))],
        inclusive=False,
        rows_per_split=rows_per_split,
        distinct=True,
    )
    leave = F.struct(F.col("_prev").alias(group), F.lit(0).alias("step"), F.lit(-1).alias("delta"))
    enter = F.struct(F.col(group).alias(group), F.lit(1).alias("step"), F.lit(1).alias("delta"))
    changes = (
        F.when(F.col("_prev").isNull(), F.array(enter))
        .when(F.col("_prev") != F.col(group), F.array(leave, enter))
        .otherwise(F.filter(F.array(enter), lambda _: F.lit(False)))
    )
    return with_prev.select(position, member, F.explode(changes).alias("_c")).select(
        position, member, F.col(f"_c.{group}").alias(group), "_c.step", "_c.delta"
    )


def counts_with_retraction(deltas: DataFrame, group: str, name: str = "count") -> DataFrame:
    """Current members per group from signed changes; emptied groups stay at 0."""
    return deltas.groupBy(group).agg(F.sum("delta").cast("long").alias(name))


def running_group_counts(
    deltas: DataFrame,
    group: str,
    position: str = "seq",
    name: str = "count",
    rows_per_split: int | None = None,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """The count of a group after every signed change, in (position, step) order.

    ``sizing`` optionally gives ``(group, position)`` rows to size groups from,
    such as the assignments the deltas were made from, so that sizing does not
    compute the deltas a second time.
    """
    return running_by_key(
        deltas,
        [group],
        position,
        [Running(name, "sum", F.col("delta").cast("long"))],
        tiebreak=[F.col("step")],
        rows_per_split=rows_per_split,
        sizing=sizing,
    )
