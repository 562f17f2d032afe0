"""Enriching facts from a keyed table: at rest, or as it stood at each fact.

Snapshot lookups join facts to a table's current rows.  No broadcast hint is
given: the table grows with the data, so adaptive execution measures it at
run time and broadcasts it only when it is below the broadcast threshold,
keeping a shuffle join (with skew splitting for hot keys) otherwise.

As-of lookups give each fact the table record of its key with the greatest
position before it, so later table changes never revise a fact.  Facts and
table changes are unioned and a running "last table record" is carried per
key in position order, with hot keys split as in
:mod:`keyloom.operators.running`.  There is no range or cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.running import Running, running_by_key


def lookup(facts: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join facts to the current rows of a table on ``key`` (inner or left)."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    return facts.join(table, on=key, how=how)


def asof_lookup(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    position: str,
    carry: Sequence[str],
    changes_first_on_tie: bool = True,
    change_order: Sequence[Column] = (),
    order: Sequence[str] = (),
    rows_per_split: int | None = None,
    distinct: bool = False,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Each fact with the last change of its key at or before its position.

    ``facts`` and ``changes`` both have ``key`` and ``position``; the columns
    ``carry`` of ``changes`` are returned on each fact as ``asof_<name>``, all
    null when the key had no change yet.  A change whose carried value marks a
    delete is still returned; callers decide what a delete means.  On equal
    position, changes go before facts; ``change_order`` orders changes that
    share a position (the last wins).  ``order`` names columns of both sides
    that order rows of equal position before that.  With ``distinct``, rows of one side
    that share key and position are copies of one record and count once.
    ``sizing`` optionally gives ``(key, position)`` rows to size keys from.
    """
    fact_side, change_side = (1, 0) if changes_first_on_tie else (0, 1)
    # Key, position and order are shared columns, so each row carries them once through the shuffle.
    change_rows = changes.select(
        key,
        position,
        *order,
        F.struct(*carry).alias("_change"),
        *[o.alias(f"_co{i}") for i, o in enumerate(change_order)],
        F.lit(change_side).alias("_side"),
    )
    both = facts.withColumn("_side", F.lit(fact_side)).unionByName(change_rows, allowMissingColumns=True)
    tiebreak = [*[F.col(c) for c in order], F.col("_side"), *[F.col(f"_co{i}") for i in range(len(change_order))]]
    carried_rows = running_by_key(
        both,
        [key],
        position,
        [Running("_asof", "last", F.col("_change"))],
        tiebreak=tiebreak,
        rows_per_split=rows_per_split,
        distinct=distinct,
        sizing=sizing,
    )
    return carried_rows.where(F.col("_side") == fact_side).select(
        *facts.columns, *[F.col(f"_asof.{c}").alias(f"asof_{c}") for c in carry]
    )
