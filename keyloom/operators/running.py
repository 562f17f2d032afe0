"""Running aggregates per key in arrival order, safe for hot keys.

A changelog job needs, for every record, an aggregate over all earlier
records of its key: a running count, a running balance, the greatest time so
far, the last profile record.  The direct form is a window partitioned by the
key, but then every row of a key goes through one task: a key holding a third
of all rows would hold a third of the data in one task.

Here keys are first sized.  A key with more than ``rows_per_split`` rows is
cut into consecutive ranges of its position column ("buckets") with about
equally many rows, also when they arrived in bursts.  The window
then runs per (key, bucket), and each bucket adds the combined totals of the
buckets before it, computed from one small row per bucket.  Cold keys keep a
single bucket and no offset.  The table of hot keys has at most
``N / rows_per_split`` rows, and their ranges are about twice as many.
Both are broadcast, under a checked row bound: when the counted hot keys or
buckets would pass it, keys are split more coarsely until they fit, so the
bound holds however large the data grows.

Supported aggregates are those with an associative combine: ``sum``,
``max``, ``min`` and ``last`` (the last non-null value in order).  Results
are inclusive (the current row counts) unless ``inclusive=False``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.session import setting

DEFAULT_ROWS_PER_SPLIT = 1 << 20
DEFAULT_BROADCAST_ROWS = 1 << 18
KINDS = ("sum", "max", "min", "last")
#: Positions looked at for each range of a hot key; its row count is then off by about an eighth.
SAMPLES_PER_SPLIT = 64


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` of ``kind`` over ``expr``."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _window_agg(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    return F.last(col, ignorenulls=True)


def _combine(kind: str, earlier: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(earlier.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(earlier, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "max":
        return F.greatest(earlier, local)
    if kind == "min":
        return F.least(earlier, local)
    return F.coalesce(local, earlier)


def _hot_keys(df: DataFrame, keys: Sequence[str], position: str, rows_per_split: int) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows, their rows and how many ranges they need."""
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return stats.where(F.col("_n") > rows_per_split).select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)],
        F.ceil(F.col("_n") / F.lit(rows_per_split)).alias("_splits"),
        F.col("_n"),
    )


def _same_key(keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{i}")) for i, k in enumerate(keys)])


def _range_starts(df: DataFrame, hot: DataFrame, keys: Sequence[str], position: str, rows_per_split: int) -> DataFrame:
    """Each hot key with the sorted first positions of its ranges, ``_starts``.

    They are quantiles of the key's positions, from a share of them that a
    hash picks, so that every reading of the same rows gives the same ranges.
    """
    every = max(rows_per_split // SAMPLES_PER_SPLIT, 1)
    picked = df.where(F.pmod(F.xxhash64(*keys, position), F.lit(every)) == 0)
    names = [f"_hk{i}" for i in range(len(keys))]
    counted = picked.join(F.broadcast(hot), _same_key(keys, "_hk")).groupBy(*names, position).agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*names).orderBy(position)) - F.col("_n")
    ranges = counted.withColumn("_range", F.floor(earlier / -(-rows_per_split // every)))
    starts = ranges.groupBy(*names, "_range").agg(F.min(position).alias("_start"))
    return starts.groupBy(*names).agg(F.sort_array(F.collect_list("_start")).alias("_starts"))


def _bucket(position: str, ranges: int) -> Column:
    """How many of ``_starts`` are not above the position, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range((2 * ranges).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(F.get("_starts", found + step - 1) <= F.col(position), found + step).otherwise(found),
    )


def split_hot_keys(df: DataFrame, hot: DataFrame, ranges: int, keys: Sequence[str], position: str, sized: DataFrame, rows_per_split: int) -> DataFrame:
    """Add ``_bucket``, the range of each row within its key, and ``_split``, whether the key has several."""
    starts = _range_starts(sized, hot, keys, position, rows_per_split)
    joined = df.join(F.broadcast(starts), _same_key(keys, "_hk"), "left")
    split = F.col("_starts").isNotNull()
    bucket = F.when(split, _bucket(position, ranges)).otherwise(F.lit(0)).cast("long")
    return joined.withColumn("_bucket", bucket).withColumn("_split", split).drop(*[f"_hk{i}" for i in range(len(keys))], "_starts")


def running_by_key(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggs: Sequence[Running],
    tiebreak: Sequence[Column] = (),
    inclusive: bool = True,
    rows_per_split: int | None = None,
    distinct: bool = False,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in order of ``position``.

    ``position`` names a non-null integer column that orders a key's rows;
    ``tiebreak`` columns order rows with equal position.  Rows that are equal
    in position and tiebreak must be interchangeable.  With ``distinct``,
    identical rows are copies of one record and only one is kept.  Copies are
    combined in each task before any shuffle, so even a record delivered
    millions of times reaches the window as one row per task.

    Keys are sized with one aggregate over ``sizing`` (default: ``df``
    itself), a frame with the same key columns and position.  Any frame
    gives correct results, since a bucket is a non-decreasing function of
    position within a key; a narrow scan of the raw log (key and ``seq``
    only) sizes keys without repeating an expensive derivation of ``df``.
    """
    spark = df.sparkSession
    rows_per_split = rows_per_split or setting(spark, "rowsPerSplit", DEFAULT_ROWS_PER_SPLIT)
    broadcast_rows = setting(spark, "broadcastRows", DEFAULT_BROADCAST_ROWS)
    keys = list(keys)
    order = [F.col(position), *tiebreak]

    sized = df if sizing is None else sizing
    hot = _hot_keys(sized, keys, position, rows_per_split)
    n_hot, n_buckets, hot_rows = hot.agg(F.count(F.lit(1)), F.sum("_splits"), F.sum("_n")).first()
    # Both small tables are broadcast, so keep them under the bound: if the hot keys or
    # their buckets would exceed it, split more coarsely (fewer, larger buckets).
    while n_hot and (n_hot > broadcast_rows or n_buckets > broadcast_rows):
        rows_per_split = max(rows_per_split * 2, -(-hot_rows // broadcast_rows))
        hot = _hot_keys(sized, keys, position, rows_per_split)
        n_hot, n_buckets, hot_rows = hot.agg(F.count(F.lit(1)), F.sum("_splits"), F.sum("_n")).first()
    if not n_hot:
        staged = df.withColumn("_bucket", F.lit(0).cast("long"))
    else:
        staged = split_hot_keys(df, hot, n_buckets, keys, position, sized, rows_per_split)

    if distinct:
        staged = staged.distinct()

    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged
    for a in aggs:
        local = local.withColumn(f"_in_{a.name}", _window_agg(a.kind, a.expr).over(upto))
        if not inclusive:
            local = local.withColumn(f"_ex_{a.name}", F.lag(F.col(f"_in_{a.name}"), 1).over(within))

    pick = "_in_" if inclusive else "_ex_"
    if not n_hot:
        out = local
        for a in aggs:
            out = out.withColumn(a.name, F.col(f"{pick}{a.name}"))
    else:
        ordering = F.struct(*order)
        totals = local.where(F.col("_split")).groupBy(*keys, "_bucket").agg(
            *[F.max_by(F.col(f"_in_{a.name}"), ordering).alias(f"_tot_{a.name}") for a in aggs]
        )
        before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)],
            F.col("_bucket").alias("_ob"),
            *[_window_agg(a.kind, F.col(f"_tot_{a.name}")).over(before).alias(f"_off_{a.name}") for a in aggs],
        )
        side = F.broadcast(offsets)
        out = local.join(side, _same_key(keys, "_ok") & (F.col("_bucket") == F.col("_ob")), "left")
        for a in aggs:
            # Rows of unsplit keys keep their window value; reading _split here also keeps
            # this branch's shuffle identical to the totals branch's, so Spark reuses it.
            combined = _combine(a.kind, F.col(f"_off_{a.name}"), F.col(f"{pick}{a.name}"))
            out = out.withColumn(a.name, F.when(F.col("_split"), combined).otherwise(F.col(f"{pick}{a.name}")))
        out = out.drop(*[f"_ok{i}" for i in range(len(keys))], "_ob", "_split", *[f"_off_{a.name}" for a in aggs])
    return out.drop("_bucket", *[f"_in_{a.name}" for a in aggs], *[f"_ex_{a.name}" for a in aggs])
