"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both merge
partial sketches across tasks.  Heavy hitters use Spark's frequent-items
sketch (``approx_top_k``), which does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose share of rows may reach ``support``, with their counts: ``(item, est_count, total)``.

    Every item with an exact count of at least ``support * total`` is returned,
    and ``est_count`` lies between the exact count and the exact count plus
    ``error * total``.  Null items are not counted.
    """
    tracked = min(int(10 / error), 1_000_000)
    top = F.expr(f"approx_top_k(`{column}`, {int(2 / support)}, {tracked})")
    found = df.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    items = found.select(F.explode("top").alias("found"), "total")
    counted = items.select(F.col("found.item").alias("item"), F.col("found.count").alias("est_count"), "total")
    return counted.where(F.col("est_count") >= F.lit(support) * F.col("total"))


def distinct_estimate(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct non-null values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias("distinct"))


def quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per ``q``: a value whose rank is within ``n / accuracy`` of ``q * n``."""
    est = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.v").alias("value")
    )
