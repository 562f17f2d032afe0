"""Tables read from changelogs: the latest record per key wins.

A changelog holds upserts and deletes (a null value) per key.  Its current
table keeps, per key, the record with the greatest position and drops keys
whose last record is a delete.  ``max_by`` over a struct is an ordinary
aggregate, so Spark combines partial results before the shuffle and a hot
key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], position: str | Column, columns: Sequence[str]) -> DataFrame:
    """One row per key: the listed columns of its row with the greatest position.

    Nulls in the winning row are kept, so a delete marker survives.
    """
    pos = F.col(position) if isinstance(position, str) else position
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), pos).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def compact_changelog(df: DataFrame, key: str = "key", seq: str = "seq", columns: Sequence[str] = ("seq", "value", "ts")) -> DataFrame:
    """The last record per non-null key, delete markers included."""
    cols = [c for c in columns if c != key]
    return latest_by_key(df.where(F.col(key).isNotNull()), [key], seq, cols)


def current_table(df: DataFrame, key: str = "key", seq: str = "seq", value: str = "value") -> DataFrame:
    """The live rows of a changelog: its compaction without deleted keys."""
    return compact_changelog(df, key, seq, (seq, value)).where(F.col(value).isNotNull())


def count_by_key(df: DataFrame, key: str, value: str | None = None, name: str = "count") -> DataFrame:
    """Records per key over all time, skipping null keys (and null values)."""
    kept = df.where(F.col(key).isNotNull())
    if value is not None:
        kept = kept.where(F.col(value).isNotNull())
    return kept.groupBy(key).agg(F.count(F.lit(1)).alias(name))
