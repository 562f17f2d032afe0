"""Erasing the profiles of deleted users from purchases that were enriched before.

A stored output is a folder of micro-batches (:mod:`keyloom.streaming.batches`).
Only the micro-batches that still hold a deleted user's profile are written
again; the files of all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.plans.enrichment import left_text, profile_changes, purchase_facts
from keyloom.session import fresh_location
from keyloom.sources.records import distinct_records
from keyloom.streaming.batches import write_batch


def last_deletes(profiles: DataFrame) -> DataFrame:
    """The position of every user's last delete: ``(key, deleted)``."""
    return profile_changes(profiles).where(F.col("value").isNull()).groupBy("key").agg(F.max("seq").alias("deleted"))


def _replace(spark: SparkSession, output: str, rows: DataFrame, changed: DataFrame) -> int:
    """Write the micro-batches ``changed (batch_id)`` of ``output`` again with ``rows``; returns how many.

    The new rows are complete in a folder of their own before the first old
    file goes, so a run that fails can be repeated.
    """
    batches = [r["batch_id"] for r in changed.distinct().collect()]
    if not batches:
        return 0
    staged = fresh_location(spark, "erased")
    rows.where(F.col("batch_id").isin(batches)).write.partitionBy("batch_id").parquet(staged)
    new = spark.read.schema(rows.schema).parquet(staged)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output)
    left = {r["batch_id"] for r in new.select("batch_id").distinct().collect()}
    for batch_id in set(batches) - left:  # nothing is left of these, so no new file replaced them
        write_batch(new.where("false").drop("batch_id"), output, batch_id)
    return len(batches)


def erase_deleted_profiles(spark: SparkSession, output: str, profiles: DataFrame, purchases: DataFrame) -> tuple[int, int]:
    """Erase deleted users from ``<output>/left`` and ``<output>/inner``, as written by the enrichment jobs.

    A purchase loses its profile when its user was deleted at any time after
    it, even if the user exists again.  In the left output its text becomes that
    of a purchase without a profile; from the inner output it is removed.
    Returns how many micro-batches of each were written again: none on a rerun.
    """
    deletes = last_deletes(profiles)
    gone = F.col("deleted").isNotNull() & (F.col("deleted") >= F.col("seq"))
    root = output.rstrip("/")

    left = spark.read.parquet(f"{root}/left")
    joined = left.join(deletes.hint("rebalance"), "key", "left")
    # The stored text cannot be taken apart safely, so the purchase comes from its log.
    due = joined.where(gone).select("batch_id", "seq", "value")
    texts = distinct_records(purchase_facts(purchases)).select("seq", left_text(F.col("value"), F.lit(""), F.lit(False)).alias("erased"))
    erased = due.join(texts, "seq").where(F.col("value") != F.col("erased")).select("batch_id", "seq", "erased")
    new = left.join(erased.select("seq", "erased").distinct(), "seq", "left")
    new = new.select("seq", "key", F.coalesce("erased", "value").alias("value"), "batch_id")
    n_left = _replace(spark, f"{root}/left", new, erased.select("batch_id"))

    inner = spark.read.parquet(f"{root}/inner").join(deletes.hint("rebalance"), "key", "left")
    kept = inner.where(~gone).select("seq", "key", "value", "batch_id")
    return n_left, _replace(spark, f"{root}/inner", kept, inner.where(gone).select("batch_id"))
