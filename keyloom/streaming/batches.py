"""Exactly-once output of micro-batches, and reading it back as a table.

A micro-batch with id ``n`` is written to ``<output>/batch_id=<n>`` with
overwrite.  Spark logs a batch's input offsets before running it and replays
the same offsets against the same state version after a failure, so the
replay produces the same rows and replaces the folder written by the failed
attempt.  Nothing is counted twice and nothing is lost, whatever the sink's
own guarantees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyloom.operators.tables import latest_by_key


COMPACT_EVERY = 50


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(output, batch_id))


def per_batch_writer(output: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) micro-batch to its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, output, batch_id)

    return write


def _snapshots(output: str) -> str:
    # A leading underscore keeps the snapshots out of the batch folders' file listing.
    return f"{output.rstrip('/')}/_snapshots"


def _newest_snapshot(spark: SparkSession, output: str) -> int | None:
    try:
        marks = spark.read.schema("upto long").json(f"{_snapshots(output)}/_done")
    except AnalysisException:
        return None
    return marks.agg(F.max("upto")).first()[0]


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Micro-batch outputs with their ``batch_id``: the newest snapshot, then the batches after it."""
    batches = spark.read.parquet(output)
    upto = _newest_snapshot(spark, output)
    if upto is None:
        return batches
    snapshot = spark.read.parquet(f"{_snapshots(output)}/upto={upto}").withColumn("batch_id", F.lit(upto))
    return snapshot.unionByName(batches.where(F.col("batch_id") > upto))


def read_latest(spark: SparkSession, output: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table: per key, its row from the latest micro-batch that changed it."""
    return latest_by_key(read_batches(spark, output), keys, F.col("batch_id"), columns).select(*keys, *columns)


def read_before(spark: SparkSession, output: str, batch_id: int, keys: Sequence[str], columns: Sequence[str]) -> DataFrame | None:
    """The table as micro-batch ``batch_id`` found it, also when that batch is replayed; None before the first.

    Jobs that keep their totals as such a table read it in every micro-batch,
    so it is compacted every :data:`COMPACT_EVERY` batches.
    """
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact(spark, output, keys, columns, before=batch_id)
    try:
        rows = read_batches(spark, output)
    except AnalysisException:
        return None
    return latest_by_key(rows.where(F.col("batch_id") < batch_id), keys, F.col("batch_id"), columns).select(*keys, *columns)


def compact(
    spark: SparkSession, output: str, keys: Sequence[str], columns: Sequence[str], order: str = "batch_id", before: int | None = None
) -> int | None:
    """Write the current table as one snapshot, so readers stop combining old batches.

    The snapshot holds, per key, the row that :func:`read_latest` would pick
    (by ``order``; delete markers included) as of the newest batch written
    so far, and is only used once its marker is written.  Batch folders are
    left in place.  ``before`` leaves out that batch and later ones.  Returns
    the batch id the snapshot covers.
    """
    rows = read_batches(spark, output)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = latest_by_key(rows, keys, F.col(order) if order != "batch_id" else F.col("batch_id"), columns)
    current.select(*keys, *[c for c in columns if c not in keys]).write.mode("overwrite").parquet(
        f"{_snapshots(output)}/upto={upto}"
    )
    spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").json(f"{_snapshots(output)}/_done")
    return upto
