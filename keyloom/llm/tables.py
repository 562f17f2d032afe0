"""Reading input tables, keeping intermediate ones, and reading files for the executors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import fresh_location
from keyloom.sources.records import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, purpose: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage at a point that outlives any executor: a later task
    that fails reads files, and does not repeat the work before them.
    """
    spark = df.sparkSession
    where = fresh_location(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(where)
    return spark.read.schema(df.schema).parquet(where)


def unsent(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that is never broadcast, whatever its estimated size.

    Estimates start from the size of compressed files.  A table of ids that
    grows with the documents can need many times that in the driver's memory.
    """
    return df.hint("merge")


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs (doc_id, ...)`` with a column ``name`` that differs for every row and rises with ``doc_id``.

    Rows without an id have no key.  Ids that do not repeat are the keys
    themselves.  Otherwise the sorted rows are numbered and stored, so that
    rows that are equal keep their keys whenever they are read.
    """
    if docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    # The place in the input spreads an id with very many rows over several tasks.
    placed = docs.withColumn(name, F.monotonically_increasing_id())
    placed = placed.repartitionByRange("doc_id", name).sortWithinPartitions("doc_id", name)
    return stored(placed.withColumn(name, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "keyed-rows")


def file_text(path: str) -> str:
    """A small text file that the driver can read, such as a tokenizer's vocabulary."""
    with open(path, encoding="utf-8") as f:
        return f.read()
