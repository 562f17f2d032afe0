"""Writers for job results: tables, keyed record logs and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Write a result table.

    An existing table at ``path`` is an error unless ``overwrite`` is set, in
    which case it is replaced; a rerun with ``overwrite`` gives the same table.
    """
    df.write.mode("overwrite" if overwrite else "errorifexists").format(fmt).save(path)


def append_records(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append keyed records ``(key, value, ...)`` to a log folder; nulls stay nulls."""
    df.write.mode("append").format(fmt).save(path)


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """``(key, value)`` rows in the shape Spark's Kafka sink takes.

    Keys are sent as UTF-8 text; text values likewise, binary values (such
    as 8-byte counts) as they are; null keys and values stay null.
    """
    value = F.col("value") if df.schema["value"].dataType.typeName() == "binary" else F.col("value").cast("string")
    return df.select(F.col("key").cast("string").alias("key"), value.alias("value"))


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic (needs the Kafka connector).

    Spark's Kafka sink is at-least-once, so consumers must tolerate a replayed
    batch.
    """
    to_kafka_rows(df).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()
