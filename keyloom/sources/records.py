"""Keyed record logs.

A log holds records ``(seq, key, value, ts)``: ``seq`` is the arrival
position, which every order-sensitive job uses; ``key`` and ``value`` are
nullable text; ``ts`` is the arrival time.  Logs are delivered at least once,
so one record may appear as several identical rows sharing a ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one-Parquet-file-per-table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_pattern(base_dir: str, name: str) -> str:
    """A glob matching one table file, for stream readers (which take a folder or a pattern)."""
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a record log at rest with the declared schema (never inferred)."""
    return spark.read.schema(RECORD_SCHEMA).format(fmt).load(path)


def read_record_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of record files as a stream, with the declared schema.

    New files are picked up in order of their modification time;
    ``max_files_per_trigger`` bounds the size of a micro-batch.  Jobs that
    depend on arrival order expect files to arrive in ``seq`` order.  The checkpoint of the query that consumes the
    stream records which files were read, so a restart resumes after them.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_to_records(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as a record log ``(seq, key, value, ts)``.

    ``seq`` is made of the offset and, in its last 16 bits, the partition.  It
    never repeats within a topic and orders a key's records while the key stays
    in one partition.  Key and value bytes are decoded as UTF-8 text, nulls kept.
    """
    return raw.select(
        (F.shiftleft(F.col("offset").cast("long"), 16) + F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def read_kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting: str = "earliest",
    stream: bool = True,
) -> DataFrame:
    """Read a Kafka topic as a record log (needs the Kafka connector).

    ``starting`` is ``earliest`` or ``latest`` and applies only on a first
    start; afterwards the query checkpoint decides.
    """
    source = spark.readStream if stream else spark.read
    raw = (
        source.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return kafka_to_records(raw)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: drop repeated deliveries.

    Rows that share a ``seq`` are identical copies, so after any projection
    and deterministic transform they are still identical, and a plain
    distinct keeps exactly one row per ``seq``.  It plans as a hash aggregate
    (no sort).  Project to the columns a job needs before calling this, so
    that the shuffle carries only those.
    """
    return df.distinct()
