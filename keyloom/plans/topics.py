"""Enriching purchases of one partitioned topic with profiles of another.

Topic records have the columns of Spark's Kafka source: ``key`` and ``value``
as bytes, ``partition``, ``offset`` and ``timestamp``.  Offsets only order the
records of one partition, so the records of both topics share one arrival
order by timestamp in milliseconds, then partition, then offset; where all
three are equal, profiles go first.  The same function serves topics at rest
and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.operators.lookup import asof_lookup
from keyloom.plans.enrichment import inner_text, left_text
from keyloom.session import prepare_streaming
from keyloom.streaming.processors import ENRICHED_SCHEMA, ProfileAsOf

INNER_TOPIC = "user-purchases-enriched-inner-join"
LEFT_TOPIC = "user-purchases-enriched-left-join"
#: Makes any time in milliseconds a positive number of 19 digits.
_AGES = 1 << 62


def _decoded(topic: DataFrame) -> DataFrame:
    """Keyed records with text keys and values; repeated deliveries remain."""
    return topic.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.unix_millis(F.col("timestamp").cast("timestamp")).alias("ms"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
    )


def _at_rest(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    changes = profiles.distinct().select("key", "ms", "partition", "offset", F.col("value").alias("profile"))
    # Users are sized from keys and times alone, before copies are removed.
    sizing = profiles.select("key", "ms").unionByName(purchases.select("key", "ms"))
    found = asof_lookup(purchases.distinct(), changes, "key", "ms", carry=["profile"], order=["partition", "offset"], sizing=sizing)
    return found.withColumnRenamed("asof_profile", "profile")


def _arriving(profiles: DataFrame, purchases: DataFrame) -> DataFrame:
    """As :func:`_at_rest`, from streams: the state of a user is the current profile."""

    def event(rows: DataFrame, kind: int) -> DataFrame:
        # One text that sorts like the arrival order and holds the purchase's place.
        parts = [((F.col("ms") + _AGES).cast("string"), 19), (F.col("partition").cast("string"), 10), (F.col("offset").cast("string"), 19)]
        place = F.concat_ws("/", *[F.lpad(text, digits, "0") for text, digits in parts], F.lit(str(kind)))
        return rows.select(place.alias("seq"), "key", F.lit(kind).alias("kind"), "value")

    events = event(profiles, 0).unionByName(event(purchases, 1))
    found = events.groupBy("key").transformWithStateInPandas(
        statefulProcessor=ProfileAsOf("string"),
        outputStructType=ENRICHED_SCHEMA.replace("seq long", "seq string"),
        outputMode="Append",
        timeMode="None",
    )
    place = F.split("seq", "/")
    return found.select("key", "value", "profile", place[1].cast("int").alias("partition"), place[2].cast("long").alias("offset"))


def enrich_purchases_topics(profiles: DataFrame, purchases: DataFrame, inner_topic: str = INNER_TOPIC, left_topic: str = LEFT_TOPIC) -> DataFrame:
    """The records to publish: ``(topic, source_partition, source_offset, key, value)``.

    Every purchase with a key and a value gives one record for ``left_topic``,
    and one for ``inner_topic`` if its user had a profile then.  A null profile
    deletes; an empty one is a profile.  Both inputs are batches or both are
    streams, whose micro-batches follow the arrival order.
    """
    changes, facts = _decoded(profiles), _decoded(purchases.where(F.col("value").isNotNull()))
    found = (_arriving if purchases.isStreaming else _at_rest)(changes, facts)
    hit = F.col("profile").isNotNull()

    def record(topic: str, text: Column) -> Column:
        return F.struct(F.lit(topic).alias("topic"), text.alias("text"))

    left = record(left_topic, left_text(F.col("value"), F.col("profile"), hit))
    inner = record(inner_topic, inner_text(F.col("value"), F.col("profile")))
    both = found.withColumn("out", F.explode(F.when(hit, F.array(left, inner)).otherwise(F.array(left))))
    return both.select("out.topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", F.col("out.text").alias("value"))


def start_enrich_purchases_topics(
    profiles: DataFrame,
    purchases: DataFrame,
    checkpoint: str,
    output: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish both results as records arrive, to Kafka or to a folder for each topic under ``output``.

    Files are written exactly once.  Kafka's sink reads the topic of each
    record from its ``topic`` column and can repeat a micro-batch after a failure.
    """
    prepare_streaming(profiles.sparkSession)
    writer = enrich_purchases_topics(profiles, purchases).writeStream.queryName("enrich_topics").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True})).outputMode("append")
    if bootstrap_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).start()
    return writer.format("parquet").partitionBy("topic").start(output)
