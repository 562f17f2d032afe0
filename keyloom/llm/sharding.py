"""Sharding records through a fixed number of virtual slots.

A record's slot is a hash of its key and never changes.  A small versioned
table maps slots to shards.  Rebalancing, also for another number of shards,
writes a new version of that table which moves as few slots as it can, and
only the records of moved slots change their shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
SLOT_MAP_SCHEMA = "slot int, shard int, bytes long, rows long, version int"


def slot_of(key: Sequence[str], slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the hash of its key columns."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one for the row itself; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot of ``records (slot, size)``: at most one row for each slot."""
    return records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def plan_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every slot of ``sizes (slot, bytes, rows)`` to a shard, ``(slot, shard, bytes, rows)``.

    With a ``current`` map, each shard keeps its largest slots as long as they
    fit into an equal share; only what is over, and the slots of shards that
    are gone or new, is placed anew.  Slots are placed by falling size, each
    into the shard that holds least, so that shards come out nearly equal.
    Both tables have at most one row for each slot, whatever the data's size.
    """
    if current is None:
        known = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = sizes.join(F.broadcast(current.select("slot", "shard")), "slot", "left")
    share = sizes.agg((F.sum("bytes") / shards).alias("share"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    sized = known.crossJoin(F.broadcast(share)).withColumn("filled", F.sum("bytes").over(largest_first))
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.col("filled") <= F.col("share"))
    slots = sized.select("slot", "bytes", "rows", F.when(stays, F.col("shard")).alias("shard"))
    all_slots = slots.agg(F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "slot", "rows", "shard"))).alias("slots"))
    held = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.aggregate("slots", F.lit(0).cast("long"), lambda a, x: a - F.when(x["shard"] == s, x["less"]).otherwise(0)).alias("load"), s.alias("shard")),
    )
    none = F.array().cast("array<int>")

    def place(state: Column, slot: Column) -> Column:
        least = state["held"][0]
        filled = F.struct((least["load"] - slot["less"]).alias("load"), least["shard"].alias("shard"))
        return F.when(slot["shard"].isNotNull(), F.struct(state["held"].alias("held"), F.concat(state["to"], F.array(slot["shard"])).alias("to"))).otherwise(
            F.struct(
                F.array_sort(F.concat(F.slice(state["held"], 2, shards), F.array(filled))).alias("held"),
                F.concat(state["to"], F.array(least["shard"])).alias("to"),
            )
        )

    start = F.struct(F.array_sort("held").alias("held"), none.alias("to"))
    placed = all_slots.withColumn("held", held).select("slots", F.aggregate("slots", start, place, lambda s: s["to"]).alias("to"))
    rows = placed.select(F.explode(F.arrays_zip("slots", "to")).alias("x"))
    return rows.select("x.slots.slot", F.col("x.to").alias("shard"), (-F.col("x.slots.less")).alias("bytes"), "x.slots.rows")


def store_slot_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Add ``version`` of the map to the table at ``path`` and return that version."""
    spark = slot_map.sparkSession
    slot_map.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")
    return read_slot_map(spark, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a stored slot map."""
    return spark.read.schema(SLOT_MAP_SCHEMA).parquet(path).filter(F.col("version") == version)


def place_records(records: DataFrame, slot_map: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``shard`` and ``position`` to ``records (slot, ...)``.

    Positions count from 0 in every shard without gaps.  They come from the
    row counts of the slots before a record's own and its place within that,
    in the given order, so no shard is ever sorted as a whole.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order))
    return records.withColumn("within", within).join(F.broadcast(starts), "slot").withColumn("position", F.col("start") + F.col("within") - 1).drop("start", "within")


def shard_documents(docs: DataFrame, shards: int, path: str, slots: int = SLOTS) -> DataFrame:
    """Put ``docs (doc_id, text, ...)`` into shards of nearly equal bytes.

    Writes version 0 of the slot map to ``path``.  Returns ``(doc_id, size,
    text_crc32, shard, position)``; ``size`` is the text's UTF-8 bytes plus 1,
    and a null text has no bytes.  Rows with equal ids share a slot; an empty
    table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select("doc_id", text_bytes().alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), slot_of(["doc_id"], slots).alias("slot"))
    slot_map = store_slot_map(plan_slots(slot_sizes(records), shards), path, 0)
    return place_records(records, slot_map, ["doc_id", "text_crc32", "size"]).drop("slot")
