"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.tables import stored, unsent


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """``(u, least)``: the smallest of each node and its neighbours.

    The table is stored, so that the join after it can be split where one node
    has very many neighbours.
    """
    return stored(edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least")), "least-neighbours")


def large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    moved = both.join(unsent(_least_neighbours(both)), "u").filter("v > u")
    return moved.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least_neighbours(down)
    moved = down.join(unsent(least), "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)`` that is not its component's smallest.

    The component is the smallest node that can be reached.  Each round is
    stored; rounds end when one changes nothing.  Only a count and a check sum
    of the edges come to the driver.
    """
    edges = stored(edges.filter("u <> v"), "edges")
    seen = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not now[0] or now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
        edges = stored(small_star(large_star(edges)), "edges")
