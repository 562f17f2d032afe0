"""Exact top-k search by inner product over a pivot-distance index.

Vectors are lifted by one coordinate to a common length, which turns the
largest inner product into the smallest distance.  Each is filed under its
nearest pivot, in a ring (annulus) of distances to it.  By the triangle
inequality a ring whose distances to its pivot lie in ``[low, high]`` holds
nothing nearer to a query than ``max(low - d, d - high)``, where ``d`` is the
query's own distance to that pivot.  A search first reads the nearest ring and
then only those rings that this bound does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.tables import stored

PIVOTS = 64
RINGS = 32
BLOCK_VECTORS = 2048
QUERY_VECTORS = 512
SCALE = 64
_HISTOGRAM = 1024


def whole_numbers(embedding: str = "embedding", scale: int = SCALE) -> Column:
    """Each component times ``scale`` rounded down; null for a vector with a null or non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as ending in zeros."""
    rows = np.zeros((len(column), width))
    for i, vector in enumerate(column):
        values = vector.values.to_numpy(zero_copy_only=False)
        rows[i, : len(values)] = values
    return rows


class Index:
    """Pivots, the common length, and the rings: all of a fixed size, so it fits every worker."""

    def __init__(self, pivots: np.ndarray, length: float) -> None:
        self.width = pivots.shape[1]
        self.square = length
        self.pivots = pivots
        self.lifts = self._lift(pivots)
        self.rings: np.ndarray = np.empty((0, 5))  # pivot, ring, least and greatest distance, blocks

    def _lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (rows * rows).sum(1), 0))

    def distances(self, rows: np.ndarray, lifted: bool) -> np.ndarray:
        """Distances to all pivots, of stored vectors (lifted) or of queries (not lifted)."""
        own = self.square if lifted else (rows * rows).sum(1)[:, None]
        product = rows @ self.pivots.T + (np.outer(self._lift(rows), self.lifts) if lifted else 0)
        return np.sqrt(np.maximum(own + self.square - 2 * product, 0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring, the largest inner product that a vector of the ring can reach.

        A little is added for rounding, so that no ring is ruled out wrongly.
        """
        to_pivot = self.distances(queries, lifted=False)[:, self.rings[:, 0].astype(int)]
        gap = np.maximum(np.maximum(self.rings[:, 2] - to_pivot, to_pivot - self.rings[:, 3]) - 1e-6 * (1 + to_pivot), 0)
        return ((queries * queries).sum(1)[:, None] + self.square - gap * gap) / 2 + 1


def build_index(vectors: DataFrame, pivots: int = PIVOTS) -> tuple[DataFrame, Index]:
    """File all ``vectors (vec_id, vector)`` by nearest pivot and distance.

    Pivots are ``pivots`` vectors drawn by a hash of their id; every vector is
    filed.  Returns the stored rows ``(ring_key, block, vec_id, vector)`` and
    the index.  A pivot has at most :data:`RINGS` rings with about equally many
    vectors, fewer if they would not fill a block.  A ring is split into blocks
    of about :data:`BLOCK_VECTORS`, also when many vectors are equal.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    size = vectors.agg(F.max(square).alias("square"), F.max(F.size("vector")).alias("width")).first()
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    index = Index(_matrix(drawn, size["width"] or 0), size["square"] or 0.0)
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    farthest = 2 * np.sqrt(index.square) + 1e-9

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = shared.value.distances(_matrix(batch.column(1), shared.value.width), lifted=True)
            nearest = distances.argmin(1)
            away = distances[np.arange(len(nearest)), nearest]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away)], ["vec_id", "vector", "pivot", "away"])

    filed = stored(vectors.select("vec_id", "vector").mapInArrow(file, "vec_id long, vector array<long>, pivot int, away double"), "pivot-distances")
    filed = filed.withColumn("cell", F.floor(F.col("away") * (_HISTOGRAM / farthest)).cast("int"))
    cells = filed.groupBy("pivot", "cell").agg(F.count(F.lit(1)).alias("n"), F.min("away").alias("low"), F.max("away").alias("high"))
    outward = Window.partitionBy("pivot").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before, total = F.coalesce(F.sum("n").over(outward), F.lit(0)), F.sum("n").over(Window.partitionBy("pivot"))
    cells = cells.withColumn("ring", F.floor(before / F.greatest(total / RINGS, F.lit(BLOCK_VECTORS))).cast("int"))
    of_ring = Window.partitionBy("pivot", "ring")
    cells = stored(cells.withColumn("blocks", F.ceil(F.sum("n").over(of_ring) / BLOCK_VECTORS).cast("int")), "pivot-rings")
    rings = cells.groupBy("pivot", "ring").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.first("blocks").alias("blocks")).toPandas()
    index.rings = rings.to_numpy(dtype=float)
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = filed.join(F.broadcast(cells.select("pivot", "cell", "ring", "blocks")), ["pivot", "cell"])
    return placed.select((F.col("pivot") * RINGS + F.col("ring")).alias("ring_key"), block.alias("block"), "vec_id", "vector"), index


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, exactly.

    Both tables are ``(vec_id, vector)`` with whole-number components; a query
    does not find the vector of its own id.  Returns ``(query_id, rank, vec_id,
    score)`` with ranks from 1; of equal scores the smaller id comes first.
    Queries are compared with blocks of vectors as matrices, and a block
    returns only what can still be among the best ``k``.
    """
    spark = vectors.sparkSession
    filed, index = build_index(vectors)
    blocks = stored(filed.groupBy("ring_key", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("members")), "vector-blocks")
    shared = spark.sparkContext.broadcast(index)
    packed = queries.select(F.col("vec_id").alias("query_id"), "vector")

    def visits(first: bool):
        """Rows of queries that visit a ring together; the first time only the most promising one."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            x = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, QUERY_VECTORS):
                    part = batch.slice(start, QUERY_VECTORS)
                    reach = x.bounds(_matrix(part.column("vector"), x.width))
                    best = reach.argmax(1)
                    wanted = np.zeros(reach.shape, bool)
                    wanted[np.arange(len(best)), best] = True
                    if not first:
                        wanted = ~wanted & (reach >= part.column("least").to_numpy()[:, None])
                    for ring in wanted.any(0).nonzero()[0]:
                        rows = part.take(pa.array(wanted[:, ring].nonzero()[0]))
                        members = pa.StructArray.from_arrays([rows.column(n) for n in ("query_id", "vector", "least")], ["query_id", "vector", "least"])
                        key = int(x.rings[ring, 0] * RINGS + x.rings[ring, 1])
                        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.ListArray.from_arrays([0, len(members)], members)], ["ring_key", "queries"])

        return run

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = shared.value.width
        for batch in batches:
            for asking, held in zip(batch.column("queries"), batch.column("members")):
                asking, held = asking.values, held.values
                ids, query_ids = held.field("vec_id").to_numpy(), asking.field("query_id").to_numpy()
                # Sums of products of this size are exact in double precision.
                scores = _matrix(asking.field("vector"), width) @ _matrix(held.field("vector"), width).T
                usable = (scores >= asking.field("least").to_numpy()[:, None]) & (ids[None, :] != query_ids[:, None])
                found = []
                for q in range(len(query_ids)):
                    near = usable[q].nonzero()[0]
                    near = near[np.lexsort((ids[near], -scores[q, near]))[:k]]
                    found.append((np.full(len(near), query_ids[q]), ids[near], scores[q, near].astype(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def visit(asking: DataFrame, first: bool) -> DataFrame:
        rows = asking.mapInArrow(visits(first), "ring_key int, queries array<struct<query_id: long, vector: array<long>, least: double>>")
        return rows.join(blocks, "ring_key").select("queries", "members").mapInArrow(compare, "query_id long, vec_id long, score long")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stored(visit(packed.withColumn("least", F.lit(float("-inf"))), True), "nearest-ring")
    ranked = first.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    kth = ranked.filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    again = packed.join(kth, "query_id", "left").fillna({"least": float("-inf")})
    found = ranked.drop("rank").unionByName(visit(again, False))
    top = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return top.select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Search all of ``embeddings (vec_id, embedding)`` for the rows whose id is divisible by ``every``.

    Rows that share an id are one vector, the least of theirs.
    """
    usable = embeddings.select("vec_id", whole_numbers().alias("vector")).filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    if not usable.groupBy("vec_id").count().filter("count > 1").isEmpty():
        usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search(usable, usable.filter(F.col("vec_id") % every == 0), k)
