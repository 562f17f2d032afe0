"""Where a stream starts on its first run, remembered for later runs.

``start`` is ``"earliest"`` (all history), ``"latest"`` (only records after
those present at the first start) or a ``seq`` position.  Offsets of a Kafka
topic rise only within a partition, so :func:`resolve_positions` keeps a
position for each partition: with one for all, a start at the latest record
of a busy partition would skip later ones of a quiet partition.

A position is resolved once and saved next to the query's checkpoint; a
restart reads it back, and the checkpoint itself then decides which input is
still new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyloom.sources.records import read_records


def _marker(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/start_position"


def resolve_start(spark: SparkSession, start: str | int, state_dir: str, history: str | None = None) -> int | None:
    """The saved start position, or on a first start the one that ``start`` names.

    ``None`` means "from the beginning".  ``history`` is the log read to find
    the greatest ``seq`` for ``"latest"``.
    """
    try:
        saved = spark.read.schema("position long").json(_marker(state_dir)).first()
        if saved is not None:
            return saved["position"]
    except AnalysisException:
        pass
    if start == "earliest":
        position = None
    elif start == "latest":
        if history is None:
            raise ValueError("'latest' needs the log's location to find its last position")
        position = read_records(spark, history).agg(F.max("seq")).first()[0]
    else:
        position = int(start)
    spark.createDataFrame([(position,)], "position long").coalesce(1).write.mode("overwrite").json(_marker(state_dir))
    return position


def after(stream: DataFrame, position: int | None) -> DataFrame:
    """Only the records after ``position`` (all of them for ``None``)."""
    return stream if position is None else stream.where(F.col("seq") > F.lit(position))


def partition_of(seq: str = "seq") -> Column:
    """The Kafka partition of a record, in the last 16 bits of ``seq``; other logs rise within these, too."""
    return F.col(seq).bitwiseAND(F.lit((1 << 16) - 1))


def resolve_positions(spark: SparkSession, start: str | int | dict[int, int], state_dir: str, history: str | None = None) -> DataFrame | None:
    """As :func:`resolve_start`, for each partition: ``(partition, position)``, at most 65,536 rows.

    A null partition stands for all, and ``start`` may also name a position for
    each partition; those not named are read from the beginning.
    """
    marker, schema = _marker(state_dir), "partition long, position long"
    try:
        saved = spark.read.schema(schema).json(marker)
        if not saved.isEmpty():
            return None if saved.where("position IS NOT NULL").isEmpty() else saved
    except AnalysisException:
        pass
    if start == "latest":
        if history is None:
            raise ValueError("'latest' needs the log's location to find its last positions")
        found = read_records(spark, history).groupBy(partition_of().alias("partition")).agg(F.max("seq").alias("position"))
    else:
        rows = list(start.items()) if isinstance(start, dict) else [(None, None if start == "earliest" else int(start))]
        found = spark.createDataFrame(rows, schema)
    found.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(marker)
    return resolve_positions(spark, "earliest", state_dir)


def after_positions(stream: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Only the records after the position of their partition (all of them for ``None``)."""
    if positions is None:
        return stream
    columns = stream.columns
    own = F.broadcast(positions.where("partition IS NOT NULL").select(F.col("partition").alias("_partition"), F.col("position").alias("_own")))
    overall = positions.where("partition IS NULL").agg(F.max("position")).first()[0]
    joined = stream.join(own, partition_of() == F.col("_partition"), "left")
    through = F.coalesce("_own", F.lit(overall).cast("long"))
    return joined.where(through.isNull() | (F.col("seq") > through)).select(columns)
