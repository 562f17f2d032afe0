"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  On a cluster this must be a shared file system such as HDFS or
    an object store, so that a lost executor or a restarted driver finds its
    state again.  Without that setting it lies beside the session's tables,
    under ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return root.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/keyloom/{purpose}/{uuid.uuid4().hex}"


def prepare_streaming(spark: SparkSession) -> None:
    """Use the RocksDB state store, which the stateful Python processors need.

    RocksDB keeps large state off the JVM heap and snapshots it incrementally
    to the checkpoint folder, which is what a long-running job with millions
    of keys needs anyway.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def setting(spark: SparkSession, name: str, default: int) -> int:
    """An integer tuning knob read from the session, ``spark.keyloom.<name>``."""
    value = spark.conf.get(f"spark.keyloom.{name}", None)
    return int(value) if value is not None else default


def ship_by_value(module) -> None:
    """Send ``module``'s functions and classes to Python workers by value.

    Python processors (Pandas functions, stateful processors) are pickled on
    the driver and rebuilt in worker processes, including the driver-side
    runner of stateful processors, which does not see files added with
    ``addPyFile``.  Pickling the module's code by value means workers only
    need pandas and PySpark, not this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
