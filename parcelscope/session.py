"""Session helpers: the shared working folder and sensible defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sinks and lineage-cutting tables live here, so
    they survive the loss of any executor.  The setting must come from the
    cluster; nothing falls back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def tune(spark: SparkSession, rocksdb_state: bool = True,
         shuffle_partitions: int | None = None,
         partition_bytes: str = "256m") -> SparkSession:
    """Turn on the runtime settings the jobs rely on (adaptive execution,
    skew-join splitting, UTC session time) and size partitions.

    Scans split files into ``partition_bytes`` pieces and adaptive execution
    aims shuffle partitions at the same size, merging small ones; set
    ``shuffle_partitions`` to an upper bound that fits the largest shuffle
    (input bytes / ``partition_bytes``).  Streaming queries fix their state
    partitions at the first start from this number.

    With ``rocksdb_state`` new streaming queries keep their state in RocksDB
    with changelog checkpoints, so window and join state can outgrow
    executor memory; an existing checkpoint keeps the store it began with.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
