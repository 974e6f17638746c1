"""Where jobs keep the tables they write for themselves.

Snapshots, staging tables and streaming checkpoints must live on storage every
executor can reach, so they go under the folder the cluster names in
``spark.checkpoint.dir``. The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "panel_analytics"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed folder for a named output, so a rerun replaces what an earlier run wrote."""
    return "/".join([shared_root(spark), PACKAGE_FOLDER, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared root (one per call)."""
    return f"{stable_path(spark, *parts)}-{uuid.uuid4().hex}"


def recommended_conf() -> dict[str, str]:
    """Settings these jobs are tuned for on a large cluster.

    Shuffles start with many partitions and adaptive execution coalesces them
    to about 128 MB each, so the same settings fit a small day and a full
    history; it also splits skewed join partitions (one customer may hold a
    large share of all lines) and switches to broadcast joins only when a side
    turns out small at run time. Streaming state
    lives in RocksDB on local disk with checkpointed changelogs, not on the heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": "8192",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
