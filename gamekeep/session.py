"""Session settings and the shared scratch folder.

Jobs that stage intermediate tables (snapshots, staged refreshes, stream
state) write them under the folder the cluster names in
``spark.checkpoint.dir``: a shared, fault-tolerant location every executor
can reach. The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Where streams keep their state: on the executors' disks, with a bounded share of memory.
# Batches upload what changed, and rows of the state aren't counted, which would read each before writing it.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes and splits skewed partitions
# (a release played by most players, a trophy every player earns).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
} | STATE_ON_DISK


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint
    folder; raises when neither is set, rather than falling back to a
    machine-local path that other executors could not see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call sparkContext.setCheckpointDir) before running jobs that stage data"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
