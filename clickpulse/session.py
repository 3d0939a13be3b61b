"""Session settings and the shared work folder.

Jobs that persist tables (archive, deltas, rejects, snapshots, stream
checkpoints) write under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``; each run takes its own new sub-folder, so nothing
earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC labels and dates, adaptive query
# execution (partition coalescing and skew-join splitting at run time), and
# RocksDB for streaming state so it spills to disk instead of the heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return value.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared
    checkpoint folder."""
    return f"{checkpoint_dir(spark)}/clickpulse/{name}-{uuid.uuid4().hex[:12]}"
