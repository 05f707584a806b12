"""Session settings for running the jobs at scale.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, splits skewed join partitions, and turns joins whose side proves
small at runtime into broadcast joins. File splits and shuffle partitions are
sized so a task's input fits comfortably in executor memory; deduplication
state in streaming lives in RocksDB, on local disk, rather than on the heap.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Target bytes per task, for both file splits and shuffle partitions.
PARTITION_BYTES = 256 * 1024 * 1024

SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs run unattended; pass spark__ui__enabled="true" to build_session to get the web UI.
    "spark.ui.enabled": "false",
}


def shuffle_partitions(shuffled_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 8) -> int:
    """Initial shuffle partitions for about ``shuffled_bytes`` of shuffle data (adaptive execution coalesces down)."""
    return max(minimum, math.ceil(shuffled_bytes / partition_bytes))


def build_session(app_name: str = "wayfarer", master: str | None = None, shuffled_bytes: int | None = None, **extra: str) -> SparkSession:
    """A session with the scale settings; ``shuffled_bytes`` sizes the initial shuffle partitions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    if shuffled_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions(shuffled_bytes))
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = conf["spark.sql.shuffle.partitions"]
    conf.update({k.replace("__", "."): v for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs write outputs and checkpoints.

    On a cluster this is a shared file system every executor can reach; it is
    only read from the session, never chosen here. A single-machine
    (``local[...]``) session without the setting gets a fresh folder of its own.
    A remote (Spark Connect) session has no context object; there the setting
    is read from the session configuration alone.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    path = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc is not None and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="wayfarer-")
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running jobs that write")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the scratch root."""
    return f"{scratch_root(spark)}/wayfarer-out/{job}/{uuid.uuid4().hex}"
