"""Session helpers: a configured local session for tools and tests, and scratch folders.

Jobs that write intermediate or demonstration output place it under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
running session, so every executor sees the same files. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "airshed",
                  memory: str = "8g") -> SparkSession:
    """A local session with the settings the library is tuned for.

    In local mode every task runs inside the driver, so its heap is the only
    memory setting that matters.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Set on the cluster through ``spark.checkpoint.dir``. A local session
    without one gets a fresh temporary folder; a cluster session without one
    is an error, because a machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/airshed-{name}-{uuid.uuid4().hex}"
