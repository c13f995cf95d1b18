"""Spark session and working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rillflow job expects. AQE re-plans joins and coalesces shuffle partitions at run
# time and splits skewed join partitions; the session time zone is pinned so that nothing depends on
# the machine's zone (labels are computed zone-explicitly anyway).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keyed streaming state (dedupe, aggregations, custom state) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rillflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with rillflow's defaults; used by the CLI and the tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a fresh private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(sc.getCheckpointDir())
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillflow-"))
    return str(sc.getCheckpointDir())


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return join_path(base, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
