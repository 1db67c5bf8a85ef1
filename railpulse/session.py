"""Session settings and the shared work folder.

Jobs write intermediate tables and outputs below the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  The setting is
read from the session; only a local session without one gets a fresh folder
of its own, so a cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew splitting even
# where it adds a shuffle, UTC as the session zone, dynamic partition overwrite.
# Spark itself removes a checkpoint once no DataFrame refers to it any more.
# The state of streams lies on the executors' disks, not in their memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "railpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Creates (or returns) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="railpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared work folder."""
    root = work_root(spark).rstrip("/")
    return f"{root}/railpulse/{label}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strips a ``file:`` scheme so a path can be used with the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of the path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column=<value>`` folders directly below ``path`` (none if absent)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    prefix = column + "="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(hadoop_path)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
