"""Spark session settings and shared storage locations.

Every job in this package is a chain of DataFrame operations.  The session
settings below are the ones the jobs are tuned for: adaptive query execution
(runtime coalescing of shuffle partitions, skew-join splitting, runtime
broadcast conversion), UTC session time and Arrow transfer for the few
pandas-backed steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    # Tables partitioned by day have many small folders: list them in few tasks, not one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Working tables hold mostly text and ids, which this codec makes a good deal smaller than Spark's default one.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    The setting comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local-mode session without the
    setting gets a folder of its own, under the system temp folder; on a
    cluster the setting is required, since task-local folders are not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut from its lineage, in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back from there.

    Unlike a checkpoint, later jobs read only the columns they use and know the table's size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
