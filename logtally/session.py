"""Session helpers: a local session for development and the shared work folder.

Jobs that write intermediate tables or report files put them under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage (HDFS,
S3, ...). Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "logtally") -> SparkSession:
    """A local-mode session tuned for small inputs, with the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the session's checkpoint folder.

    If the session has none and runs in local mode, a fresh temporary folder is made and set
    as the checkpoint folder. A cluster session without one is an error, because a folder on
    one machine's disk is not visible to the executors of another. Sessions without a
    SparkContext handle (Spark Connect) must name ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logtally jobs")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logtally jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared work folder for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared work folder for a job's outputs: the same for every run of the job."""
    return f"{work_root(spark).rstrip('/')}/outputs/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    Later steps then read files that every executor sees, so a lost executor costs no earlier work.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
