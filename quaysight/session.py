"""Spark session settings and the shared storage folder of a job.

All written tables live under the folder that the cluster names in
`spark.checkpoint.dir` (shared storage, visible to every executor). A job only
sets its own folder when the session has none, as in local tests.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

ROOT_CONF = "spark.checkpoint.dir"


def session_settings(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings every job expects: UTC clock, ANSI SQL, adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quaysight") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in session_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session; when unset (a local run), a fresh folder is created
    and registered so that later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(ROOT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {ROOT_CONF} to a folder that all machines of the cluster share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaysight-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, base_dir: str) -> str:
    """Folder of the tables written from one input folder, stable across calls."""
    tag = hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/quaysight/{tag}"
