"""Spark session helpers.

Jobs never hard-code scratch paths: anything that must outlive a stage
(checkpoints, landed tables) goes under the folder the cluster names in
``spark.checkpoint.dir``.  Only local runs and tests set that folder
themselves, and only when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "rallyscope",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so small shuffles coalesce and skewed joins split at run
    time; the session time zone is UTC so timestamps round-trip unchanged.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster sets it.  When a local
    session has none, a folder under the SQL warehouse - the place the session
    already writes managed tables - is set instead.  On a cluster that folder may
    exist on one machine only, so a missing setting is an error there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
