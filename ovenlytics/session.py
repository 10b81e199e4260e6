"""Spark session and storage settings used by the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


# Settings the jobs are planned for on a large cluster.  Shuffles start with many
# partitions and adaptive execution coalesces them to ~256 MB each, splits skewed
# partitions of joins (the walk-in order is a tenth of all lines) and turns joins
# into broadcasts only once a side's measured size is under the threshold.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    # Stages whose fused code exceeds the JIT's method size run per operator instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def cluster_session(app: str = "ovenlytics", settings: dict | None = None) -> SparkSession:
    """A session for a cluster (master and resources come from ``spark-submit``).

    ``spark.checkpoint.dir`` must name a shared folder; stored items, checkpoints and
    scratch tables go there.  ``settings`` override ``CLUSTER_SETTINGS``.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def local_session(app: str = "ovenlytics", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Stages whose fused code exceeds the JIT's method size run per operator instead.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster the folder must be named in ``spark.checkpoint.dir`` (a shared file
    system every executor reaches); only a local-mode session without one gets a
    private folder of its own.
    """
    current = checkpoint_dir(spark)
    if current is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the cluster can reach")
        current = tempfile.mkdtemp(prefix="ovenlytics-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables of one job."""
    return os.path.join(ensure_checkpoint_dir(spark), name)
