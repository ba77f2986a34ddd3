"""Spark session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are zone-free and compared in UTC,
# adaptive execution re-plans joins and partition counts from real shuffle
# sizes (and splits skewed join partitions), and ANSI mode makes a strict cast
# raise instead of silently producing NULL.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ledgerlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` so one partition of the largest shuffle fits in an
    executor's memory (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``.

    Jobs write load targets, snapshots and stream checkpoints below it.  When
    the session names no such folder, a new one below the warehouse, which
    executors share as well, is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/work-{uuid.uuid4().hex[:12]}")
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

