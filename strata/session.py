"""Spark session settings the pipeline relies on, and its shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Times are UTC end to end; adaptive execution
# re-plans joins, coalesces small shuffles and splits skewed join partitions.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(app_name: str = "strata", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the pipeline's settings (the UI stays off)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for k, v in {**PIPELINE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Runtime settings the jobs rely on for skew and small-shuffle handling.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that change results (the time zone) or the plan's resilience."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for k, v in RUNTIME_CONF.items():
        spark.conf.set(k, v)
    # JSON objects repeating a member are valid JSON; the last value wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. When a local session has none,
    the SQL warehouse folder is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` works too. On a cluster the setting is required,
    since its machines would each write to a disk of their own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:"):
            root = root[len("file:"):]
        root = os.path.join(root, "_checkpoints")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"
