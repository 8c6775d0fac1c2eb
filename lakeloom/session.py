"""Session defaults and the shared storage locations every job reads from the session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "lakeloom.lake.root"


def build_session(master: str = "local[*]", app_name: str = "lakeloom", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: UTC, no UI, adaptive execution with skew handling.

    On a cluster, pass the cluster's own session to the jobs instead; they only rely on
    ``spark.sql.warehouse.dir`` (or ``lakeloom.lake.root``) and ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LAKELOOM_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake on shared storage.

    ``lakeloom.lake.root`` when set, else a ``lakeloom`` folder inside the session's
    warehouse directory, which is the cluster's shared table storage.
    """
    root = _conf(spark, LAKE_ROOT_CONF)
    if root:
        return root.rstrip("/")
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/lakeloom"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Read from ``spark.checkpoint.dir``; when the session has none (local runs), a
    ``_checkpoints`` folder in the lake root is used and registered as the checkpoint dir.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = lake_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_name(prefix: str) -> str:
    """A name unique to this run, for lake roots and catalog namespaces of one job run."""
    return f"{prefix}{uuid.uuid4().hex[:12]}"
