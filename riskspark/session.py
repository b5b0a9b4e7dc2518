"""Session settings and the shared output location.

Jobs that write (new table versions, audit records, exports, streaming
state) put their output under one root folder.  On a cluster that folder
must be shared storage, so it is derived from the session: the setting
``spark.riskspark.warehouse`` if present, else a folder next to the session's
checkpoint directory (``spark.checkpoint.dir``), else one under
``spark.sql.warehouse.dir``.  The checkpoint directory is only set here
when the session has none.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.riskspark.warehouse"


def build_session(master: str = "local[*]", app_name: str = "riskspark", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        # the checkpoint dir carries a per-application sub-folder; use its parent
        return os.path.join(os.path.dirname(checkpoint.rstrip("/")), "riskspark-warehouse")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return os.path.join(_strip_scheme(base), "riskspark")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint dir, setting one under the warehouse only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = os.path.join(warehouse_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_version() -> str:
    """A sortable, unique version name for a published folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
