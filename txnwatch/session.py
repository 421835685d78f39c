"""Session settings and the shared work folder.

Jobs that write intermediate or output tables (cases, audit records,
quarantine, stream checkpoints) place them under the cluster's checkpoint
folder (`spark.checkpoint.dir`), which is shared storage on a cluster, unless
the caller passes an explicit path; without one a local session uses its
warehouse folder, and a cluster session fails.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job of this package is written for.
RECOMMENDED_CONF = {
    # Batch jobs need no web UI; pass {"spark.ui.enabled": "true"} to get it.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "txnwatch", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, else a folder under its warehouse
    (the storage the session is configured to keep tables in)."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share, or pass output paths")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "txnwatch-work")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job `name` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "txnwatch", f"{name}-{uuid.uuid4().hex[:12]}")
