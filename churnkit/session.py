"""Session helpers: a sensibly configured session and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every churnkit job relies on: adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting for hot keys such
# as the carrier's balance service), UTC for the arrival timestamps, and no UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "churnkit",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with churnkit's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and streaming progress.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one given to ``setCheckpointDir``), so written tables survive the loss of
    any executor.  Only a local session without that setting gets a fresh
    private folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "churnkit writes its tables and model files there")
    root = tempfile.mkdtemp(prefix="churnkit-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared work folder, e.g. ``work_path(spark, 'tables', 'train')``."""
    return "/".join([work_root(spark), "churnkit", *parts])
