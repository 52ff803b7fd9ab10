"""Session set-up and the shared work folder.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that hand
files between steps write them under the same shared folder.  On a cluster that
folder is ``spark.checkpoint.dir``, which must name storage every executor can
reach.  Only when Spark runs in local mode, where driver and executors share one
machine, do we create a private folder if none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Spark removes its own checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "meteorank", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate files.

    Reads the session's checkpoint folder.  If none is set and Spark runs in local
    mode, a private folder is created and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteorank-work-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the work folder, unique to this call."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
