"""Session construction and the shared working folder.

Jobs that write intermediate or final tables, and iterative jobs that cut their
lineage, use the folder named by ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage and must be set by the cluster. Only a local
session without the setting gets a private folder of its own.
"""

from __future__ import annotations

import os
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
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "hoistline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs rely on.

    AQE stays on so that joins whose side turns out small at run time become
    broadcast joins and skewed partitions get split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    private folder, which also becomes its checkpoint folder; a cluster session
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        app = spark.sparkContext.applicationId
        path = _LOCAL_DIRS.get(app)
        if path is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            path = tempfile.mkdtemp(prefix="hoistline-")
            _LOCAL_DIRS[app] = path
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the working folder, unique to this call."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
