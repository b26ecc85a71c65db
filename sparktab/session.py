"""Spark session settings and the shared working folder.

Jobs that write tables (cleaned manifests, merged uploads, streaming state)
put them under the folder named by ``spark.checkpoint.dir``.  On a cluster
that setting must point at shared storage; for a local session without the
setting a fresh private folder is created and registered once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "sparktab",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session may fall back to a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables")
    root = tempfile.mkdtemp(prefix="sparktab-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{job}/{run_id}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``SparkContext.setCheckpointDir`` points at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
