"""Where jobs keep intermediate tables, snapshots and stream checkpoints.

Everything a job writes for itself goes under the cluster's shared checkpoint
folder, read from the session setting `spark.checkpoint.dir`, in a fresh
sub-folder per run. Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="contentpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else ever writes there."""
    return f"{checkpoint_root(spark)}/contentpulse/{job}-{uuid.uuid4().hex}"
