"""Session helpers: shared work folders for checkpoints and job warehouses.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage every
executor can reach. Only a local-mode session without one gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagmart-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tagmart jobs")
    return sc.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Materialise a frame under the session's checkpoint folder and cut its lineage."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/tagmart-{purpose}-{uuid.uuid4().hex[:12]}"
