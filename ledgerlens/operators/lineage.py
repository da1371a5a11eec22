"""Reliable checkpoints.

A checkpoint writes a DataFrame to the folder named by ``spark.checkpoint.dir`` and
cuts its lineage, so a lost executor never forces an expensive or non-repeatable
recomputation. On a cluster that folder must be shared storage and is always taken
from the session; only a local-mode session without one gets a private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new private one for local sessions lacking it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
