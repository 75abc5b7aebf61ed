"""Durable scratch space for jobs: the session's checkpoint folder.

Iterative operators cut their lineage by checkpointing to the folder the cluster names
in ``spark.checkpoint.dir``, and jobs write their outputs under it when the caller gives
no folder. Only when the setting is absent and Spark runs in local mode is a private
temporary folder taken; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideline-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), "tideline", f"{purpose}-{uuid.uuid4().hex}")


def stash(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, computes ``df`` only once (a
    checkpoint of an uncached plan computes it twice) and leaves a compact columnar copy
    that survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
