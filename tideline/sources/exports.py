"""Folders that hold one export per run.

A run writes to a new folder of its own, so it never removes what another one wrote, and a reader never
meets a half-replaced table. Readers take the newest complete export, which thereby replaces earlier ones;
those can be removed by whoever owns the folder.
"""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def new_export(folder: str) -> str:
    """A new folder for this run's tables; names ascend with time."""
    return os.path.join(folder, f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}")


def newest_export(spark: SparkSession, folder: str, table: str) -> str:
    """The path of ``table`` in the newest export in which it was written completely."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "run-*", table, "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no complete export of {table} in {folder}")
    return max(status.getPath().getParent().toString() for status in found)
