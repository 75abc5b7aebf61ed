"""Ingestion jobs: clean the raw inputs into tables and set bad rows aside.

Each job writes the usable rows as a table and the rejected rows as a quarantine table
beside it, and returns both read back with the number of rows set aside, so a run can be
audited after the fact.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators import changes as chg
from tideline.operators import elevation as elev

log = logging.getLogger(__name__)


@dataclass
class Ingested:
    """A cleaned table, its quarantine and how many rows went there."""

    table: DataFrame
    quarantine: DataFrame
    quarantined: int


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_snapshot(osm: DataFrame, out_dir: str) -> Ingested:
    """One current row per entity, unusable node positions set to NULL; bad nodes quarantined."""
    table = _write(chg.clean_snapshot(osm), os.path.join(out_dir, "snapshot"))
    quarantine = _write(chg.unusable_nodes(osm), os.path.join(out_dir, "quarantine"))
    count = quarantine.count()
    log.info("snapshot: %d node rows with unusable positions set aside", count)
    return Ingested(table, quarantine, count)


def ingest_samples(samples: DataFrame, out_dir: str) -> Ingested:
    """Samples with a usable position kept as they are; the others quarantined."""
    table = _write(elev.valid_samples(samples), os.path.join(out_dir, "samples"))
    quarantine = _write(elev.invalid_samples(samples), os.path.join(out_dir, "quarantine"))
    count = quarantine.count()
    log.info("elevation: %d samples with unusable positions set aside", count)
    return Ingested(table, quarantine, count)


def ingest_feed(changes: DataFrame, out_dir: str) -> Ingested:
    """Distinct change rows flagged; valid ones appended to the changes table.

    Appending is keyed on the change id: rows already in the table are not added again,
    so re-ingesting a file that was partly loaded leaves one copy of each change.
    """
    flagged = chg.ingest_changes(changes)
    staged = _write(flagged, os.path.join(out_dir, "staged"))
    table_path = os.path.join(out_dir, "changes")
    valid = staged.where(F.col("valid")).drop("valid")
    try:
        present = staged.sparkSession.read.parquet(table_path).select("change_id")
        valid = valid.join(present, "change_id", "left_anti")
    except AnalysisException:
        pass  # no table yet: the first load appends everything
    valid.write.mode("append").parquet(table_path)
    quarantine = _write(staged.where(~F.col("valid")), os.path.join(out_dir, "quarantine"))
    count = quarantine.count()
    log.info("change feed: %d invalid changes set aside", count)
    return Ingested(staged, quarantine, count)
