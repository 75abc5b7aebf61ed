"""Edit sessions from a change feed that keeps arriving.

The stream writes what sessions need of each batch of changes, and sessions are drawn over all edits
written so far. So a late edit counts whenever it comes and may join two sessions, and there is no state
to keep for editors who are long gone. A batch that runs again after a failure overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.sessions import EDIT_SCHEMA, edit_sessions, edits
from tideline.sources.storage import fresh_folder
from tideline.sources.tables import CHANGES_SCHEMA, conform
from tideline.streaming.jobs import _batches, _epoch_writer, _run, file_stream


def start_edits(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that collects the edits of the change feed."""
    changes = conform(file_stream(spark, folder, pattern, max_files), CHANGES_SCHEMA)
    write = _epoch_writer(sink)
    writer = changes.writeStream.foreachBatch(lambda batch, epoch: write(edits(batch), epoch))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_edit_sessions(spark: SparkSession, known: DataFrame, sink: str, gap_minutes: float = 60) -> DataFrame:
    """The sessions over ``known`` edits and all those that the stream has written."""
    streamed = _batches(spark, sink, EDIT_SCHEMA).select(*known.columns)
    return edit_sessions(known.unionByName(streamed).distinct(), gap_minutes)


def stream_edit_sessions(
    spark: SparkSession,
    known: DataFrame,
    folder: str,
    gap_minutes: float = 60,
    pattern: str = "*.parquet",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every change file present now and return the sessions."""
    sink = sink or fresh_folder(spark, "edits")
    checkpoint = checkpoint or fresh_folder(spark, "edits-checkpoint")
    _run(start_edits(spark, folder, sink, checkpoint, pattern, max_files))
    return read_edit_sessions(spark, known, sink, gap_minutes)
