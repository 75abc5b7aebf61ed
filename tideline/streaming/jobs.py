"""Structured Streaming jobs over files that keep arriving: raster tiles and map changes.

Each job keeps its running state in Spark's state store (the per-cell minimum, the
newest version of each entity), which lives in the query's checkpoint folder, so a
stopped and restarted query resumes where it left off and neither loses nor repeats a
file. Updated rows go to a sink folder as one sub-folder per micro-batch
(``epoch=N``); a batch that is replayed after a failure overwrites its own folder, so
the sink is exactly-once. Readers fold the batches: the minimum only falls and versions
only grow, so folding the batches equals the final state.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.elevation import sample_cells
from tideline.sources.storage import fresh_folder
from tideline.sources.tables import CHANGES_SCHEMA, ELEVATION_SCHEMA, conform


def file_stream(
    spark: SparkSession, folder: str, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    ``folder`` may be a single file too. Spark streams one only where the path is a pattern, so
    the last letter is written as a set of one.
    The stored schema is taken from the files present at start; columns are then cast
    to the declared schema by the caller.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = folder.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"epoch={epoch}"))

    return write


def _batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batches written to ``sink`` so far; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- lowest elevation per cell ---------------------------------------------------------


def start_cell_elevation(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the lowest elevation of every fine cell."""
    samples = conform(file_stream(spark, folder, pattern, max_files), ELEVATION_SCHEMA)
    cells = sample_cells(samples).groupBy("cell").agg(F.min("elevation").alias("elevation"))
    writer = (
        cells.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cell_elevation(spark: SparkSession, sink: str) -> DataFrame:
    """The current cell table: the lowest elevation each cell has reported."""
    return (
        _batches(spark, sink, "cell bigint, elevation int")
        .groupBy("cell")
        .agg(F.min("elevation").alias("elevation"))
    )


def stream_cell_elevation(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every file present now and return the resulting cell table."""
    sink = sink or fresh_folder(spark, "cell-elevation")
    checkpoint = checkpoint or fresh_folder(spark, "cell-elevation-checkpoint")
    _run(start_cell_elevation(spark, folder, sink, checkpoint, pattern, max_files))
    return read_cell_elevation(spark, sink)


# -- current state of changed entities -------------------------------------------------

STATE_COLUMNS = ["version", "action", "lat", "lon", "tags", "ts"]
STATE_SCHEMA = (
    "type string, id bigint, version bigint, action string, lat double, lon double, "
    "tags map<string,string>, ts timestamp, change_id bigint"
)


def start_change_state(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the newest change of every entity.

    The newest is the highest version (then the highest change id), whatever order the
    rows arrive in, so late rows and replays never replace a newer state.
    """
    changes = conform(file_stream(spark, folder, pattern, max_files), CHANGES_SCHEMA)
    state = (
        changes.groupBy("type", "id")
        .agg(
            F.max_by(
                F.struct(*STATE_COLUMNS, "change_id"), F.struct("version", "change_id")
            ).alias("s")
        )
        .select("type", "id", "s.*")
    )
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_change_state(spark: SparkSession, sink: str) -> DataFrame:
    """One row per changed entity from its newest change; deletes keep their row, without values."""
    rows = _batches(spark, sink, STATE_SCHEMA)
    return (
        rows.groupBy("type", "id")
        .agg(F.max_by(F.struct(*STATE_COLUMNS), F.struct("version", "change_id")).alias("s"))
        .select("type", "id", "s.*")
        .withColumns({c: F.when(~F.col("action").eqNullSafe("delete"), F.col(c)) for c in ("lat", "lon", "tags")})
    )


def stream_osm_changes(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every change file present now and return the current-state table."""
    sink = sink or fresh_folder(spark, "change-state")
    checkpoint = checkpoint or fresh_folder(spark, "change-state-checkpoint")
    _run(start_change_state(spark, folder, sink, checkpoint, pattern, max_files))
    return read_change_state(spark, sink)


# -- places flooding as samples arrive -------------------------------------------------

FLOOD_SCHEMA = "place_id bigint, place string, num_evacuees int, elevation int"


def start_flooded_places(
    spark: SparkSession,
    places: DataFrame,
    rise: int,
    folder: str,
    sink: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that reports each place once, in the batch where it first floods.

    ``places`` is static: ``place_id, place, num_evacuees, cell``. Samples are first cut
    to the cells that hold a place (a stream-static semi-join), so the state holds one
    minimum per populated cell. Each batch writes the cells whose minimum fell and the
    places that flooded for the first time; the emitted set of earlier batches is read
    back to keep every place to one emission.
    """
    place_cells = places.select("cell").where(F.col("cell").isNotNull()).distinct()
    samples = conform(file_stream(spark, folder, pattern, max_files), ELEVATION_SCHEMA)
    cells = (
        sample_cells(samples)
        .join(place_cells, "cell", "left_semi")
        .groupBy("cell")
        .agg(F.min("elevation").alias("elevation"))
    )
    cell_sink = os.path.join(sink, "cells")
    first_sink = os.path.join(sink, "first_flooded")

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(cell_sink, f"epoch={epoch}"))
        flooded = (
            spark.read.parquet(os.path.join(cell_sink, f"epoch={epoch}"))
            .where(F.col("elevation") <= rise)
            .join(places, "cell")
        )
        earlier = _batches(spark, first_sink, FLOOD_SCHEMA + ", epoch int").where(
            F.col("epoch") < epoch
        )
        fresh = flooded.join(earlier.select("place_id"), "place_id", "left_anti")
        fresh.select("place_id", "place", "num_evacuees", "elevation").write.mode(
            "overwrite"
        ).parquet(os.path.join(first_sink, f"epoch={epoch}"))

    writer = (
        cells.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_flooded_places(spark: SparkSession, places: DataFrame, sink: str) -> DataFrame:
    """Every place emitted so far, with its cell's current lowest elevation."""
    emitted = _batches(spark, os.path.join(sink, "first_flooded"), FLOOD_SCHEMA + ", epoch int")
    current = read_cell_elevation(spark, os.path.join(sink, "cells"))
    return (
        emitted.select("place_id", "place", "num_evacuees")
        .join(places.select("place_id", "cell"), "place_id")
        .join(current, "cell")
        .select("place_id", "place", "num_evacuees", "elevation")
    )


def stream_flooded_places(
    spark: SparkSession,
    places: DataFrame,
    rise: int,
    folder: str,
    pattern: str = "*.parquet",
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every sample file present now and return the flooded places."""
    sink = sink or fresh_folder(spark, "flooded-stream")
    checkpoint = checkpoint or fresh_folder(spark, "flooded-stream-checkpoint")
    _run(
        start_flooded_places(spark, places, rise, folder, sink, checkpoint, pattern, max_files)
    )
    return read_flooded_places(spark, places, sink)
