"""Streams stopped and restarted mid-way end in the batch result, losing and repeating nothing."""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tideline.operators import elevation as elev
from tideline.operators import sessions
from tideline.operators.changes import dedupe_changes
from tideline.sources.tables import Catalog
from tideline.streaming import edits, jobs

from conftest import study_dir


def split_into(source, folder, parts, seed):
    """Return writers that each add one shuffled slice of ``source`` as a Parquet file."""
    table = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    slices = np.array_split(order, parts)
    os.makedirs(folder, exist_ok=True)
    return [
        (lambda i=i, idx=idx: pq.write_table(table.take(idx), os.path.join(folder, f"part{i}.parquet")))
        for i, idx in enumerate(slices)
    ]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="tideline-stream-test-")


def test_cell_elevation_survives_restart(spark, scratch):
    samples = Catalog(spark, study_dir("sf0.001")).elevation()
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("cells-src", "cells-sink", "cells-ckpt"))
    writers = split_into(os.path.join(study_dir("sf0.001"), "elevation_samples.parquet"), src, 3, 11)
    writers[0]()
    jobs._run(jobs.start_cell_elevation(spark, src, sink, ckpt, pattern="*.parquet"))
    first = {r.cell: r.elevation for r in jobs.read_cell_elevation(spark, sink).collect()}
    writers[1]()
    writers[2]()
    jobs._run(jobs.start_cell_elevation(spark, src, sink, ckpt, pattern="*.parquet"))
    final = jobs.read_cell_elevation(spark, sink)
    assert rows(final, ["cell", "elevation"]) == rows(elev.elevation_grid(samples), ["cell", "elevation"])
    after = {r.cell: r.elevation for r in final.collect()}
    for cell, value in first.items():
        if value is not None:
            assert after[cell] <= value


def test_change_state_ignores_replays_and_late_rows(spark, scratch):
    changes = Catalog(spark, study_dir("odd")).changes()
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("chg-src", "chg-sink", "chg-ckpt"))
    writers = split_into(os.path.join(study_dir("odd"), "osm_changes.parquet"), src, 3, 5)
    for w in writers[:2]:
        w()
    jobs._run(jobs.start_change_state(spark, src, sink, ckpt, pattern="*.parquet"))
    writers[2]()
    jobs._run(jobs.start_change_state(spark, src, sink, ckpt, pattern="*.parquet"))
    got = jobs.read_change_state(spark, sink)
    distinct = dedupe_changes(changes)
    newest = distinct.groupBy("type", "id").agg(F.max("version").alias("version"))
    want = distinct.join(newest, ["type", "id", "version"]).select("type", "id", "version", "action")
    assert rows(got, ["type", "id", "version", "action"]) == rows(want, ["type", "id", "version", "action"])
    deleted = got.where(F.col("action") == "delete")
    assert deleted.where(F.col("lat").isNotNull() | F.col("tags").isNotNull()).count() == 0


def test_flooded_places_emitted_once(spark, scratch):
    from tideline.plans import queries as Q

    folder = study_dir("sf0.01")
    samples = Catalog(spark, folder).elevation()
    places = Q.settlement_features(spark, folder).select(
        "place_id", F.col("name").alias("place"), F.lit(1).alias("num_evacuees"), "cell"
    )
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("fl-src", "fl-sink", "fl-ckpt"))
    writers = split_into(os.path.join(folder, "elevation_samples.parquet"), src, 3, 2)
    writers[0]()
    jobs._run(jobs.start_flooded_places(spark, places, 30, src, sink, ckpt, pattern="*.parquet"))
    writers[1]()
    writers[2]()
    jobs._run(jobs.start_flooded_places(spark, places, 30, src, sink, ckpt, pattern="*.parquet"))
    emitted = spark.read.parquet(os.path.join(sink, "first_flooded"))
    assert emitted.groupBy("place_id").count().where(F.col("count") > 1).count() == 0
    got = jobs.read_flooded_places(spark, places, sink)
    want = Q.flooded_places(spark, folder, 30)
    assert rows(got, ["place_id"]) == rows(want, ["place_id"])


def test_a_late_edit_joins_two_sessions(spark, scratch):
    """Minutes of one editor's edits, made up here; the stream stops before the late one comes."""
    schema = "uid long, ts timestamp, type string, id long, version long, place boolean"
    at = lambda minute, n: (7, dt.datetime(2026, 12, 1) + dt.timedelta(minutes=minute), "node", n, 1, n % 2 == 0)
    known = spark.createDataFrame([at(0, 1), at(60, 2), (8, at(0, 1)[1], "way", 1, 1, False)], schema)
    feed = spark.read.parquet(os.path.join(study_dir("sf0.001"), "osm_changes.parquet")).limit(1).collect()[0].asDict()
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("edit-src", "edit-sink", "edit-ckpt"))
    full = spark.read.parquet(os.path.join(study_dir("sf0.001"), "osm_changes.parquet")).schema

    def arrive(*rows):
        made = [feed | dict(zip(["uid", "ts", "type", "id", "version"], r)) | {"tags": {"place": "town"}} for r in rows]
        spark.createDataFrame([[m[n] for n in full.names] for m in made], full).coalesce(1).write.mode("append").parquet(src)
        jobs._run(edits.start_edits(spark, src, sink, ckpt))
        found = edits.read_edit_sessions(spark, known, sink).where("uid = 7").orderBy("first_edit").collect()
        return [(r.first_edit, r.last_edit, r.edits, r.places) for r in found]

    minute = lambda m: at(m, 0)[1]
    assert arrive(at(181, 3), at(181, 3)) == [(minute(0), minute(60), 2, 1), (minute(181), minute(181), 1, 1)]
    assert arrive(at(121, 4)) == [(minute(0), minute(60), 2, 1), (minute(121), minute(181), 2, 2)]
    assert arrive(at(90, 5), at(60, 2)) == [(minute(0), minute(181), 5, 4)]


def test_sessions_do_not_depend_on_batches(spark, scratch):
    folder = study_dir("odd")
    source = os.path.join(folder, "osm_changes.parquet")
    known = sessions.edits(Catalog(spark, folder).osm(full=True))
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("all-edit-src", "all-edit-sink", "all-edit-ckpt"))
    for write in split_into(source, src, 2, 3):
        write()
        jobs._run(edits.start_edits(spark, src, sink, ckpt))
    every = known.unionByName(sessions.edits(Catalog(spark, folder).changes())).distinct()
    columns = ["uid", "first_edit", "last_edit", "edits", "places"]
    assert rows(edits.read_edit_sessions(spark, known, sink), columns) == rows(sessions.edit_sessions(every), columns)
