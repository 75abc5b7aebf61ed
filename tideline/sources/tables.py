"""Readers for the map snapshot, its change feed, the elevation raster, the water mask and rise requests.

Each reader declares the columns it needs with their types, checks that the source has
them and casts once at the scan, so later operators see one canonical schema whatever the
file format stored (for instance decimal coordinates in map exports). Only the listed
columns are selected, so Parquet and ORC scans prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAGS = T.MapType(T.StringType(), T.StringType())

OSM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", TAGS),
        T.StructField("version", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

OSM_OPTIONAL = T.StructType(
    [
        T.StructField("nds", T.ArrayType(T.LongType())),
        T.StructField("changeset", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("visible", T.BooleanType()),
    ]
)

ELEVATION_SCHEMA = T.StructType(
    [
        T.StructField("tile", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elevation", T.IntegerType()),
    ]
)

SEA_SCHEMA = T.StructType(
    [
        T.StructField("tile", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("surface", T.StringType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tags", TAGS),
        T.StructField("changeset", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived", T.TimestampType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("rise", T.StringType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType, optional: T.StructType | None = None) -> DataFrame:
    """Select and cast the declared columns; fail early when a required one is missing."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; has {sorted(present)}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if optional is not None:
        cols += [
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in optional.fields
            if f.name in present
        ]
    return df.select(*cols)


def _read(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("orc" if path.rstrip("/").endswith(".orc") else "parquet")
    return spark.read.format(fmt).load(path)


def read_osm(spark: SparkSession, path: str, fmt: str | None = None, full: bool = False) -> DataFrame:
    """Map snapshot: ``id, type, lat, lon, tags, version, ts`` (plus editor columns if ``full``).

    Coordinates stored as decimals are cast to doubles here, once.
    """
    return conform(_read(spark, path, fmt), OSM_SCHEMA, OSM_OPTIONAL if full else None)


def read_elevation(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Flattened raster, one row per sample: ``tile, lat, lon, elevation``."""
    return conform(_read(spark, path, fmt), ELEVATION_SCHEMA)


def read_sea_mask(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Flattened water mask, one row per sample: ``tile, lat, lon, surface``."""
    return conform(_read(spark, path, fmt), SEA_SCHEMA)


def read_changes(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Change feed, one row per entity version written."""
    return conform(_read(spark, path, fmt), CHANGES_SCHEMA)


def read_scenarios(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Requested sea-level rises, the rise kept as raw text."""
    return conform(_read(spark, path, fmt), SCENARIO_SCHEMA)


class Catalog:
    """The inputs of a study, found as ``<root>/<name>.parquet`` or ``<root>/<name>.orc``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Where a table is: its ORC export if that is all there is, else Parquet."""
        parquet, orc = (os.path.join(self.root, f"{name}.{kind}") for kind in ("parquet", "orc"))
        return orc if self._exists(orc) and not self._exists(parquet) else parquet

    def _exists(self, path: str) -> bool:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(place)

    def stored(self, name: str) -> DataFrame:
        """A table with its columns and types as stored."""
        return _read(self.spark, self.path(name), None)

    def osm(self, full: bool = False) -> DataFrame:
        return read_osm(self.spark, self.path("osm_entities"), full=full)

    def elevation(self) -> DataFrame:
        return read_elevation(self.spark, self.path("elevation_samples"))

    def sea_mask(self) -> DataFrame:
        return read_sea_mask(self.spark, self.path("sea_mask"))

    def changes(self) -> DataFrame:
        return read_changes(self.spark, self.path("osm_changes"))

    def scenarios(self) -> DataFrame:
        return read_scenarios(self.spark, self.path("rise_scenarios"))
