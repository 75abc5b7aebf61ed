"""Writers for the job's outputs and for bucketed tables that later runs can join in place.

The writers of outputs take a folder that doesn't exist yet, such as one of a new export (see
``exports``), and return it. They never remove what an earlier run wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_relocation(moves: DataFrame, path: str, fmt: str = "orc") -> str:
    """Relocation table ``place, num_evacuees, destination``, sorted by place then destination.

    The sort is a range-partitioned global sort, so files and rows within them ascend;
    it runs only here, on the write path, never under the aggregates. When the moves
    carry ids they break ties, so the range partitioner can split a very common place
    name over several tasks instead of writing all its rows from one.
    """
    keys = [F.col("place").asc_nulls_first(), F.col("destination").asc_nulls_first()]
    keys += [F.col(c).asc_nulls_first() for c in ("place_id", "dest_id") if c in moves.columns]
    (
        moves.orderBy(*keys)
        .select("place", "num_evacuees", "destination")
        .write.format(fmt)
        .save(path)
    )
    return path


def write_population(population: DataFrame, path: str, fmt: str = "orc") -> str:
    """Population table ``destination, old_population, new_population``."""
    (
        population.select("destination", "old_population", "new_population")
        .write.format(fmt)
        .save(path)
    )
    return path


def input_mark(spark: SparkSession, path: str) -> str:
    """A short text that changes when the file or folder at ``path`` does."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found, size = files.getFileStatus(place), files.getContentSummary(place)
    state = [found.getPath().toString(), found.getModificationTime(), size.getLength(), size.getFileCount()]
    return hashlib.sha256(" ".join(map(str, state)).encode()).hexdigest()[:12]


def save_bucketed(
    df: DataFrame, table: str, path: str, buckets: int = 1188, column: str = "cell"
) -> str:
    """Save ``df`` as an external table bucketed and sorted by ``column``, unless it exists already.

    ``table`` should name the input and its state (see ``input_mark``), so that later runs on the same input
    find the table and join it in place. Rows are first hash-partitioned on the bucket column into
    exactly ``buckets`` partitions, which is the bucket function itself, so every task writes one bucket
    file instead of a file per bucket it happens to hold.
    """
    if not df.sparkSession.catalog.tableExists(table):
        (
            df.repartition(buckets, column)
            .write.bucketBy(buckets, column)
            .sortBy(column)
            .option("path", path)
            .saveAsTable(table)
        )
    return table


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a saved table back through the catalog, keeping its bucketing."""
    return spark.table(table)


def bucketed_join(spark: SparkSession, left: str, right: str, column: str = "cell") -> DataFrame:
    """Equi-join two tables bucketed alike on ``column``; neither side is shuffled."""
    return spark.table(left).join(spark.table(right), column)
