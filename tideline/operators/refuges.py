"""Where to open refuges so that the most people find one close by.

The most useful site comes first, then the one that serves most of those who are left, and so on. A site's
use changes only when a site is chosen that serves some of the same people. So each round chooses all sites
at once that no such rival outdoes; they would be chosen one by one in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.nearest import pairs_within
from tideline.sources.storage import stash


def refuge_sites(candidates: DataFrame, flooded: DataFrame, reach: int = 10) -> DataFrame:
    """Sites in order of choice, each with the people it serves that no earlier one does.

    A candidate (``place_id, place, cell``) serves all flooded places (``num_evacuees, cell``) at most
    ``reach`` steps away; of equally useful ones the lowest id comes first. Candidates of one cell serve the
    same people, so one stands for all, and people are summed up by cell: pairs are bounded by ``reach``.
    Columns: ``site_rank, place_id, place, people``.
    """
    if reach < 0:
        raise ValueError(f"reach must not be negative, got {reach}")
    sites = candidates.groupBy("cell").agg(F.min("place_id").alias("site"))
    people = flooded.where("num_evacuees > 0").groupBy("cell").agg(F.sum("num_evacuees").alias("people"))
    pairs = stash(pairs_within(people.withColumn("target", F.col("cell")), sites, -1, reach).drop("steps"), "served")
    of_site, of_target = Window.partitionBy("site"), Window.partitionBy("target")
    use = F.struct(F.col("use"), -F.col("site"))
    chosen = [pairs.select("site", F.col("people").alias("use")).where(F.lit(False))]
    while not pairs.isEmpty():
        rated = pairs.withColumn("use", F.sum("people").over(of_site)).withColumn("best", F.max(use).over(of_target) == use)
        rated = rated.withColumn("chosen", F.min("best").over(of_site))
        rated = stash(rated.withColumn("served", F.max("chosen").over(of_target)), "round")
        chosen.append(rated.where("chosen").select("site", "use").distinct())
        pairs = rated.where("not served").select("people", "target", "site")
    found = reduce(DataFrame.unionByName, chosen).join(
        candidates.select(F.col("place_id").alias("site"), "place"), "site"
    )
    return _ranked(found).select("site_rank", F.col("site").alias("place_id"), "place", F.col("use").alias("people"))


def _ranked(sites: DataFrame) -> DataFrame:
    """``sites`` numbered by falling use, then id. Ranges are numbered on their own and then moved up."""
    order = [F.desc("use"), F.asc("site")]
    ranges = stash(sites.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "site-ranges")
    sizes = ranges.groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(sizes.select("range", before.alias("before")), "range").withColumn("site_rank", within + F.col("before"))
