"""Look up a few documents among many by id, without moving the texts of the others.

A bit array of the ids goes to all workers. It may take a document for one of the few that isn't, so those
that it lets through are joined by id; the texts of all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAP = 1 << 15
_MOST = 1 << 28


def _split(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may be among ``ids``, and those that are not."""
    slots = min(max(1 << (16 * ids.count()).bit_length(), _MAP), _MOST)
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    at = (slot % _MAP).cast("int")
    maps = ids.where("doc_id is not null").groupBy(F.floor(slot / _MAP).alias("_map")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.floor(slot / _MAP) == F.col("_map")) & (F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1)
    return docs.join(F.broadcast(maps), found, "left_semi"), docs.join(F.broadcast(maps), found, "left_anti")


def join_few(docs: DataFrame, few: DataFrame) -> DataFrame:
    """``docs`` joined with ``few`` by ``doc_id``, where ``few`` holds a small share of them."""
    return _split(docs, few.select("doc_id"))[0].join(few, "doc_id")


def leave_out(docs: DataFrame, few: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``few``."""
    perhaps, others = _split(docs, few)
    return others.unionByName(perhaps.join(few, "doc_id", "left_anti"))
