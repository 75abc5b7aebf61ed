"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_class`` documents of each class, 0 and 1.

    They are those with the lowest hashes of their ids, so the choice is the same in every run. The
    sample is small enough to broadcast. Rows without an id or a label are left out.
    """
    known = labels.select("doc_id", label).dropna()
    zero, one = (known.where(F.col(label) == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1))
    return zero.unionByName(one)
