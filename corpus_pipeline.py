"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept, and the folder with the other tables. All
but the last return documents with the columns they came with, whatever these are called.

A NULL text counts as empty, and no stage changes it; if it is kept, it ends as an end token alone. Texts
of any length are judged and packed whole. Of repeated texts one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import bpe, jaccard, packing, quality, repeated_passages, toxicity
from tideline.llm.few_documents import leave_out
from tideline.llm.labelled import labelled_sample
from tideline.sources.storage import stash


def _aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but id and text set aside in one, where no column of an operator can
    replace them, and the columns that bring them back."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"{c}_") for c in others)).alias("others"))
    return packed, [F.col("others")[f"{c}_"].alias(c) if c in others else F.col(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity is 0.7 or more."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    packed, columns = _aside(docs)
    return toxicity.score_toxicity(packed, model, "score").where("score < 0.7").select(*columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str, per_class: int = 10_000) -> DataFrame:
    """Leave out documents that meet a learned rule for poor quality.

    The rules are learned from at most ``per_class`` good and as many poor documents. Each text is then
    judged within its own row, so that no text is moved.
    """
    sample = labelled_sample(spark.read.parquet(f"{data_dir}/labels.parquet"), "quality", per_class)
    known = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    rules = quality.learn_rules(quality.text_statistics(known), sample)
    counted = quality.text_statistics(docs.select(F.struct("*").alias("document"), "text"))
    return counted.where(quality.failed_rule(rules).isNull()).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of documents that share four fifths of their shingles the first one."""
    groups = jaccard.link_documents(docs, percent=80, size=5)
    copies = stash(groups.where("component_id <> doc_id").select("doc_id"), "copies")
    return leave_out(docs, copies)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents that this leaves empty go."""
    packed, columns = _aside(docs)
    left = repeated_passages.remove_repeated_passages(packed)
    return left.where((F.col("n_words") == 0) | (F.col("n_removed") < F.col("n_words"))).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, bpe.read_tokenizer(bpe.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``, each written and read again for the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
