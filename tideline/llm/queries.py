"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (
    bpe,
    jaccard,
    language_model,
    lexical_search,
    nearest_vectors,
    packing,
    piece_codec,
    quality,
    repeated_bytes,
    repeated_passages,
    token_counts,
    toxicity,
    vector_codes,
    wavelet,
)
from tideline.sources.storage import fresh_folder, stash


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and the learned rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counts = stash(quality.text_statistics(docs).drop("text"), "text-statistics")
    rules = quality.learn_rules(counts, read(spark, data_dir, "labels"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.withColumns({"base_failed": base_failed, "failed_rule": quality.failed_rule(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every text in a model learned from six sevenths of the documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = read(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as ids of a SentencePiece model, checked against the original library and by decoding."""
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return piece_codec.encode_texts(read(spark, data_dir, "documents"), f.read())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document, linked by nine tenths of their three-word shingles."""
    return jaccard.link_documents(read(spark, data_dir, "documents"), percent=90, size=3)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs)
    kept = F.array_join(quality.split_words(F.col("text")), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    left = repeated_bytes.remove_repeated_bytes(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tokens of which document stand where in training sequences of 1024 tokens."""
    tokenizer = bpe.read_tokenizer(bpe.tokenizer_file())
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer, keep_ids=False).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in searchable token files written for the corpus."""
    path = fresh_folder(spark, "token-files")
    tokenizer = bpe.read_tokenizer(bpe.tokenizer_file())
    wavelet.write_token_files(read(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    docs = wavelet.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return docs.join(wavelet.shard_starts(spark, path), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in eight bytes, what that loses, and the loss of all embeddings with its label."""
    rows = read(spark, data_dir, "embeddings")
    kept, books = vector_codes.fit_codebooks(rows)
    coded = stash(vector_codes.encode_vectors(kept, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(books.text() if books else ""), 256).alias("codebooks_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether that is too many for 4096."""
    with open(bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        counts = token_counts.count_tokens(read(spark, data_dir, "documents"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
