"""The corpus jobs over a folder of tables: each takes a session and the folder.

``documents`` holds the texts (doc_id, text, lang, source), ``labels`` marks some of
them (quality, toxic), ``embeddings`` holds vectors (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    fill_in_middle,
    inner_products,
    language_id,
    line_quality,
    near_copies,
    nearest_vectors,
    packing,
    repeated_lines,
    repeated_passages,
    source_mixing,
    token_counts,
    toxicity,
)
from .shipping import ship_library


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; documents of fold 0 of 5 are never learned from."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    field = line_quality.train_quality(documents, labels.filter(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label")))
    return line_quality.score_quality(documents, field).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "lines"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE token count of every document, and whether it exceeds 1024."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; documents of fold 2 of 4 are never learned from."""
    documents = _table(spark, source_dir, "documents")
    models = language_id.train_language_models(documents.filter(fold("doc_id", 4) != 2))
    return language_id.identify_languages(documents, models).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 1 of 3 are never learned from."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.filter(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of training windows, with a checksum of each piece's ids."""
    packed = packing.pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window_tokens", "step_group"
    )


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return near_copies.near_copy_groups(_table(spark, source_dir, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by approximate search."""
    return nearest_vectors.nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def highest_embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty highest quantised inner products of every twentieth vector, exactly."""
    return inner_products.highest_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, up to one word."""
    return repeated_lines.drop_repeated_lines(_table(spark, source_dir, "documents"))


def source_levels(documents: DataFrame) -> list[Column]:
    """Collection, language and source of each document. Sources are numbered; five in a row form a collection."""
    number = F.regexp_extract(F.coalesce(documents["source"], F.lit("")), r"(\d{1,9})$", 1)
    return [F.when(number != "", F.floor(F.try_to_number(number, F.lit("999999999")) / 5)), documents["lang"], documents["source"]]


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents chosen, and how often, when large sources are toned down and small ones repeated."""
    documents = _table(spark, source_dir, "documents")
    return source_mixing.mix_sources(documents, source_levels(documents), temper=0.7)


def middle_last_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of fill-in-the-middle samples of all documents, and of the texts rebuilt from them."""
    samples = fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents"))
    return fill_in_middle.sample_digests(samples).withColumnRenamed("key", "doc_id")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, source_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
