"""From raw documents to packed training sequences.

Each stage takes a session, the documents its predecessor kept, and the folder of
tables; ``run`` applies them in turn and stores each result in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import line_quality, near_copies, packing, repeated_lines, source_mixing
from shelfwatch.llm.jobs import source_levels
from shelfwatch.llm.shipping import ship_library

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line field finds good; it learns from all labels."""
    ship_library(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = line_quality.score_quality(docs, line_quality.train_quality(docs, labels))
    good = scores.filter(F.col("score") >= LEAST_QUALITY).select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines seen earlier; documents of which nothing else is left go."""
    ship_library(spark)
    cleaned = repeated_lines.drop_repeated_lines(docs)
    left = cleaned.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-copies (five-word shingles, 80 %)."""
    ship_library(spark)
    copies = near_copies.near_copy_groups(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Large sources toned down, small ones repeated at most once."""
    mixed = source_mixing.mix_sources(docs, source_levels(docs), temper=0.7, copies_column="__copies")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).drop("__copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training windows of up to 4096 tokens."""
    ship_library(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = near_copies.stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
