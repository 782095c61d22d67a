"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents again;
the last returns where their tokens lie in the sequences.  Between stages the documents
are written as Parquet, so that a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import jaccard_join, mixing, packing, quality, repeats
from ridemart.llm.stored import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike text of their language."""
    return quality.keep_good(docs.select(*COLUMNS), _tokenizer(quality.MODEL))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.keep_first(docs.select(*COLUMNS)).select(*COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier documents; a document with no words left goes."""
    left = repeats.remove_repeats(docs, ("doc_id", "lang", "source")).filter("n_removed < n_words OR n_words = 0")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their target weights.

    The one document of a source that the mix takes in part is rounded to whole copies.
    """
    mixed = mixing.mix(docs.select(*COLUMNS, mixing.word_count("text").alias("size")))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(packing.tokenized_pieces(docs, _tokenizer(packing.TOKENIZER)))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
