"""Cleans the table `documents` into training data, one stage after another.

Each stage takes what its predecessor kept and is written before the next one
reads it. `run` applies all of them to a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.llm.decontamination import find_benchmark_text
from cohortmart.llm.near_duplicates import near_duplicates
from cohortmart.llm.quality_rules import apply_rules
from cohortmart.llm.repeated_passages import remove_repeated_passages
from cohortmart.llm.sentencepiece_lattice import SentencePiece, read_pieces
from cohortmart.llm.staging import staged, text_batches


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return apply_rules(text_batches(docs)).where("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each id; rows without an id stay."""
    dropped = near_duplicates(text_batches(docs)).where("NOT kept").select("doc_id").distinct()
    left = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return left.select(docs.columns).union(docs.where("doc_id IS NULL"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which no word is left."""
    cut = remove_repeated_passages(text_batches(docs)).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark items."""
    return find_benchmark_text(text_batches(docs), spark.read.parquet(f"{folder}/benchmark.parquet")).where("NOT contaminated").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text."""
    pieces = SentencePiece(spark, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return text_batches(docs).withColumn("piece_ids", pieces.encode("text"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
