"""The operators applied to the tables of a folder (`<table>.parquet`)."""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import new_work_dir
from .conversation_repair import repair_report
from .decontamination import find_benchmark_text
from .hard_negatives import mine_hard_negatives
from .html_extraction import learn_extraction, main_text
from .language_id import language_of, learn_languages
from .language_model import score_texts
from .near_duplicates import near_duplicates
from .quality_rules import apply_rules
from .repeated_passages import remove_repeated_passages
from .sentencepiece_lattice import SentencePiece, read_pieces
from .staging import text_batches
from .token_files import read_token_files, write_token_files
from .toxicity import learn_toxicity, toxicity
from .url_filter import judge_urls


#: Hosts and paths of pages: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: The id that ends each document in token files.
END_ID = 2


def _remainder(n: int):
    """A fixed, even split of documents into n parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return text_batches(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it passes the base limits and all rules."""
    judged = apply_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.arrays_overlap("broken_rules", F.array(F.lit("too_short"), F.lit("repetitive")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "broken_rules")


@F.arrow_udf(StringType())
def words_sha256(texts: pa.Array) -> pa.Array:
    """SHA-256 of a text's words joined by single spaces."""
    return pa.array([sha256(b" ".join((t or "").encode().split())).hexdigest() for t in texts.to_pylist()], pa.string())


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays of each."""
    return near_duplicates(_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words hit, items, and where in the text."""
    found = find_benchmark_text(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_items, digest = F.size("items").cast("long"), F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", n_items.alias("n_items"), digest.alias("items_sha256"), "contaminated", "passages")


def sentencepiece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again."""
    pieces = SentencePiece(spark, read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), cached_words=1_000_000)
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("ids", pieces.encode("text"))
    exact = pieces.decode("ids") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", exact.alias("exact"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(_remainder(3) == 1, F.lit(False)))
    known = learn_languages(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", language_of(spark, known, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text(spark, learn_extraction(pages), "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_remainder(5) == 0, F.lit(False)))
    model = learn_toxicity(docs.where("NOT held_out"), _table(spark, folder, "labels").where(_remainder(5) != 0))
    return docs.select("doc_id", "held_out", toxicity(spark, model, "text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token files and return what they hold for every document."""
    target = new_work_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(_table(spark, folder, "documents"), target, tokenizer_file, END_ID), target)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from four fifths of them."""
    scored = score_texts(_table(spark, folder, "documents"), _remainder(5) != 1)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every web page's URL."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).drop("url")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of `embeddings`."""
    return mine_hard_negatives(embeddings, "vec_id % 100 = 0")


def conversation_faults(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and repair of each of `conversations` (conv_id); one of which no turn is left has none."""
    found = conversations.select("conv_id").distinct().join(repair_report(turns), "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
