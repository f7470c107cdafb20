"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import byte_bpe, main_text, near_duplicates, near_vectors, nearest, packing, quality, secrets
from cardpulse.llm import sentence_pieces
from cardpulse.llm import token_counts as counts
from cardpulse.session import configure
from cardpulse.sources.tables import table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables, name))


def tokenizer_dir() -> str:
    """Folder of the tokenizer files, the same path on every machine."""
    return os.environ["TOKENIZER_DIR"]


def secret_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts per kind and the spans found."""
    return secrets.secret_report(_table(spark, tables, "documents"))


def minhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = _table(spark, tables, "documents")
    return near_duplicates.near_duplicates(docs, words_each=3, percent=85)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024."""
    return counts.token_counts(_table(spark, tables, "documents"), tokenizer_dir())


def quality_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is good text, learned from ``labels``."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    net = quality.train(docs, _table(spark, tables, "labels"))
    return quality.score(docs, net, keep=["doc_id"]).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def best_fit_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack(_table(spark, tables, "documents"), tokenizer_dir())


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    folder = tokenizer_dir()
    coded = byte_bpe.encode(_table(spark, tables, "documents"), folder)
    return byte_bpe.decode(coded, folder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    folder = tokenizer_dir()
    coded = sentence_pieces.encode(_table(spark, tables, "documents"), folder)
    return sentence_pieces.decode(coded, folder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, tables, "pages")
    return main_text.extract(pages, keep=["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def embedding_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(_table(spark, tables, "embeddings"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
