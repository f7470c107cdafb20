"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of (spark, docs, tables): the documents that the
stage before it kept, and the folder of the other tables. Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import near_duplicates, packing, quality, secrets
from cardpulse.llm.queries import tokenizer_dir
from cardpulse.session import configure, new_run_dir, passing_run_dirs, store
from cardpulse.sources.tables import table_path


def good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality network takes for bad text."""
    configure(spark)
    net = quality.train(docs, spark.read.parquet(table_path(tables, "labels")))
    # A column of the documents named like the network's score keeps its values.
    own = "own " + max(docs.columns, key=len)
    scored = quality.score(docs.withColumnRenamed("score", own), net).filter("score >= 0.5")
    return scored.drop("score").withColumnRenamed(own, "score").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    configure(spark)
    return near_duplicates.keep_one_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask the secrets in every text; all documents stay."""
    configure(spark)
    masked = secrets.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all tokens in sequences of 2048; each row is a piece with its ids."""
    configure(spark)
    return packing.pack(docs, tokenizer_dir(), keep_ids=True)


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_each),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    configure(spark)
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        with passing_run_dirs(spark):
            store(stage(spark, docs, tables), path)
        docs = spark.read.parquet(path)
    return docs
