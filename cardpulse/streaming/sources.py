"""Streaming sources: the payment log, the output topics and the landing.

Offline, a log is a folder of Parquet files with the Kafka source's columns;
with a Kafka connector on the classpath, :func:`kafka_stream` reads the same
columns from the broker (that path is not exercised by the tests here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.session import configure
from cardpulse.sources.tables import LANDING_SCHEMA, LOG_SCHEMA, OUTPUT_LOG_SCHEMA
from cardpulse.streaming.tables import file_system


def _files(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """Parquet files below ``path``, or the single file that it names."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    place, fs = file_system(spark, path)
    if fs.getFileStatus(place).isFile():
        # A stream watches folders: take only this file of its folder.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The payment log as a stream of Parquet files (earliest first)."""
    return _files(spark, path, LOG_SCHEMA, files_per_trigger)


def output_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The alert and reject topics as a stream of Parquet files."""
    return _files(spark, path, OUTPUT_LOG_SCHEMA, files_per_trigger)


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed payment rows as a stream of Parquet files."""
    return _files(spark, path, LANDING_SCHEMA, files_per_trigger)


def landing_jsonl_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed JSON-lines files, read with the fixed typed schema; the
    source file of every line is kept for auditing."""
    from pyspark.sql import functions as F

    configure(spark)
    schema = ", ".join(
        c for c in LANDING_SCHEMA.split(", ") if not c.startswith(("source_file", "arrival"))
    )
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(path).withColumn("source_file", F.col("_metadata.file_path"))


def kafka_stream(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """A Kafka subscription from the earliest offset, with the log columns."""
    configure(spark)
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )
