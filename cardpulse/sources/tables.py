"""Batch readers with fixed schemas.

Each table is a folder of Parquet files named ``<table>.parquet`` below a
tables folder. Schemas are declared, never inferred, so a malformed file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import configure, materialize

PAYMENT_TOPIC = "card-transactions"
PROCESSED_TOPIC = "transactions-processed"
ALERT_TOPIC = "fraud-alerts"
REJECTED_TOPIC = "transactions-rejected"

# Columns of a captured log record, as a Kafka source delivers them, plus the
# order in which the capture read each record.
LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, read_seq bigint"
)
OUTPUT_LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
LANDING_SCHEMA = (
    "event_id string, key string, event_time string, customer_id string, "
    "merchant_id string, amount bigint, currency string, country string, "
    "channel string, status string, schema_version string, arrival_ts timestamp, "
    "arrival_seq bigint, source_file string"
)
PARTITIONS_SCHEMA = (
    "topic string, partition int, leader_broker int, replicas int, "
    "cleanup_policy string, retention_hours int"
)

RECORD_ID = ["topic", "partition", "offset"]

# Positions that may be sent to every executor: 2 million take about 50 MB.
MOST_SENT = 2_000_000


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables: str, name: str, schema: str) -> DataFrame:
    configure(spark)
    return spark.read.schema(schema).parquet(table_path(tables, name))


def payment_log(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records of the payment topic, copies included."""
    return _read(spark, tables, "payment_log", LOG_SCHEMA)


def output_log(spark: SparkSession, tables: str) -> DataFrame:
    """Raw records of the alert and reject topics, copies included."""
    return _read(spark, tables, "output_log", OUTPUT_LOG_SCHEMA)


def landing(spark: SparkSession, tables: str) -> DataFrame:
    """Typed JSON-lines landing of payments, copies included."""
    return _read(spark, tables, "payment_events", LANDING_SCHEMA)


def topic_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """The partition list of every topic."""
    return _read(spark, tables, "topic_partitions", PARTITIONS_SCHEMA)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset).

    A record captured twice is stored as identical rows, so any copy may
    stand for it. The aggregate hashes on the full identity, which spreads
    evenly even when one card or partition is hot.
    """
    return log.dropDuplicates(RECORD_ID)


def without_copies(log: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``distinct_records`` for rows with bodies: copies are found by their
    identities alone, and only the copied records are shuffled whole, unless
    they are too many to name to every executor."""
    counts = log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("rows"))
    copied = materialize(counts.filter("rows > 1").drop("rows"), "copied")
    found = copied.count()
    if found > most_sent:
        return distinct_records(log)
    if not found:
        return log
    same = reduce(and_, [log[c].eqNullSafe(copied[c]) for c in RECORD_ID])
    copied = F.broadcast(copied)
    return log.join(copied, same, "left_anti").unionByName(distinct_records(log.join(copied, same, "left_semi")))


# Bits that mark keys in ``split_by``: 32 MB, however many keys there are.
MARKS = 1 << 28


def split_by(rows: DataFrame, named: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``keys`` are surely not among those of
    ``named``, and the others, among them a few that are not either.

    Each named key sets one bit of a bitmap that goes to every executor, so no
    row moves. An exact join then has to shuffle the second part alone.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1  # the bitmap functions count from 1
    bits = named.select(F.bitmap_bucket_number(mark).alias("_page"), F.bitmap_bit_position(mark).alias("_bit"))
    pages = bits.repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    pages = F.broadcast(materialize(pages, "marks"))
    bit = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    same = (F.bitmap_bucket_number(mark) == F.col("_page")) & marked
    return rows.join(pages, same, "left_anti"), rows.join(pages, same, "left_semi")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A log stored in few large files already scans in parallel; a small log
    in one file would otherwise be validated by a single task.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)


def listed_partitions(partitions: DataFrame, topic: str) -> DataFrame:
    """Partition numbers listed for one topic."""
    return (
        partitions.filter(F.col("topic") == topic)
        .select("partition")
        .dropDuplicates(["partition"])
    )
