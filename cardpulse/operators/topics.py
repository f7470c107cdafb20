"""Diagnostics of a partitioned log: partition load, key stability, read
order, heavy keys and offset ranges. Keys are message keys (bytes), not
payload fields.

Everything starts from per-(partition, key) counts, an aggregate that
combines map-side, so a hot key or partition costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.text import utf8_lossy


def _keyed(key) -> F.Column:
    return key.isNotNull() & (F.length(key) > 0)


def key_counts(records: DataFrame) -> DataFrame:
    """Records per (topic, partition, message key); null and empty keys stay
    as their own groups so they count as messages."""
    return records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("messages"))


def partition_load(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Messages, share and distinct keys per listed partition of one topic,
    empty partitions included, plus a total row with partition null."""
    return load_from_counts(key_counts(records), listed)


def load_from_counts(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """:func:`partition_load` from per-(partition, key) message counts."""
    per_partition = counts.groupBy("partition").agg(
        F.sum("messages").alias("messages"),
        F.count_if(_keyed(F.col("key"))).alias("distinct_keys"),
    )
    total = counts.agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("total"))
    topic_keys = (
        counts.filter(_keyed(F.col("key")))
        .select("key")
        .distinct()
        .agg(F.count(F.lit(1)).alias("distinct_keys"))
    )
    rows = (
        listed.join(per_partition, "partition", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "partition",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.when(F.col("total") > 0, 100.0 * F.coalesce("messages", F.lit(0)) / F.col("total"))
            .otherwise(F.lit(0.0))
            .alias("pct_messages"),
            F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        )
    )
    total_row = total.crossJoin(topic_keys).select(
        F.lit(None).cast("int").alias("partition"),
        F.col("total").cast("long").alias("messages"),
        F.lit(100.0).alias("pct_messages"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
    )
    return rows.unionByName(total_row)


def topic_load(records: DataFrame, listed: DataFrame) -> DataFrame:
    """As :func:`partition_load` for several topics at once, share taken
    within each topic, without total rows. ``listed`` has topic, partition."""
    counts = key_counts(records)
    per_partition = counts.groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"),
        F.count_if(_keyed(F.col("key"))).alias("distinct_keys"),
    )
    joined = listed.join(per_partition, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
    )
    per_topic = Window.partitionBy("topic")
    total = F.sum("messages").over(per_topic)
    return joined.select(
        "topic",
        "partition",
        "messages",
        F.when(total > 0, 100.0 * F.col("messages") / total).otherwise(F.lit(0.0)).alias(
            "pct_messages"
        ),
        "distinct_keys",
    )


def unstable_keys(records: DataFrame) -> DataFrame:
    """Message keys seen in two or more partitions (compared as bytes)."""
    counts = key_counts(records).filter(_keyed(F.col("key")))
    return (
        counts.groupBy("key")
        .agg(
            F.sort_array(F.collect_set("partition")).alias("partitions"),
            F.sum("messages").alias("messages"),
        )
        .filter(F.size("partitions") > 1)
        .select(utf8_lossy(F.col("key")).alias("key"), "partitions", "messages")
    )


def order_violations(records: DataFrame, listed: DataFrame, slices: int = 1024) -> DataFrame:
    """Per listed partition, records whose offset is not above the offset of
    the record read just before them from that partition (read order
    ``read_seq``; the first record is compared with -1).

    Each partition's read sequence is cut into ``slices`` ranges of
    ``read_seq``; neighbours are compared inside a range, and the first row
    of a range is compared with the last row of the partition's previous
    non-empty range. A hot partition is thus spread over many tasks.
    """
    bounds = records.agg(F.min("read_seq").alias("lo"), F.max("read_seq").alias("hi"))
    width = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(slices)))
    rows = records.select("partition", "offset", "read_seq").crossJoin(F.broadcast(bounds)).select(
        "partition",
        "offset",
        "read_seq",
        F.floor((F.col("read_seq") - F.col("lo")) / width).cast("long").alias("slice"),
    )
    in_slice = Window.partitionBy("partition", "slice").orderBy("read_seq")
    with_prev = rows.select(
        "partition", "slice", "offset", "read_seq", F.lag("offset").over(in_slice).alias("prev")
    )
    inner = with_prev.filter(F.col("prev").isNotNull() & (F.col("offset") <= F.col("prev")))
    inner_counts = inner.groupBy("partition").agg(F.count(F.lit(1)).alias("inner"))
    ends = rows.groupBy("partition", "slice").agg(
        F.min_by("offset", "read_seq").alias("first_offset"),
        F.max_by("offset", "read_seq").alias("last_offset"),
    )
    across = Window.partitionBy("partition").orderBy("slice")
    edges = ends.select(
        "partition",
        (F.col("first_offset") <= F.coalesce(F.lag("last_offset").over(across), F.lit(-1))).alias("bad"),
    )
    edge_counts = edges.groupBy("partition").agg(F.count_if("bad").alias("edges"))
    return (
        listed.join(inner_counts, "partition", "left")
        .join(edge_counts, "partition", "left")
        .select(
            "partition",
            (F.coalesce("inner", F.lit(0)) + F.coalesce("edges", F.lit(0))).cast("long").alias(
                "violations"
            ),
        )
    )


def heavy_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Message keys holding at least ``min_share`` of all records, with their
    counts. Counts are exact: the per-key aggregate combines map-side, and
    only keys above the share survive the filter."""
    counts = records.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.filter(_keyed(F.col("key")))
        .crossJoin(F.broadcast(total))
        .filter(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select(utf8_lossy(F.col("key")).alias("key"), F.col("n").alias("est_records"))
    )


def approx_keys(records: DataFrame, listed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct message keys per listed partition."""
    est = (
        records.filter(_keyed(F.col("key")))
        .groupBy("partition")
        .agg(F.approx_count_distinct("key", rsd).alias("approx"))
    )
    return listed.join(est, "partition", "left").select(
        "partition", F.coalesce("approx", F.lit(0)).cast("double").alias("approx_distinct_keys")
    )


def offset_ranges(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Per listed (topic, partition): records, lowest and highest offset and
    time; nulls and 0 messages for an empty partition."""
    agg = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return listed.join(agg, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        "first_offset",
        "last_offset",
        "first_ts",
        "last_ts",
    )


def repeated_records(log: DataFrame) -> DataFrame:
    """(partition, offset) identities stored in more than one row."""
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("partition", "offset", "copies")
    )
