"""Topic diagnostics: partition load, key stability, read order, heavy keys,
offset ranges and capture copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import topics
from cardpulse.plans.outputs import write_table
from cardpulse.session import new_run_dir
from cardpulse.sources import tables as T


def _payment_records(spark: SparkSession, tables: str) -> DataFrame:
    log = T.payment_log(spark, tables).filter(F.col("topic") == T.PAYMENT_TOPIC)
    return T.distinct_records(log)


def _listed(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    return T.listed_partitions(T.topic_partitions(spark, tables), topic)


def partition_load(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, share and distinct keys per payment-topic partition, plus totals."""
    return topics.partition_load(
        _payment_records(spark, tables), _listed(spark, tables, T.PAYMENT_TOPIC)
    )


def unstable_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Message keys seen in more than one partition of the payment topic."""
    return topics.unstable_keys(_payment_records(spark, tables))


def order_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition, records read with an offset not above the previous one."""
    return topics.order_violations(
        _payment_records(spark, tables), _listed(spark, tables, T.PAYMENT_TOPIC)
    )


def heavy_hitter_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Message keys holding at least 1% of the payment topic's records."""
    return topics.heavy_keys(_payment_records(spark, tables), 0.01)


def approx_partition_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct message keys per payment-topic partition."""
    return topics.approx_keys(
        _payment_records(spark, tables), _listed(spark, tables, T.PAYMENT_TOPIC)
    )


def topic_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Record count and offset/time range of every listed topic partition."""
    cols = ["topic", "partition", "offset", "timestamp"]
    records = T.distinct_records(
        T.payment_log(spark, tables).select(*cols).unionByName(T.output_log(spark, tables).select(*cols))
    )
    listed = T.topic_partitions(spark, tables).select("topic", "partition").dropDuplicates()
    return topics.offset_ranges(records, listed)


def output_partition_load(spark: SparkSession, tables: str) -> DataFrame:
    """Partition load of the alert and reject topics."""
    out_topics = [T.ALERT_TOPIC, T.REJECTED_TOPIC]
    records = T.distinct_records(T.output_log(spark, tables)).filter(F.col("topic").isin(*out_topics))
    listed = (
        T.topic_partitions(spark, tables)
        .filter(F.col("topic").isin(*out_topics))
        .select("topic", "partition")
        .dropDuplicates()
    )
    return topics.topic_load(records, listed)


def repeated_capture_records(spark: SparkSession, tables: str) -> DataFrame:
    """Log records captured more than once."""
    return topics.repeated_records(T.payment_log(spark, tables))


def run_skew_report(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Skew report of the payment topic written below ``out``: per-partition
    load with totals, keys seen in several partitions and offset order
    violations, each with a yes/no verdict. Returns the load table."""
    records = _payment_records(spark, tables)
    listed = _listed(spark, tables, T.PAYMENT_TOPIC)
    write_table(topics.partition_load(records, listed), f"{out}/partition_load")
    write_table(topics.unstable_keys(records), f"{out}/unstable_keys")
    write_table(topics.order_violations(records, listed), f"{out}/order_violations")
    unstable = spark.read.parquet(f"{out}/unstable_keys")
    violations = spark.read.parquet(f"{out}/order_violations")
    verdicts = unstable.agg(F.count(F.lit(1)).alias("unstable_keys")).crossJoin(
        violations.agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("order_violations"))
    ).select(
        "unstable_keys",
        (F.col("unstable_keys") == 0).alias("keys_stable"),
        "order_violations",
        (F.col("order_violations") == 0).alias("offsets_ordered"),
    )
    write_table(verdicts, f"{out}/verdicts")
    return spark.read.parquet(f"{out}/partition_load")


def partition_skew_report_run(spark: SparkSession, tables: str) -> DataFrame:
    """The skew report job; returns the per-partition load with totals."""
    return run_skew_report(spark, tables, new_run_dir(spark, "skew-report"))


# Reference SQL (DuckDB dialect) over views named like the tables; tests
# compare the Spark queries above with them.

DISTINCT_PAYMENT_RECORDS = """
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM payment_log WHERE topic = 'card-transactions'
"""

PARTITION_LOAD_SQL = f"""
WITH recs AS ({DISTINCT_PAYMENT_RECORDS}),
listed AS (SELECT DISTINCT "partition" FROM topic_partitions WHERE topic = 'card-transactions'),
per AS (
    SELECT "partition", count(*) AS messages,
           count(DISTINCT CASE WHEN octet_length(key) > 0 THEN key END) AS distinct_keys
    FROM recs GROUP BY 1
),
tot AS (
    SELECT count(*) AS total,
           count(DISTINCT CASE WHEN octet_length(key) > 0 THEN key END) AS keys
    FROM recs
)
SELECT l."partition", coalesce(p.messages, 0)::BIGINT AS messages,
       CASE WHEN t.total > 0 THEN 100.0 * coalesce(p.messages, 0) / t.total ELSE 0.0 END
           AS pct_messages,
       coalesce(p.distinct_keys, 0)::BIGINT AS distinct_keys
FROM listed l LEFT JOIN per p USING ("partition") CROSS JOIN tot t
UNION ALL
SELECT NULL, total, 100.0, keys FROM tot
"""

UNSTABLE_KEYS_SQL = f"""
WITH recs AS ({DISTINCT_PAYMENT_RECORDS})
SELECT decode(key) AS key, list_sort(list(DISTINCT "partition")) AS partitions, count(*) AS messages
FROM recs WHERE octet_length(key) > 0
GROUP BY key HAVING count(DISTINCT "partition") > 1
"""

ORDER_VIOLATIONS_SQL = f"""
WITH recs AS ({DISTINCT_PAYMENT_RECORDS}),
listed AS (SELECT DISTINCT "partition" FROM topic_partitions WHERE topic = 'card-transactions'),
seq AS (
    SELECT "partition", "offset",
           lag("offset", 1, -1) OVER (PARTITION BY "partition" ORDER BY read_seq) AS prev
    FROM recs
)
SELECT l."partition", count(s."offset") FILTER (WHERE s."offset" <= s.prev)::BIGINT AS violations
FROM listed l LEFT JOIN seq s USING ("partition")
GROUP BY l."partition"
"""

HEAVY_HITTERS_SQL = f"""
WITH recs AS ({DISTINCT_PAYMENT_RECORDS}),
per AS (SELECT key, count(*) AS n FROM recs GROUP BY key),
tot AS (SELECT sum(n) AS total FROM per)
SELECT decode(key) AS key, n AS est_records
FROM per, tot WHERE octet_length(key) > 0 AND n >= 0.01 * total
"""

OFFSET_RANGES_SQL = """
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
        SELECT topic, "partition", "offset", "timestamp" FROM payment_log
        UNION ALL
        SELECT topic, "partition", "offset", "timestamp" FROM output_log
    )
),
listed AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
per AS (
    SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
           max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM recs GROUP BY 1, 2
)
SELECT l.topic, l."partition", coalesce(p.messages, 0)::BIGINT AS messages,
       p.first_offset, p.last_offset, p.first_ts, p.last_ts
FROM listed l LEFT JOIN per p USING (topic, "partition")
"""

OUTPUT_PARTITION_LOAD_SQL = """
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM output_log
    WHERE topic IN ('fraud-alerts', 'transactions-rejected')
),
listed AS (
    SELECT DISTINCT topic, "partition" FROM topic_partitions
    WHERE topic IN ('fraud-alerts', 'transactions-rejected')
),
per AS (
    SELECT topic, "partition", count(*) AS messages,
           count(DISTINCT CASE WHEN octet_length(key) > 0 THEN key END) AS distinct_keys
    FROM recs GROUP BY 1, 2
),
joined AS (
    SELECT l.topic, l."partition", coalesce(p.messages, 0)::BIGINT AS messages,
           coalesce(p.distinct_keys, 0)::BIGINT AS distinct_keys
    FROM listed l LEFT JOIN per p USING (topic, "partition")
)
SELECT topic, "partition", messages,
       CASE WHEN sum(messages) OVER (PARTITION BY topic) > 0
            THEN 100.0 * messages / sum(messages) OVER (PARTITION BY topic) ELSE 0.0 END
           AS pct_messages,
       distinct_keys
FROM joined
"""

REPEATED_RECORDS_SQL = """
SELECT "partition", "offset", count(*) AS copies
FROM payment_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""
