"""Consumer views over the alert and reject topics (``output_log``).

Records equal in topic, partition and offset are one record; record order
is (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import outputs
from cardpulse.plans.outputs import write_table
from cardpulse.session import new_run_dir
from cardpulse.sources import tables as T
from cardpulse.streaming.tables import KeyedTable


def decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct output record, decoded and dispatched by topic."""
    return outputs.decode(T.distinct_records(T.output_log(spark, tables)))


def decoded_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded alert and reject fields of every distinct output record."""
    return decoded(spark, tables).select(
        "topic",
        "partition",
        "offset",
        "decoded",
        "alert_id",
        "card",
        "window_start",
        "window_end",
        "alert_type",
        "transaction_count",
        "amount_sum",
        "countries",
        "merchant_count",
        "raw",
        "reason",
    )


def latest_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The last version of every alert id, as a compacted topic keeps it."""
    return outputs.latest(outputs.alert_records(decoded(spark, tables)))


def alert_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every alert record labelled new or update."""
    return outputs.changes(outputs.alert_records(decoded(spark, tables)))


def run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of a consumer run."""
    return outputs.summary(decoded(spark, tables))


def rejected_reason_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected records per reason code."""
    return outputs.reject_reasons(decoded(spark, tables))


def alert_revision_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Records, versions and write times of every alert id."""
    return outputs.revision_stats(outputs.alert_records(decoded(spark, tables)))


def malformed_output_records(spark: SparkSession, tables: str) -> DataFrame:
    """Output records whose body is not a JSON object."""
    return outputs.malformed(decoded(spark, tables))


def alert_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per alert record: seconds from its window end to when it was built,
    to watch how far live alerts trail the windows they describe."""
    return outputs.latency(decoded(spark, tables))


def card_alert_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per card, its alerting history from the latest alerts."""
    return outputs.card_history(latest_alerts(spark, tables))


def run_consumer_job(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Consumer job: decode both output topics, set undecodable records
    aside, label alert records new or update, keep the latest version of
    every alert and write the run summary and reject reasons below ``out``.
    Returns the latest alerts it wrote."""
    records = decoded(spark, tables)
    write_table(records, f"{out}/decoded")
    decoded_table = spark.read.parquet(f"{out}/decoded")
    alerts = outputs.alert_records(decoded_table)
    write_table(outputs.malformed(decoded_table), f"{out}/quarantine")
    write_table(outputs.changes(alerts), f"{out}/alert_changes")
    write_table(outputs.latest(alerts), f"{out}/latest_alerts")
    write_table(outputs.summary(decoded_table), f"{out}/summary")
    write_table(outputs.reject_reasons(decoded_table), f"{out}/reject_reasons")
    return spark.read.parquet(f"{out}/latest_alerts")


def alert_consumer_run(spark: SparkSession, tables: str) -> DataFrame:
    """The consumer job over the output topics; returns the latest alerts."""
    return run_consumer_job(spark, tables, new_run_dir(spark, "consumer"))


def latest_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of latest alerts: a record replaces the stored one of its id
    only if it is later in record order, so a batch can be applied again."""
    return KeyedTable(spark, path, "alert_id", outputs.keep_latest)


def alert_table_upsert(spark: SparkSession, tables: str, batch_seconds: int = 3600) -> DataFrame:
    """Apply the alert changelog batch by batch (record-time buckets of
    ``batch_seconds``) to an initially empty latest-alert table."""
    out = new_run_dir(spark, "alert-table")
    alerts = outputs.alert_records(decoded(spark, tables)).withColumn(
        "_batch", F.floor(F.unix_seconds("timestamp") / F.lit(batch_seconds))
    )
    staged = f"{out}/changelog"
    write_table(alerts, staged)
    alerts = spark.read.parquet(staged)
    batch_ids = [r[0] for r in alerts.select("_batch").distinct().orderBy("_batch").collect()]
    table = latest_alert_table(spark, f"{out}/table")
    for i, b in enumerate(batch_ids):
        table.upsert(i, outputs.latest_with_order(alerts.filter(F.col("_batch") == b)))
    rows = table.rows()
    return outputs.latest(alerts) if rows is None else outputs.strip_order(rows)
