"""Writing the job's outputs: keyed records for the three topics, tables in
a folder, and the bounded monitoring job that writes them all.

Every output is written with overwrite semantics to its own folder, so a
rerun over the same input leaves the same files behind. Record keys are
stable: processed events by event id, alerts by alert id, rejected records
by their log position (topic:partition:offset), so a retried write never
duplicates a record downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.operators import rules, windows
from cardpulse.plans.monitor import BoundedRun, bounded_run
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.session import COMPRESSION, new_run_dir
from cardpulse.sources import tables as T

RECORD_SCHEMA = "key binary, value binary"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path``, replacing an earlier run's files."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


def processed_records(processed: DataFrame) -> DataFrame:
    """Processed events as keyed records: key the event id, value the
    original body bytes unchanged."""
    return processed.select(
        F.col("event_id").cast("binary").alias("key"), F.col("raw").cast("binary").alias("value")
    )


def rejected_records(dead: DataFrame, topic: str = T.PAYMENT_TOPIC, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dead letters as keyed JSON records {raw, reason}.

    The key is the source position, unique per record; the reason starts
    with the reason code, and too-late rows carry the gate's full text.
    """
    reason = F.when(
        F.col("reason_code") == formats.TOO_LATE,
        formats.too_late_reason(F.col("lag_seconds"), policy.window_seconds, policy.allowed_lateness_seconds),
    ).otherwise(F.concat(F.col("reason_code"), F.lit(": "), F.coalesce(F.col("detail"), F.col("reason_code"))))
    body = F.to_json(F.struct(F.col("raw").alias("raw"), reason.alias("reason")))
    return dead.select(
        F.concat_ws(":", F.lit(topic), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .cast("binary")
        .alias("key"),
        body.cast("binary").alias("value"),
    )


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as keyed JSON records: key the alert id, value the alert with
    a wall-clock generated_at."""
    generated = F.date_format(F.current_timestamp(), formats.ISO_MICROS)
    body = F.to_json(
        F.struct(
            "alert_id",
            "key",
            "window_start",
            "window_end",
            "alert_type",
            "transaction_count",
            "amount_sum",
            "countries",
            "merchant_count",
            generated.alias("generated_at"),
        )
    )
    return alerts.select(F.col("alert_id").cast("binary").alias("key"), body.cast("binary").alias("value"))


# Detail text after the reason code of validation rejects.
JSON_DETAIL = "body is not UTF-8 text holding one JSON object"
EVENT_TIME_DETAIL = "event_time is not a UTC second YYYY-MM-DDTHH:MM:SSZ"


def with_detail(dead: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Dead letters with the detail text of their reason."""
    detail = verdicts.select("partition", "offset", "violations")
    return dead.join(detail, ["partition", "offset"], "left").select(
        *dead.columns,
        F.when(F.col("reason_code") == formats.JSON_INVALID, F.lit(JSON_DETAIL))
        .when(F.col("reason_code") == formats.EVENT_TIME_INVALID, F.lit(EVENT_TIME_DETAIL))
        .otherwise(F.col("violations"))
        .alias("detail"),
    )


def _dead_with_detail(run: BoundedRun) -> DataFrame:
    return with_detail(run.dead_letters, run.verdicts)


def topic_records(run: BoundedRun) -> dict[str, DataFrame]:
    """Keyed records of a bounded run's processed and rejected payments."""
    return {
        T.PROCESSED_TOPIC: processed_records(run.with_raw(run.processed)),
        T.REJECTED_TOPIC: rejected_records(_dead_with_detail(run), policy=run.policy),
    }


def run_bounded_job(spark: SparkSession, tables: str, out: str, policy: Policy = DEFAULT_POLICY) -> BoundedRun:
    """The whole bounded job: write processed, rejected and alert records and
    the run counters below ``out``.

    The run validates every record once and computes the gate and the dedup
    summary once (each stored in the shared checkpoint folder); the processed
    events are written first and the windows read them back.
    """
    run = bounded_run(spark, tables, policy)
    write_table(run.with_raw(run.processed).select(*PROCESSED_STAGE), f"{out}/processed_events")
    processed = spark.read.parquet(f"{out}/processed_events")
    write_table(processed_records(processed), f"{out}/processed")
    write_table(rejected_records(_dead_with_detail(run), policy=policy), f"{out}/rejected")
    alerts = rules.fan_out(windows.card_window_stats(processed, policy), policy)
    write_table(alerts, f"{out}/alert_rows")
    write_table(alert_records(spark.read.parquet(f"{out}/alert_rows")), f"{out}/alerts")
    write_table(run.counters, f"{out}/counters")
    return run


PROCESSED_STAGE = [
    "event_id",
    "partition",
    "offset",
    "card",
    "event_ts",
    "arrival_ts",
    "amount",
    "country",
    "merchant_id",
    "channel",
    "status",
    "raw",
]


def monitor_bounded_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the bounded job and return the alerts it wrote."""
    out = new_run_dir(spark, "bounded-run")
    run_bounded_job(spark, tables, out)
    return spark.read.parquet(f"{out}/alert_rows")


def processed_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write processed events as keyed records; returns what was written."""
    out = new_run_dir(spark, "processed-export")
    run = bounded_run(spark, tables)
    write_table(processed_records(run.with_raw(run.processed)), out)
    return spark.read.parquet(out)


def rejected_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write dead letters as keyed JSON records; returns what was written."""
    out = new_run_dir(spark, "rejected-export")
    write_table(rejected_records(_dead_with_detail(bounded_run(spark, tables))), out)
    return spark.read.parquet(out)


def alert_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write alerts as keyed JSON records; returns what was written."""
    out = new_run_dir(spark, "alert-export")
    write_table(alert_records(bounded_run(spark, tables).alerts), out)
    return spark.read.parquet(out)


def bounded_time_slice(
    spark: SparkSession, tables: str, start: str | None = None, read_seconds: int = 90
) -> DataFrame:
    """Run the bounded job on the records that arrived in
    [start, start + read_seconds); ``start`` defaults to the earliest record.

    The slice bounds are a filter on the record timestamp, which Parquet
    statistics push down to the scan.
    """
    log = T.payment_log(spark, tables)
    # The slice start is one scalar; as a literal it reaches the Parquet scan
    # as a pushed filter.
    lo = log.agg(F.min("timestamp")).first()[0] if start is None else start
    lo_col = F.lit(lo).cast("timestamp")
    hi_col = lo_col + F.make_interval(secs=F.lit(read_seconds))
    sliced = log.filter((F.col("timestamp") >= lo_col) & (F.col("timestamp") < hi_col))
    run = BoundedRun(sliced)
    out = new_run_dir(spark, "time-slice")
    write_table(processed_records(run.with_raw(run.processed)), f"{out}/processed")
    write_table(rejected_records(_dead_with_detail(run)), f"{out}/rejected")
    write_table(run.alerts, f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")
