"""Streaming jobs over the tables folder: each drains the captured topic as
a stream, in live mode, and returns its final result as a DataFrame read
from the job's sinks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import landing as landing_ops
from cardpulse.operators import outputs, rules, validation
from cardpulse.operators import topics as topic_ops
from cardpulse.plans import outputs as outputs_plans
from cardpulse.plans.consumer import latest_alert_table
from cardpulse.plans.monitor import BoundedRun, alerts
from cardpulse.session import COMPRESSION, configure, new_run_dir
from cardpulse.sources.tables import (
    ALERT_TOPIC,
    PAYMENT_TOPIC,
    RECORD_ID,
    listed_partitions,
    payment_log,
    table_path,
    topic_partitions,
)
from cardpulse.streaming import monitor
from cardpulse.streaming.sources import landing_stream, log_stream, output_stream
from cardpulse.streaming.tables import BatchTable, VersionedTable


def drained_run(
    spark: SparkSession, tables: str, judge: bool = True, instant: bool = False
) -> monitor.StreamRun:
    """Drain the payment log through the live job, or its validation alone."""
    run = monitor.StreamRun(new_run_dir(spark, "stream"), instant=instant)
    monitor.run_stream_job(spark, log_stream(spark, table_path(tables, "payment_log")), run, judge)
    return run


def stream_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Reason code (null when valid) of every distinct record of the stream."""
    run = drained_run(spark, tables, judge=False)
    records = spark.read.parquet(run.path("validated")).select(*RECORD_ID, "reason_code")
    return records.dropDuplicates(RECORD_ID).drop("topic")


def stream_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Clock, lag and verdict of every valid record from the live gate."""
    run = drained_run(spark, tables)
    return monitor.table(spark, run, "gate").select(
        "partition", "offset", "card", "clock_ts", "lag_seconds", "too_late"
    )


def stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Rows kept by the live dedup: the processed events of the stream."""
    run = drained_run(spark, tables)
    return monitor.table(spark, run, "processed").select("partition", "offset", "event_id")


def stream_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Final value of every alert of the live stream."""
    return monitor.final_alerts(spark, drained_run(spark, tables))


def stream_dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid and too-late records of the live stream."""
    return monitor.dead_letters(spark, drained_run(spark, tables))


def stream_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Run counters of the live stream over all micro-batches."""
    return monitor.counters(spark, drained_run(spark, tables))


def monitor_streaming_run(spark: SparkSession, tables: str) -> DataFrame:
    """The whole live job drained over the log; returns the final alerts."""
    return monitor.final_alerts(spark, drained_run(spark, tables))


def monitor_restart_recovery(spark: SparkSession, tables: str, stops: int = 3) -> DataFrame:
    """Run the live job over the log delivered in ``stops + 1`` parts of
    arrival time, stopping after each part and restarting from the
    checkpoints; returns the final alerts.

    Each part is copied into the source folder before the restart that
    reads it, as new files would arrive on a topic.
    """
    log = spark.read.parquet(table_path(tables, "payment_log"))
    bounds = log.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    run = monitor.StreamRun(new_run_dir(spark, "restart"))
    if lo is None:
        return monitor.final_alerts(spark, run)
    source = run.path("source")
    step = (hi - lo) / (stops + 1)
    for i in range(stops + 1):
        start = lo + step * i
        end = hi if i == stops else lo + step * (i + 1)
        cond = (F.col("timestamp") >= F.lit(start)) & (
            (F.col("timestamp") <= F.lit(end)) if i == stops else (F.col("timestamp") < F.lit(end))
        )
        log.filter(cond).write.mode("append").parquet(source, compression=COMPRESSION)
        monitor.run_stream_job(spark, log_stream(spark, source), run)
    return monitor.final_alerts(spark, run)


def handed_over(
    spark: SparkSession, tables: str, handover: datetime | None = None
) -> tuple[BoundedRun, monitor.StreamRun]:
    """Backfill the log up to ``handover`` in bounded mode and drain the rest
    through the live job, which continues from the state that the backfill
    left. By default the handover is in the middle of the log's time."""
    log = payment_log(spark, tables)
    if handover is None:
        low, high = log.agg(F.min("timestamp"), F.max("timestamp")).first()
        handover = low + (high - low) // 2 if low else datetime(1970, 1, 1)
    backfill = BoundedRun(log.filter(F.col("timestamp") < F.lit(handover)))
    run = monitor.StreamRun(new_run_dir(spark, "handover"))
    source = log_stream(spark, table_path(tables, "payment_log")).filter(F.col("timestamp") >= F.lit(handover))
    monitor.run_stream_job(spark, source, run, seed=monitor.hand_over(backfill, handover))
    return backfill, run


def seeded_stream_gate(spark: SparkSession, tables: str, handover: datetime | None = None) -> DataFrame:
    """Clock, lag and verdict of every valid record, judged in bounded mode
    before the handover and by the live gate from then on."""
    backfill, run = handed_over(spark, tables, handover)
    judged = lambda rows, live: rows.select(
        "partition", "offset", "card", F.lit(live).alias("live"), "clock_ts", "lag_seconds", "too_late"
    )
    return judged(backfill.clocked, False).unionByName(judged(monitor.table(spark, run, "gate"), True))


def monitor_handover_run(spark: SparkSession, tables: str, handover: datetime | None = None) -> DataFrame:
    """Alerts of a backfill that the live job continued. The processed and
    rejected records of both parts are written to the run's topics."""
    backfill, run = handed_over(spark, tables, handover)
    for topic, records in outputs_plans.topic_records(backfill).items():
        BatchTable(spark, f"{run.path(topic)}/part=backfill").write(monitor.BEFORE_ALL, records)
    return monitor.final_alerts(spark, run)


def live_output_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Run the live job and read its three topics back: every processed and
    rejected record, and the last record of every alert."""
    run = drained_run(spark, tables)
    monitor.close_windows(spark, run)
    return monitor.read_topics(spark, run)


def instant_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Every alert of the live job on the payment that makes its rule true,
    with the window's totals up to that payment."""
    return monitor.table(spark, drained_run(spark, tables, instant=True), "instant_alerts")


def live_counter_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of the live job's counters, minute by minute."""
    return monitor.counter_readings(spark, drained_run(spark, tables))


def live_alert_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the live job's alerts with those of a bounded run over the whole
    log: equal, different, live_missing or live_only."""
    totals = ["transaction_count", "amount_sum", "countries", "merchant_count"]
    side = lambda alerts, name: alerts.select("alert_id", F.struct(*totals).alias(name))
    both = side(alerts(spark, tables), "bounded").join(side(stream_alerts(spark, tables), "live"), "alert_id", "full")
    status = (
        F.when(F.col("live").isNull(), "live_missing")
        .when(F.col("bounded").isNull(), "live_only")
        .when(F.col("live") == F.col("bounded"), "equal")
        .otherwise("different")
    )
    return both.select(
        "alert_id",
        status.alias("status"),
        F.col("bounded.transaction_count").alias("bounded_count"),
        F.col("live.transaction_count").alias("live_count"),
        F.col("bounded.amount_sum").alias("bounded_amount"),
        F.col("live.amount_sum").alias("live_amount"),
    )


def _drain(query) -> None:
    query.awaitTermination()


def native_trusted_alerts(spark: SparkSession, tables: str, lateness_seconds: int = 120) -> DataFrame:
    """Fast alert path for trusted feeds, built only from native streaming
    operators: an event-time watermark, dedup of event ids while the
    watermark holds them, 60 s windows updated with early results, and no
    per-card gate. Returns the latest emission of every alert.

    The watermark follows payment times, so it suits feeds whose clocks are
    trusted: a far-future payment would advance it for every card.
    """
    configure(spark)
    run = monitor.StreamRun(new_run_dir(spark, "trusted"))
    source = log_stream(spark, table_path(tables, "payment_log"))
    valid = validation.classify(source).filter(F.col("reason_code").isNull())
    body = F.col("body")
    events = valid.select(
        F.try_variant_get(body, "$.event_id", "string").alias("event_id"),
        F.try_variant_get(body, "$.key", "string").alias("card"),
        F.try_variant_get(body, "$.amount", "bigint").alias("amount"),
        F.try_variant_get(body, "$.country", "string").alias("country"),
        F.try_variant_get(body, "$.merchant_id", "string").alias("merchant_id"),
        "event_ts",
    )
    policy = run.policy
    stats = (
        events.withWatermark("event_ts", f"{lateness_seconds} seconds")
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy("card", F.window("event_ts", f"{policy.window_seconds} seconds").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("amount_sum"),
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.size(F.collect_set("merchant_id")).cast("long").alias("merchant_count"),
        )
        .select(
            "card",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transaction_count",
            "amount_sum",
            "countries",
            "merchant_count",
        )
    )
    changelog = run.path("changelog")

    def emit(batch: DataFrame, batch_id: int) -> None:
        alerts = rules.fan_out(batch, policy).withColumn("batch_id", F.lit(batch_id).cast("long"))
        alerts.write.mode("overwrite").parquet(f"{changelog}/batch={batch_id}")

    query = (
        stats.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", run.checkpoint("trusted"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    emitted = spark.read.parquet(changelog)
    values = F.struct(*[c for c in rules.ALERT_COLUMNS if c != "alert_id"])
    return emitted.groupBy("alert_id").agg(F.max_by(values, "batch_id").alias("v")).select(
        "alert_id", "v.*"
    )


def landing_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validate landed payment lines as they arrive; a line seen again, also
    after a restart, adds nothing. Returns every distinct line's verdict."""
    run = monitor.StreamRun(new_run_dir(spark, "landing-ingest"))
    ingest_landing(landing_stream(spark, table_path(tables, "payment_events")), run)
    found = [BatchTable(spark, run.path(name)).rows() for name in ("valid", "rejected")]
    return found[0].unionByName(found[1]).select("arrival_seq", "valid", "reason_code")


def ingest_landing(source: DataFrame, run: monitor.StreamRun) -> None:
    """Drain a stream of landed lines into valid and rejected rows, each line
    once, in whatever order and however often its file arrives."""
    spark = source.sparkSession
    lines = BatchTable(spark, run.path("lines"))
    kept = {True: BatchTable(spark, run.path("valid")), False: BatchTable(spark, run.path("rejected"))}

    def take(batch: DataFrame, batch_id: int) -> None:
        new = lines.write(batch_id, lines.unseen(batch_id, batch, ["arrival_seq"], "arrival_ts"))
        verdicts = landing_ops.validate(new)
        for valid, target in kept.items():
            target.write(batch_id, verdicts.filter(F.col("valid") == valid))

    _drain(
        source.writeStream.foreachBatch(take)
        .option("checkpointLocation", run.checkpoint("lines"))
        .trigger(availableNow=True)
        .start()
    )


def stream_latest_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the latest-alert table current from the alert topic read as a
    stream: every micro-batch upserts its alert records by alert id and sets
    undecodable records aside."""
    run = monitor.StreamRun(new_run_dir(spark, "latest-alerts"))
    table = latest_alert_table(spark, run.path("latest"))
    quarantine = run.path("quarantine")
    source = output_stream(spark, table_path(tables, "output_log")).filter(F.col("topic") == ALERT_TOPIC)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        decoded = outputs.decode(batch.dropDuplicates(RECORD_ID))
        outputs.malformed(decoded).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        table.upsert(batch_id, outputs.latest_with_order(outputs.alert_records(decoded)))

    query = (
        source.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", run.checkpoint("latest"))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    current = table.rows()
    if current is None:
        return spark.createDataFrame([], outputs.LATEST_SCHEMA)
    return outputs.strip_order(current)


def stream_partition_load(spark: SparkSession, tables: str) -> DataFrame:
    """Running partition load of the payment topic: per-batch updates of the
    exact per-(partition, key) counts; returns the load after the last batch."""
    run = monitor.StreamRun(new_run_dir(spark, "partition-load"))
    current = count_keys(log_stream(spark, table_path(tables, "payment_log")), run)
    listed = listed_partitions(topic_partitions(spark, tables), PAYMENT_TOPIC)
    return topic_ops.load_from_counts(current.filter(F.col("topic") == PAYMENT_TOPIC), listed)


def count_keys(source: DataFrame, run: monitor.StreamRun) -> DataFrame:
    """Drain a log stream into exact counts per topic, partition and key,
    updated per micro-batch; a redelivered record counts once."""
    spark = source.sparkSession
    seen = BatchTable(spark, run.path("records"))
    table = VersionedTable(spark, run.path("key_counts"))
    keys = ["topic", "partition", "key"]

    def update(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*RECORD_ID, "key", "timestamp")
        new = seen.write(batch_id, seen.unseen(batch_id, records, RECORD_ID, "timestamp"))
        counts = new.groupBy(*keys).agg(F.count("*").alias("messages"))
        previous = table.previous(batch_id)
        if previous is not None:
            counts = previous.unionByName(counts).groupBy(*keys).agg(F.sum("messages").alias("messages"))
        table.write(batch_id, counts)

    _drain(
        source.writeStream.foreachBatch(update)
        .option("checkpointLocation", run.checkpoint("key_counts"))
        .trigger(availableNow=True)
        .start()
    )
    empty = spark.createDataFrame([], "topic string, partition int, key binary, messages bigint")
    return table.current() or empty
