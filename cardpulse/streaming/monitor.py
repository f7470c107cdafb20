"""The monitoring job on Structured Streaming (live mode).

Five checkpointed queries, each reading what the one before wrote:

1. *validated*: every record of the source, without state or watermark, so no
   record is ever too old to be read.
2. *ordered*: releases records in arrival order. A card's payments must be
   judged in that order, but partitions progress unevenly and files come in any
   order; so a record waits until every partition has passed its arrival time.
3. *gated*: the lateness gate, from the card clocks in the state store.
4. *kept*: removal of retried payments, by the event ids in the state store.
5. *fired*: results of card windows, from the open windows in the state store.

A sixth, *instant*, is optional: it raises each alert on its first payment.

Queries 3 to 5 send one small summary per card, id or window and arrival slice
through the state and replay the rows themselves in parallel, so a hot card
spreads over many tasks. Every table is written once per micro-batch, so a stop
between writing and recording progress neither loses nor doubles anything.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.functions.text import utf8_lossy_or_empty
from cardpulse.operators import dedup, gate, rules, validation, windows
from cardpulse.plans import outputs
from cardpulse.plans.monitor import BoundedRun
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.session import COMPRESSION, configure, materialize
from cardpulse.sources.tables import ALERT_TOPIC, MOST_SENT, PROCESSED_TOPIC, RECORD_ID, REJECTED_TOPIC, split_by, without_copies
from cardpulse.streaming import state
from cardpulse.streaming.tables import BatchTable, VersionedTable

POSITION = ["partition", "offset"]
COUNTERS = [
    "input_records",
    "valid_events",
    "invalid_events",
    "dropped_too_late",
    "duplicates_dropped",
    "unique_events",
    "window_dropped",
]
PAYMENT = (
    "event_id string, card string, customer_id string, merchant_id string, amount bigint, country string, "
    "channel string, status string, event_ts timestamp"
)
SLICES = ", covered_us bigint"
INSTANT = [
    *rules.ALERT_COLUMNS[:5], "event_id", "alerted_at", "before_window_end", *rules.ALERT_COLUMNS[5:]
]
# Tables of a run, as they are stored.
STORED = {
    "judged": "topic string, partition int, offset bigint, arrival_ts timestamp, reason_code string, "
    f"violations string, {PAYMENT}, raw string",
    "card_slices": gate.SUMMARY_SCHEMA + SLICES,
    "gate": "partition int, offset bigint, arrival_ts timestamp, event_id string, card string, event_ts timestamp, source bigint, "
    "clock_ts timestamp, lag_seconds bigint, too_late boolean",
    "id_slices": dedup.SUMMARY_SCHEMA + SLICES,
    "processed": f"partition int, offset bigint, arrival_ts timestamp, {PAYMENT}, raw string",
    "window_parts": windows.PART_SCHEMA + SLICES,
    "window_seconds": windows.SECOND_SCHEMA + SLICES,
    "firings": windows.FIRING_SCHEMA,
    "instant_alerts": "alert_id string, key string, window_start string, window_end string, alert_type string, "
    "event_id string, alerted_at timestamp, before_window_end boolean, "
    "transaction_count bigint, amount_sum bigint, countries array<string>, merchant_count bigint",
    "alert_changelog": "alert_id string, key string, window_start string, window_end string, alert_type string, "
    "transaction_count bigint, amount_sum bigint, countries array<string>, merchant_count bigint, firing bigint",
    "counters": "minute timestamp, " + ", ".join(f"{name} bigint" for name in COUNTERS),
    PROCESSED_TOPIC: outputs.RECORD_SCHEMA,
    REJECTED_TOPIC: outputs.RECORD_SCHEMA,
    ALERT_TOPIC: outputs.RECORD_SCHEMA,
}
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Number of the batch that holds what a backfill left.
BEFORE_ALL = -1
FRONTS = "partition int, front timestamp, moved double, covered timestamp"


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming deployment keeps its outputs and checkpoints."""

    out: str
    policy: Policy = DEFAULT_POLICY
    # Partitions that must have delivered records before any is judged.
    # Partitions not listed here count from their first record on.
    partitions: tuple[int, ...] = ()
    # A continuous run stops waiting for a partition that has delivered nothing
    # for so long by the clock on the wall. Its records still count later, but
    # out of order.
    idle_seconds: int = 900
    # Buckets of cards, ids and windows in the state store. A run keeps the
    # number it began with; at least as many as shuffle partitions are of use.
    buckets: int = 256
    # Also raise every alert once, on the payment that makes its rule true.
    instant: bool = False

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.out}/_checkpoints/{name}"


def validated_stream(source: DataFrame) -> DataFrame:
    """Verdict and typed fields of every record of a log stream."""
    classified = validation.classify(source)
    body, valid = F.col("body"), F.col("reason_code").isNull()
    field = lambda name, kind="string": F.when(valid, F.try_variant_get(body, f"$.{name}", kind))
    return classified.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        "reason_code",
        "violations",
        field("event_id").alias("event_id"),
        field("key").alias("card"),
        field("customer_id").alias("customer_id"),
        field("merchant_id").alias("merchant_id"),
        field("amount", "bigint").alias("amount"),
        field("country").alias("country"),
        field("channel").alias("channel"),
        field("status").alias("status"),
        "event_ts",
        utf8_lossy_or_empty(F.col("value")).alias("raw"),
    )


@dataclass(frozen=True)
class Handover:
    """What a bounded run leaves for a live run that continues it.

    ``clocks`` has card, clock and last_t (epoch seconds), ``ids`` event_id and
    limit_us (remembered until, in microseconds), ``windows`` the parts of
    windows that can still grow. ``alerts`` are those of the other windows.
    """

    clocks: DataFrame
    ids: DataFrame | None = None
    windows: DataFrame | None = None
    alerts: DataFrame | None = None


def gate_seed(snapshot: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Card clocks to start from, taken from a bounded run's final clocks
    (card, clock_ts, expires_at), so a live run continues a backfill."""
    return snapshot.select(
        "card",
        F.unix_seconds("clock_ts").alias("clock"),
        (F.unix_seconds("expires_at") - F.lit(policy.card_ttl_seconds)).alias("last_t"),
    )


def hand_over(backfill: BoundedRun, at: datetime) -> Handover:
    """The state that a backfill of all records before ``at`` leaves. Only what
    records from then on can still find is kept."""
    policy, at = backfill.policy, F.lit(at)
    clocks = gate.clock_snapshot(backfill.judged, policy).filter(F.col("expires_at") >= at)
    limit = F.unix_micros("event_ts") + policy.dedup_horizon_seconds * 1_000_000
    ids = backfill.processed.select("event_id", limit.alias("limit_us")).filter(F.col("limit_us") >= F.unix_micros(at))
    closed = F.col("window_end") + F.make_interval(secs=F.lit(policy.allowed_lateness_seconds)) <= at
    timed = windows.with_window(backfill.processed, policy)
    growing = windows.parts(timed.filter(~closed).drop("window_start", "window_end"), policy, bounded=True)
    alerts = rules.fan_out(backfill.stats.filter(closed), policy)
    return Handover(gate_seed(clocks, policy), ids, growing, alerts)


class LiveJob:
    """The work of the queries after validation on their micro-batches."""

    def __init__(self, spark: SparkSession, run: StreamRun, drain: bool = False):
        self.spark, self.run, self.policy, self.drain = spark, run, run.policy, drain
        self.held, self.fronts = (VersionedTable(spark, run.path(f"state/{n}")) for n in ("held", "fronts"))

    def _table(self, name: str, part: str = "") -> BatchTable:
        """A stored table; ``part`` tells writers of the same table apart."""
        return BatchTable(self.spark, self.run.path(name) + (part and f"/part={part}"))

    def stream(self, name: str) -> DataFrame:
        """A stored table as a stream, also while it is still empty."""
        return self.spark.readStream.schema(f"{STORED[name]}, batch int").parquet(self._table(name).create())

    def take_over(self, seed: Handover) -> None:
        """Let the state begin with what a backfill left: its summaries are the
        first that each stateful query reads."""
        self._summary("card_slices", BEFORE_ALL, gate.seed_summaries(seed.clocks), 1)
        if seed.ids is not None:
            self._summary("id_slices", BEFORE_ALL, dedup.seed_summaries(seed.ids), 1)
        if seed.windows is not None:
            self._summary("window_parts", BEFORE_ALL, seed.windows, 1)
        if seed.alerts is not None:
            first = seed.alerts.withColumn("firing", F.lit(0).cast("long"))
            alerts = self._table("alert_changelog").write(BEFORE_ALL, first)
            self._publish(ALERT_TOPIC, BEFORE_ALL, outputs.alert_records(alerts))

    # --- releasing records in arrival order

    def _progress(self, batch: DataFrame, batch_id: int) -> tuple:
        """The arrival time up to which all records are known, before this batch
        and with it, and whether the batch has records from before."""
        seen = batch.groupBy("partition").agg(F.min("arrival_ts").alias("low"), F.max("arrival_ts").alias("high"))
        seen = {r["partition"]: r for r in seen.collect()}  # one row per partition
        last = self.fronts.previous(batch_id)
        now, before = time.time(), None
        fronts = {p: (None, now) for p in self.run.partitions}
        for r in last.collect() if last is not None else ():
            fronts[r["partition"]], before = (r["front"], r["moved"]), r["covered"]
        for p, r in seen.items():
            front = fronts.get(p, (None, now))[0]
            fronts[p] = (max(front or r["high"], r["high"]), now)
        written = self.fronts.version(batch_id)
        if written is not None:  # the batch runs again
            covered = written.first()["covered"]
        else:
            reached = [f for f, _ in fronts.values() if f is not None]
            awaited = [f for f, moved in fronts.values() if now - moved <= self.run.idle_seconds]
            covered = before
            if reached and (self.drain or not awaited):
                covered = max(reached) + timedelta(microseconds=1)
            elif awaited and None not in awaited:
                covered = max(before or min(awaited), min(awaited))
            rows = [(p, *front, covered) for p, front in fronts.items()]
            if rows:
                self.fronts.write(batch_id, self.spark.createDataFrame(rows, FRONTS))
        behind = before is not None and any(r["low"] < before for r in seen.values())
        return before, covered, behind

    def order(self, batch: DataFrame, batch_id: int) -> None:
        """Hold records back until every partition has passed their arrival
        time; then store them, each once, and summarise the cards' slices."""
        batch = batch.filter("partition is not null")  # without marks of a stream's end
        before, covered, behind = self._progress(batch, batch_id)
        held = self.held.previous(batch_id)
        pending = batch if held is None else batch.unionByName(held)
        due = F.lit(False) if covered is None else F.col("arrival_ts") < F.lit(covered)
        self.held.write(batch_id, pending.filter(~due))
        if covered is None:
            return
        judged = self._table("judged")
        ready = without_copies(pending.filter(due))
        if behind:
            ready = judged.unseen(batch_id, ready, RECORD_ID, "arrival_ts")
        ready = judged.write(batch_id, ready)
        valid = ready.filter("reason_code is null")
        busy = self._table("busy_cards").write(batch_id, gate.busy_cards(valid, self.policy))
        sliced = gate.whole_if_quiet(gate.with_slices(valid, self.policy, batch_id), busy)
        self._summary("card_slices", batch_id, gate.summarise(sliced, self.policy, live=True), covered)
        invalid = F.col("reason_code").isNotNull()
        dead = outputs.with_detail(rejected(ready.filter(invalid), None), ready.filter(invalid))
        self._publish(REJECTED_TOPIC, batch_id, outputs.rejected_records(dead, policy=self.policy), "invalid")
        self._count(ready, batch_id, "read", input_records=F.lit(True), valid_events=~invalid, invalid_events=invalid)

    def _summary(self, name: str, batch_id: int, rows: DataFrame, covered) -> None:
        covered = F.lit(covered) if isinstance(covered, int) else F.unix_micros(F.lit(covered))
        self._table(name).write(batch_id, rows.withColumn("covered_us", covered))

    def _publish(self, topic: str, batch_id: int, records: DataFrame, part: str = "") -> None:
        self._table(topic, part or "live").write(batch_id, records)

    def _count(self, rows: DataFrame, batch_id: int, part: str, **counted: F.Column) -> None:
        """Store counters of a batch per arrival minute."""
        each = [F.count_if(counted.get(name, F.lit(False))).alias(name) for name in COUNTERS]
        counts = rows.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute")).agg(*each)
        self._table("counters", part).write(batch_id, counts)

    # --- judging them from the state

    def _found(self, name: str, entering: DataFrame, batch_id: int) -> tuple[DataFrame, list[int], int]:
        """What slices found in the state, stored; the batches that they come
        from, and the arrival time covered."""
        entering = self._table(name).write_state(batch_id, entering)
        source = gate.run_of(F.col("slice"))
        about = entering.filter(source >= 0).agg(F.collect_set(source).alias("runs"), F.max("covered_us").alias("us"))
        runs, covered_us = about.first()
        return entering, sorted(runs), covered_us

    def gate(self, entering: DataFrame, batch_id: int) -> None:
        """Judge payments from the clocks that their slices found."""
        clocks, runs, covered_us = self._found("clocks_found", entering, batch_id)
        if not runs:
            return
        read = self._table("judged").batches(runs)
        # What the verdict and the removal of retries read; the rest stays where it is.
        payments = read.filter("reason_code is null").select(*POSITION, "arrival_ts", "event_id", "card", "event_ts", "batch")
        sliced = gate.with_slices(payments.withColumnRenamed("batch", "source"), self.policy, F.col("source"))
        busy = self._table("busy_cards").batches(runs).withColumnRenamed("batch", "run")
        sliced = gate.whole_if_quiet(sliced, busy, F.col("source"))
        judged = gate.replay(sliced, clocks.drop("covered_us"), self.policy, live=True)
        judged = self._table("gate").write(batch_id, judged.withColumn("source", F.col("source").cast("long")))
        late = F.col("too_late")
        accepted = gate.with_slices(judged.filter(~late), self.policy, batch_id)
        self._summary("id_slices", batch_id, dedup.summarise(accepted, self.policy), covered_us)
        dead = rejected(None, late_bodies(judged, read))
        dead = dead.withColumn("detail", F.lit(None).cast("string"))
        self._publish(REJECTED_TOPIC, batch_id, outputs.rejected_records(dead, policy=self.policy), "late")
        self._count(judged, batch_id, "gated", dropped_too_late=late, duplicates_dropped=~late)

    def keep(self, entering: DataFrame, batch_id: int) -> None:
        """Keep payments whose id was not known, and sum up their windows."""
        limits, runs, covered_us = self._found("ids_found", entering, batch_id)
        if not runs:
            return
        judged = self._table("gate").batches(runs)
        accepted = judged.filter("not too_late")
        # Only payments whose id was known or came again can be retries.
        limits = limits.filter("event_id is not null").drop("covered_us")
        _, repeated = split_by(accepted, limits, ["event_id"])
        sliced = gate.with_slices(repeated, self.policy, F.col("batch"))
        retries = dedup.replay(sliced, limits, self.policy, refused=True).select(*POSITION)
        refused = materialize(retries.unionByName(judged.filter("too_late").select(*POSITION)), "refused")
        sources = [r["source"] for r in accepted.select("source").distinct().collect()]  # batch numbers
        payments = self._table("judged").batches(sources).filter("reason_code is null and offset is not null")
        payments = payments.drop("topic", "reason_code", "violations", "batch")
        kept, unsure = split_by(payments, refused, POSITION)
        kept = kept.unionByName(unsure.join(refused, POSITION, "left_anti"))
        kept = self._table("processed").write(batch_id, kept)
        self._summary("window_parts", batch_id, windows.parts(kept, self.policy), covered_us)
        if self.run.instant:
            seconds = windows.second_parts(windows.with_seconds(kept, self.policy, batch_id))
            self._summary("window_seconds", batch_id, seconds, covered_us)
        self._publish(PROCESSED_TOPIC, batch_id, outputs.processed_records(kept))
        timed = windows.lateness(kept, self.policy)
        dropped = F.col("timing") == "dropped"
        self._count(timed, batch_id, "kept", unique_events=F.lit(True), window_dropped=dropped)

    def fire(self, firings: DataFrame, batch_id: int) -> None:
        """Alerts of the windows that fired."""
        firings = self._table("firings").write_state(batch_id, firings)
        start = F.timestamp_seconds("start_s")
        timed = firings.withColumn("window_start", start).withColumn(
            "window_end", start + F.make_interval(secs=F.lit(self.policy.window_seconds))
        )
        alerts = rules.fan_out(timed, self.policy, extra=["firing"])
        self._publish(ALERT_TOPIC, batch_id, outputs.alert_records(self._table("alert_changelog").write(batch_id, alerts)))


    def raise_at_once(self, crossings: DataFrame, batch_id: int) -> None:
        """Alerts on the payments that make their rules true: only the seconds
        in which that happens are looked through."""
        crossings, runs, _ = self._found("crossings", crossings, batch_id)
        if not runs:
            return
        kept = self._table("processed").batches(runs)
        counted = windows.with_seconds(kept, self.policy, F.col("batch"))
        totals = windows.running_totals(counted, crossings.drop("covered_us"))
        place = ["arrival_ts", "partition", "offset"]
        alerts = rules.fan_out(totals, self.policy, ["event_id", *place, "alert_types"])
        alerts = alerts.filter(F.array_contains("alert_types", F.col("alert_type")))
        early = F.col("arrival_ts") < F.to_timestamp("window_end")
        alerts = alerts.withColumn("alerted_at", F.col("arrival_ts")).withColumn("before_window_end", early)
        first = alerts.groupBy("alert_id").agg(F.min_by(F.struct(*INSTANT), F.struct(*place)).alias("v"))
        self._table("instant_alerts").write(batch_id, first.select("v.*"))


def late_bodies(judged: DataFrame, read: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """The payments judged too late with their ``raw``. Their positions go to the
    scan, or marks of them if they are too many, so that hardly any other
    payment's body moves."""
    late = judged.filter("too_late").select(*POSITION, "lag_seconds", "too_late")
    if late.count() <= most_sent:
        late = F.broadcast(late)
    else:
        _, read = split_by(read, late, POSITION)
    return late.join(read.select(*POSITION, "raw"), POSITION)


def rejected(invalid: DataFrame | None, gated: DataFrame | None) -> DataFrame:
    """Invalid records and payments judged too late, both with ``raw``."""
    found = []
    if invalid is not None:
        none = F.lit(None).cast("long").alias("lag_seconds")
        found.append(invalid.filter("reason_code is not null").select(*POSITION, "reason_code", none, "raw"))
    if gated is not None:
        reason = F.lit(formats.TOO_LATE).alias("reason_code")
        found.append(gated.filter("too_late").select(*POSITION, reason, "lag_seconds", "raw"))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def run_stream_job(
    spark: SparkSession,
    source: DataFrame,
    run: StreamRun,
    judge: bool = True,
    drain: bool = True,
    trigger_seconds: int = 10,
    seed: Handover | None = None,
):
    """Start or resume the job's queries; with ``judge`` off only validation.

    With ``drain`` each query processes everything available and stops, one
    after the other, and no record waits for another partition; otherwise all
    run continuously and are returned. ``seed`` (see :func:`hand_over`) lets a new
    run continue a backfill.
    """
    configure(spark)

    def start(stream, name: str, stateful: bool = False):
        stream = stream.option("checkpointLocation", run.checkpoint(name))
        once = {"availableNow": True} if drain else {"processingTime": f"{trigger_seconds} seconds"}
        # A query takes the settings along when it starts; what a batch reads
        # from stored tables is shuffled as the session says.
        with state_settings(spark) if stateful else nullcontext():
            query = stream.trigger(**once).start()
        if drain:
            query.awaitTermination()
        return query

    validated = validated_stream(source)
    sink = validated.writeStream.format("parquet").option("compression", COMPRESSION).outputMode("append").option("path", run.path("validated"))
    started = [start(sink, "validated")]
    if not judge:
        return started
    job = LiveJob(spark, run, drain)
    if seed is not None:
        job.take_over(seed)
    ends = BatchTable(spark, run.path("ends"))
    ends.create()
    if drain:  # an empty row, so that records held back come even if none are new
        ends.write(time.time_ns(), spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in validated.schema]))
    read = lambda path: spark.readStream.schema(validated.schema).parquet(path)
    records = read(run.path("validated")).unionByName(read(f"{ends.path}/*"))
    remembered = lambda kind, name: kind(job.stream(name), run.policy, run.buckets)
    stages = [
        ("ordered", records, job.order),
        ("gated", remembered(state.card_clocks, "card_slices"), job.gate),
        ("kept", remembered(state.known_ids, "id_slices"), job.keep),
        ("fired", remembered(state.window_firings, "window_parts"), job.fire),
    ]
    if run.instant:
        stages.append(("instant", remembered(state.rule_crossings, "window_seconds"), job.raise_at_once))
    return started + [
        start(stream.writeStream.foreachBatch(work), name, stateful=name != "ordered") for name, stream, work in stages
    ]


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Start queries with the state store that keeps entries outside the heap,
    and with no more parts of it than cores: each costs a Python process per
    batch. A query that has begun keeps its number."""
    parts = min(int(spark.conf.get(PARTITIONS)), max(2, spark.sparkContext.defaultParallelism))
    before = {key: spark.conf.get(key, None) for key in (STATE_STORE, PARTITIONS)}
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(PARTITIONS, parts)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def table(spark: SparkSession, run: StreamRun, name: str) -> DataFrame:
    """Everything a run has stored under ``name`` so far."""
    found = BatchTable(spark, run.path(name)).rows()
    return spark.createDataFrame([], STORED[name]) if found is None else found.drop("part")


def _open_parts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Parts of the windows that have not fired yet."""
    keys = ["card", "start_s"]
    return table(spark, run, "window_parts").join(table(spark, run, "firings").select(*keys), keys, "left_anti")


def final_alerts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Last emitted values of every alert, windows still open closed as the
    end of the stream closes them."""
    closing = rules.fan_out(windows.merge_parts(_open_parts(spark, run), run.policy), run.policy)
    values = F.struct(*[c for c in rules.ALERT_COLUMNS if c != "alert_id"])
    return (
        table(spark, run, "alert_changelog")
        .unionByName(closing.withColumn("firing", F.lit(0).cast("long")))
        .groupBy("alert_id")
        .agg(F.max_by(values, "firing").alias("v"))
        .select("alert_id", "v.*")
    )


def _counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Counters per arrival minute. Accepted payments count as duplicates until
    they are kept."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    sums = table(spark, run, "counters").groupBy("minute").agg(*map(total, COUNTERS))
    return sums.withColumn("duplicates_dropped", F.col("duplicates_dropped") - F.col("unique_events"))


def counters(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Run counters summed over every micro-batch."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return _counts(spark, run).agg(*map(total, COUNTERS))


def dead_letters(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Rejected output of the live run: invalid and too-late records."""
    read = table(spark, run, "judged")
    return rejected(read, late_bodies(table(spark, run, "gate"), read))


def close_windows(spark: SparkSession, run: StreamRun) -> None:
    """Publish the alerts of windows still open, when no more records come."""
    closing = outputs.alert_records(rules.fan_out(windows.merge_parts(_open_parts(spark, run), run.policy), run.policy))
    BatchTable(spark, f"{run.path(ALERT_TOPIC)}/part=closing").write(time.time_ns(), closing)


def counter_readings(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The counters as they stood at the end of each arrival minute that holds
    records. It can be read at any time; while the job runs, only minutes that
    all its queries have passed are shown."""
    passed = table(spark, run, "window_parts").agg(F.max("covered_us").alias("us"))
    read = table(spark, run, "judged").agg(F.max(F.unix_micros("arrival_ts")).alias("last_us"))
    limits = passed.crossJoin(F.broadcast(read))  # one row each
    minute_end = F.unix_micros("minute") + 60_000_000
    shown = (minute_end <= F.col("us")) | (F.col("last_us") < F.col("us"))
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a minute
    return (
        _counts(spark, run)
        .crossJoin(F.broadcast(limits))
        .filter(shown)
        .select("minute", *[F.sum(name).over(so_far).alias(name) for name in COUNTERS])
    )


def read_topics(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The published records of the three topics: topic, message_key (null for
    rejected ones), body, reason_code and an alert's totals. An alert has one
    row, its last: each of its records counts more payments than the one before."""
    text = lambda name: F.col(name).cast("string")
    nothing = {"transaction_count": "long", "amount_sum": "long", "countries": "array<string>", "merchant_count": "long"}
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]
    named = lambda topic, key, body, reason, *totals: (
        F.lit(topic).alias("topic"), key.alias("message_key"), body.alias("body"), reason.alias("reason_code"), *totals
    )
    none = F.lit(None).cast("string")
    processed = table(spark, run, PROCESSED_TOPIC).select(*named(PROCESSED_TOPIC, text("key"), text("value"), none, *empty))
    refused = table(spark, run, REJECTED_TOPIC).select(F.from_json(text("value"), "raw string, reason string").alias("v"))
    reason = F.substring_index("v.reason", ":", 1)
    refused = refused.select(*named(REJECTED_TOPIC, none, F.col("v.raw"), reason, *empty))
    schema = ", ".join(f"{name} {kind}" for name, kind in nothing.items())
    alerts = table(spark, run, ALERT_TOPIC).select(text("key").alias("key"), F.from_json(text("value"), schema).alias("v"))
    last = alerts.groupBy("key").agg(F.max_by("v", "v.transaction_count").alias("v"))
    raised = last.select(*named(ALERT_TOPIC, F.col("key"), none, none, *[F.col(f"v.{name}") for name in nothing]))
    return processed.unionByName(refused).unionByName(raised)
