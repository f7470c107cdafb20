"""The live job gives the batch live-mode results, however its input is cut
into files and micro-batches, and whatever interrupts it."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import dedup, gate, rules, windows
from cardpulse.plans import monitor as bounded
from cardpulse.plans.monitor import BoundedRun
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.streaming import jobs, monitor, state
from cardpulse.streaming.sources import landing_stream, log_stream
from cardpulse.streaming.tables import BatchTable


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def log(spark, tables):
    return spark.read.parquet(f"{tables}/payment_log.parquet")


def deliver(log, folder, later):
    """Half of the log as one file per group of partitions, each a micro-batch."""
    middle = log.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    half = log.filter((F.col("timestamp") > middle) == later)
    for i in range(3):
        half.filter(F.col("partition") % 3 == i).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def live(spark, log, tmp_path_factory):
    """A continuous run over partitions that are hours apart, then drained."""
    folder = str(tmp_path_factory.mktemp("live"))
    for later in (False, True):
        deliver(log, f"{folder}/source", later)
    known = sorted(r[0] for r in log.select("partition").distinct().collect())
    policy = Policy(quiet_card_rows=5)  # so that some cards are cut into slices
    run = monitor.StreamRun(f"{folder}/run", policy, partitions=tuple(known), instant=True)
    source = lambda: log_stream(spark, f"{folder}/source", files_per_trigger=1)
    queries = monitor.run_stream_job(spark, source(), run, drain=False, trigger_seconds=0)
    for query in queries:
        query.processAllAvailable()
    for query in queries:
        query.stop()
    judged = monitor.table(spark, run, "gate").count()
    assert 0 < judged < log.count()  # the end still waits for other partitions
    monitor.run_stream_job(spark, source(), run)
    return run


def test_gate_judges_in_arrival_order(spark, tables, live):
    wanted = bounded.gate_idle_expiry(spark, tables)
    assert same(monitor.table(spark, live, "gate").select(*wanted.columns), wanted)


def test_gate_moves_only_what_it_reads(spark, live):
    assert not {"customer_id", "merchant_id", "country", "raw"} & set(monitor.table(spark, live, "gate").columns)


def test_bodies_stay_where_they_are_when_few_payments_are_late(spark, live):
    judged, read = (monitor.table(spark, live, name) for name in ("gate", "judged"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large log
    try:
        sent, moved = (monitor.late_bodies(judged, read, most) for most in (1_000_000, 0))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (sent, moved)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plans[0] and "hashpartitioning" in plans[1]
    assert not sent.isEmpty() and same(sent, moved)


def test_dedup_and_firings_equal_the_batch_ones(spark, live):
    accepted = monitor.table(spark, live, "gate").filter("not too_late")
    wanted = dedup.within_horizon(accepted)
    processed = monitor.table(spark, live, "processed")
    assert same(processed.select(*wanted.columns), wanted)
    fired = monitor.table(spark, live, "firings").withColumn("window_start", F.timestamp_seconds("start_s"))
    wanted = windows.firings(processed)
    assert fired.select(*wanted.columns).exceptAll(wanted).isEmpty()
    front = monitor.table(spark, live, "judged").agg(F.max("arrival_ts")).first()[0]
    still_open = wanted.exceptAll(fired.select(*wanted.columns))
    assert still_open.filter((F.col("window_start") < front - F.expr("interval 62 seconds")) | F.col("late")).isEmpty()


def test_only_ids_that_came_again_leave_the_state(spark, live):
    found = BatchTable(spark, live.path("ids_found")).rows().filter("event_id is not null")
    accepted = monitor.table(spark, live, "gate").filter("not too_late")
    again = accepted.groupBy("event_id").count().filter("count > 1")
    assert not found.isEmpty() and found.join(again, "event_id", "left_anti").isEmpty()


def test_a_large_batch_reads_a_bucket_once():
    class Entries:
        looked_up = 0
        held = {(f"id-{i}",): (i,) for i in range(2_000)}

        def exists(self):
            return True

        def getValue(self, name):
            self.looked_up += 1
            return self.held.get(name)

        def iterator(self):
            return iter(self.held.items())

    bucket = state.KnownIds(DEFAULT_POLICY)
    bucket.entries = Entries()
    for number in (10, 1_000):
        names = {(f"id-{i}",) for i in range(1_500, 1_500 + number)}
        stored = bucket._stored(names)
        assert {name: stored(name) for name in names} == {name: Entries.held.get(name) for name in names}
    assert bucket.entries.looked_up == 10


def test_counters_add_up(spark, log, live):
    totals = monitor.counters(spark, live).first()
    assert totals["input_records"] == log.dropDuplicates(["topic", "partition", "offset"]).count()
    assert totals["input_records"] == totals["valid_events"] + totals["invalid_events"]
    assert totals["valid_events"] == (
        totals["dropped_too_late"] + totals["duplicates_dropped"] + totals["unique_events"]
    )


def test_alerts_cover_all_counted_payments(spark, live):
    kept = windows.lateness(monitor.table(spark, live, "processed")).filter("timing <> 'dropped'")
    wanted = rules.fan_out(windows.card_window_stats(kept.drop("window_start", "window_end", "timing")))
    got = monitor.final_alerts(spark, live).select(*wanted.columns)
    assert not wanted.isEmpty() and same(got, wanted)


def test_published_records_have_unique_keys(spark, live):
    sizes = {
        "transactions-processed": monitor.table(spark, live, "processed").count(),
        "transactions-rejected": monitor.dead_letters(spark, live).count(),
    }
    for topic, n in sizes.items():
        keys = monitor.table(spark, live, topic).select("key")
        assert n > 0 and keys.count() == n
        if topic == "transactions-rejected":
            assert keys.distinct().count() == n


def test_restarts_and_repeated_batches_change_nothing(spark, log, live, scratch_dir):
    source, run = f"{scratch_dir}/source", monitor.StreamRun(f"{scratch_dir}/run")
    for later in (False, True):
        deliver(log, source, later)
        if later:  # outputs of the last batches were written, but not their progress
            for query in ("ordered", "gated", "kept", "fired"):
                commits = f"{run.checkpoint(query)}/commits"
                last = max(int(name) for name in os.listdir(commits) if name.isdigit())
                os.remove(f"{commits}/{last}")
                os.remove(f"{commits}/.{last}.crc")
        monitor.run_stream_job(spark, log_stream(spark, source), run)
    assert same(monitor.final_alerts(spark, run), monitor.final_alerts(spark, live))
    assert same(monitor.counters(spark, run), monitor.counters(spark, live))


def test_empty_log(spark, log, scratch_dir):
    log.limit(0).write.parquet(f"{scratch_dir}/payment_log.parquet")
    for job in (jobs.stream_gate, jobs.stream_dedup, jobs.stream_dead_letters, jobs.monitor_restart_recovery):
        assert job(spark, scratch_dir).isEmpty()
    assert set(jobs.stream_counters(spark, scratch_dir).first()) == {0}


def test_continues_from_backfill_clocks(spark, tables, log, scratch_dir):
    middle = log.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    backfill = BoundedRun(log.filter(F.col("timestamp") <= middle))
    seed = monitor.gate_seed(gate.clock_snapshot(backfill.judged))
    log.filter(F.col("timestamp") > middle).write.parquet(f"{scratch_dir}/later")
    run = monitor.StreamRun(f"{scratch_dir}/run")
    monitor.run_stream_job(spark, log_stream(spark, f"{scratch_dir}/later"), run, seed=monitor.Handover(seed))
    state = {r["card"]: (r["clock"], r["last_t"]) for r in seed.collect()}
    rows = BoundedRun(log.filter(F.col("timestamp") > middle)).valid
    wanted = {}
    for r in rows.orderBy("arrival_ts", "partition", "offset").collect():
        t, (clock, last) = int(r["event_ts"].timestamp()), state.get(r["card"], (None, None))
        fresh = clock is None or r["arrival_ts"].timestamp() > last + 3600
        clock = t if fresh else max(clock, min(t, clock + 300))
        state[r["card"]] = (clock, t)
        wanted[(r["partition"], r["offset"])] = clock - t
    got = monitor.table(spark, run, "gate").collect()
    assert {(r["partition"], r["offset"]): r["lag_seconds"] for r in got} == wanted


def test_handover_keeps_alerts_and_judgements(spark, tables, log, live):
    """Between the limiting cases a live run continues the backfill; at them one
    of both does everything."""
    first, last = log.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert same(jobs.monitor_handover_run(spark, tables, first), monitor.final_alerts(spark, live))
    after = last + datetime.timedelta(seconds=1)
    assert same(jobs.monitor_handover_run(spark, tables, after), bounded.alerts(spark, tables))


def test_handover_in_the_middle(spark, tables, log):
    backfill, run = jobs.handed_over(spark, tables)
    wanted = bounded.alerts(spark, tables).select("alert_id", "transaction_count")
    got = monitor.final_alerts(spark, run).select("alert_id", "transaction_count")
    assert not got.isEmpty() and got.select("alert_id").subtract(wanted.select("alert_id")).isEmpty()
    ids = backfill.processed.select("event_id", "event_ts")
    known = monitor.table(spark, run, "processed").join(ids.withColumnRenamed("event_ts", "first"), "event_id")
    assert known.filter(F.unix_seconds("arrival_ts") <= F.unix_seconds("first") + 600).isEmpty()


def test_instant_alerts_come_with_the_first_payment_that_meets_a_rule(spark, live):
    kept = windows.lateness(monitor.table(spark, live, "processed")).filter("timing <> 'dropped'").collect()
    totals, wanted = {}, {}
    for r in sorted(kept, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
        rows = totals.setdefault((r["card"], r["window_start"]), [])
        rows.append(r)
        count, amount = len(rows), sum(x["amount"] for x in rows)
        countries, merchants = ({x[name] for x in rows} for name in ("country", "merchant_id"))
        hits = {"HIGH_FREQUENCY": count >= 6, "HIGH_AMOUNT": amount > 5_000_000}
        hits |= {"MULTI_COUNTRY": len(countries) >= 2, "MULTI_MERCHANT": len(merchants) >= 4}
        for rule in [name for name, hit in hits.items() if hit]:
            start, end = (r[n].strftime("%Y-%m-%dT%H:%M:%SZ") for n in ("window_start", "window_end"))
            found = (r["event_id"], r["arrival_ts"], r["arrival_ts"] < r["window_end"])
            found += (count, amount, sorted(countries), len(merchants))
            wanted.setdefault((f"{r['card']}|{start}|{end}|{rule}", r["card"], start, end, rule), found)
    got = monitor.table(spark, live, "instant_alerts").collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == wanted and len(got) == len(wanted) > 100
    ids = monitor.final_alerts(spark, live).select("alert_id").collect()
    assert {r["alert_id"] for r in got} == {r["alert_id"] for r in ids}


def test_topics_read_back(spark, live):
    monitor.close_windows(spark, live)
    rows = monitor.read_topics(spark, live)
    wanted = monitor.final_alerts(spark, live).select(
        F.col("alert_id").alias("message_key"), "transaction_count", "amount_sum", "countries", "merchant_count"
    )
    assert same(rows.filter("topic = 'fraud-alerts'").select(*wanted.columns), wanted)
    reasons = monitor.dead_letters(spark, live).select("reason_code", F.col("raw").alias("body"))
    assert same(rows.filter("topic = 'transactions-rejected'").select(*reasons.columns), reasons)
    bodies = monitor.table(spark, live, "processed").select(F.col("event_id").alias("message_key"), F.col("raw").alias("body"))
    assert same(rows.filter("topic = 'transactions-processed'").select(*bodies.columns), bodies)


def test_counter_readings_rise_to_the_totals(spark, log, live):
    rows = monitor.counter_readings(spark, live).orderBy("minute").collect()
    minutes = log.select(F.date_trunc("minute", "timestamp").alias("minute")).distinct()
    assert [r["minute"] for r in rows] == [r["minute"] for r in minutes.orderBy("minute").collect()]
    for before, after in zip(rows, rows[1:]):
        assert all(a <= b for a, b in zip(before[1:], after[1:]))
    assert tuple(rows[-1])[1:] == tuple(monitor.counters(spark, live).first())


def test_landed_files_in_any_order(spark, tables, scratch_dir):
    landed = spark.read.parquet(f"{tables}/payment_events.parquet")
    for part in (3, 0, 2, 1, 0):  # out of order, and one delivered twice
        landed.filter(F.col("arrival_seq") % 4 == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landed")
    run = monitor.StreamRun(f"{scratch_dir}/run")
    jobs.ingest_landing(landing_stream(spark, f"{scratch_dir}/landed", files_per_trigger=1), run)
    valid, refused = (monitor.table(spark, run, n) for n in ("valid", "rejected"))
    assert valid.filter("not valid").isEmpty() and refused.filter("valid").isEmpty()
    assert valid.count() + refused.count() == landed.select("arrival_seq").distinct().count()


def test_key_counts_over_a_folder_of_files(spark, log, scratch_dir):
    log.repartition(4, "partition").write.parquet(f"{scratch_dir}/payment_log.parquet")
    source = log_stream(spark, f"{scratch_dir}/payment_log.parquet", files_per_trigger=1)
    got = jobs.count_keys(source, monitor.StreamRun(f"{scratch_dir}/run"))
    records = log.dropDuplicates(["topic", "partition", "offset"])
    wanted = records.groupBy("topic", "partition", "key").agg(F.count("*").alias("messages"))
    readable = lambda df: df.select("topic", "partition", F.hex("key").alias("key"), "messages")
    assert same(readable(got), readable(wanted))
