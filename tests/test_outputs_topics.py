"""Consumer of the output topics and the topic diagnostics, on small
hand-made records (alerts, rejects and keys made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from helpers import BASE

from cardpulse.operators import outputs, topics
from cardpulse.plans import consumer
from cardpulse.streaming import jobs

OUT_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _alert(card, count, total, ws="2026-03-02T00:00:00Z", we="2026-03-02T00:01:00Z", kind="HIGH_FREQUENCY"):
    aid = f"{card}|{ws}|{we}|{kind}"
    return aid, json.dumps({
        "alert_id": aid, "key": card, "window_start": ws, "window_end": we, "alert_type": kind,
        "transaction_count": count, "amount_sum": total, "countries": ["PY"], "merchant_count": 1,
        "generated_at": "2026-03-02T00:01:00.000000Z",
    })


def _records(spark):
    a1, v1 = _alert("tok_a", 6, 100)
    _, v2 = _alert("tok_a", 7, 150)
    _, v3 = _alert("tok_a", 7, 120)
    rows = [
        (a1.encode(), v1.encode(), "fraud-alerts", 0, 10, BASE),
        (a1.encode(), v2.encode(), "fraud-alerts", 1, 5, BASE + dt.timedelta(seconds=5)),
        (a1.encode(), v3.encode(), "fraud-alerts", 0, 11, BASE + dt.timedelta(seconds=9)),
        (a1.encode(), v3.encode(), "fraud-alerts", 0, 11, BASE + dt.timedelta(seconds=9)),
        (b"u1", json.dumps({"raw": "x", "reason": "json_invalido: bad"}).encode(), "transactions-rejected", 0, 1, BASE),
        (b"u2", json.dumps({"raw": "y"}).encode(), "transactions-rejected", 0, 2, BASE),
        (b"u3", json.dumps({"raw": "z", "reason": None}).encode(), "transactions-rejected", 1, 1, BASE),
        (b"u4", b'{"raw": "trunc', "transactions-rejected", 2, 1, BASE),
    ]
    return spark.createDataFrame(rows, OUT_SCHEMA).dropDuplicates(["topic", "partition", "offset"])


def test_latest_alert_is_last_record_even_if_smaller(spark):
    decoded = outputs.decode(_records(spark))
    latest = outputs.latest(outputs.alert_records(decoded)).collect()
    assert len(latest) == 1
    assert (latest[0]["transaction_count"], latest[0]["amount_sum"]) == (7, 120)
    assert latest[0]["key"] == "tok_a"


def test_changes_and_summary(spark):
    decoded = outputs.decode(_records(spark))
    changes = sorted((r["partition"], r["offset"], r["is_update"]) for r in outputs.changes(outputs.alert_records(decoded)).collect())
    assert changes == [(0, 10, False), (0, 11, True), (1, 5, True)]
    s = outputs.summary(decoded).collect()[0].asDict()
    assert s == {"distinct_alerts": 1, "alert_records": 3, "update_records": 2, "rejected_records": 3, "undecoded_records": 1}


def test_reject_reasons_and_quarantine(spark):
    decoded = outputs.decode(_records(spark))
    reasons = {r["reason_code"]: r["records"] for r in outputs.reject_reasons(decoded).collect()}
    assert reasons == {"json_invalido": 1, "sin_motivo": 2}
    bad = outputs.malformed(decoded).collect()
    assert [(r["partition"], r["raw"]) for r in bad] == [(2, '{"raw": "trunc')]


def test_revision_stats(spark):
    decoded = outputs.decode(_records(spark))
    row = outputs.revision_stats(outputs.alert_records(decoded)).collect()[0]
    assert (row["records"], row["versions"], row["grew"]) == (3, 3, False)


LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, read_seq bigint"


def test_load_keys_and_order(spark):
    rows = [
        (b"a", b"{}", "card-transactions", 0, 0, BASE, 1),
        (b"a", b"{}", "card-transactions", 0, 2, BASE, 2),
        (b"b", b"{}", "card-transactions", 0, 1, BASE, 3),
        (None, b"{}", "card-transactions", 0, 3, BASE, 4),
        (b"a", b"{}", "card-transactions", 1, 0, BASE, 5),
        (b"", b"{}", "card-transactions", 1, 1, BASE, 6),
    ]
    recs = spark.createDataFrame(rows, LOG_SCHEMA)
    listed = spark.createDataFrame([(p,) for p in range(3)], "partition int")
    load = {r["partition"]: (r["messages"], r["distinct_keys"]) for r in topics.partition_load(recs, listed).collect()}
    assert load == {0: (4, 2), 1: (2, 1), 2: (0, 0), None: (6, 2)}
    unstable = [(r["key"], r["partitions"], r["messages"]) for r in topics.unstable_keys(recs).collect()]
    assert unstable == [("a", [0, 1], 3)]
    viol = {r["partition"]: r["violations"] for r in topics.order_violations(recs, listed, slices=2).collect()}
    assert viol == {0: 1, 1: 0, 2: 0}


def test_alert_latency_from_window_end(spark):
    aid, body = _alert("tok_b", 6, 1)
    doc = json.loads(body)
    doc["generated_at"] = "2026-03-02T00:01:05.500000Z"
    rows = [(aid.encode(), json.dumps(doc).encode(), "fraud-alerts", 0, 1, BASE)]
    decoded = outputs.decode(spark.createDataFrame(rows, OUT_SCHEMA))
    assert [r["latency_seconds"] for r in outputs.latency(decoded).collect()] == [5.5]


def test_revision_stats_match_direct_check(spark):
    import random

    # Invented re-sends: few alert ids sent many times, totals wandering up
    # and sometimes down, some totals missing.
    rnd = random.Random(9)
    rows, truth = [], {}
    for i in range(300):
        card = rnd.choice(["a", "b", "c"])
        aid, _ = _alert(card, 0, 0)
        count = None if rnd.random() < 0.1 else rnd.randint(6, 12)
        total = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        doc = {"alert_id": aid, "key": card, "transaction_count": count, "amount_sum": total}
        ts = BASE + dt.timedelta(seconds=rnd.uniform(0, 600))
        rows.append((aid.encode(), json.dumps(doc).encode(), "fraud-alerts", rnd.randint(0, 2), i, ts))
    frame = spark.createDataFrame(rows, OUT_SCHEMA)
    got = {r["alert_id"]: (r["records"], r["grew"]) for r in outputs.revision_stats(
        outputs.alert_records(outputs.decode(frame)), slice_seconds=7).collect()}
    for aid in {r[0].decode() for r in rows}:
        seq = sorted((r for r in rows if r[0].decode() == aid), key=lambda r: (r[5], r[3], r[4]))
        grew = True
        for field in ("transaction_count", "amount_sum"):
            vals = [json.loads(r[1])[field] for r in seq if json.loads(r[1])[field] is not None]
            grew &= all(a <= b for a, b in zip(vals, vals[1:]))
        truth[aid] = (len(seq), grew)
    assert got == truth


def test_upsert_rewrites_only_the_buckets_of_its_alerts(spark, scratch_dir):
    table = consumer.latest_alert_table(spark, f"{scratch_dir}/latest")

    def batch(rows):
        fields = "alert_id string, transaction_count long, _order struct<at: long>"
        return spark.createDataFrame([(i, n, (at,)) for i, n, at in rows], fields)

    state = lambda: {r["alert_id"]: r["transaction_count"] for r in table.rows().collect()}
    assert table.rows() is None
    assert len(table.upsert(0, batch([(f"a{i}", i, 0) for i in range(500)]))) == 64
    assert len(table.upsert(1, batch([("a1", 100, 2), ("new", 7, 2)]))) <= 2
    wanted = {f"a{i}": i for i in range(500)} | {"a1": 100, "new": 7}
    assert state() == wanted
    # A late record, and a batch that runs again, change nothing.
    table.upsert(2, batch([("a1", 50, 1)]))
    table.upsert(2, batch([("a1", 50, 1)]))
    assert state() == wanted
    folders = {p for p in os.listdir(f"{scratch_dir}/latest") if p.startswith("batch=")}
    assert folders == {"batch=0", "batch=1", "batch=2"}


def test_stream_and_batch_upserts_give_the_latest_alerts(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    wanted = consumer.latest_alerts(spark, tables)
    for job in (consumer.alert_table_upsert, jobs.stream_latest_alerts):
        got = job(spark, tables).select(*wanted.columns)
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
