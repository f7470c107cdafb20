"""The whole bounded run against a plain-Python reading of the same rules,
and round trips of the keyed record outputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from test_validation import _reference_reason

from cardpulse.plans import monitor, outputs


def _fmt(seconds: int) -> str:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _python_run(tables: str, seconds: int | None = None):
    """Alerts and counters of the whole log, or of its first ``seconds``."""
    import pyarrow.parquet as pq

    log = pq.read_table(f"{tables}/payment_log.parquet").to_pylist()
    if seconds is not None:
        end = min(r["timestamp"] for r in log) + dt.timedelta(seconds=seconds)
        log = [r for r in log if r["timestamp"] < end]
    seen = {}
    for r in log:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    records = list(seen.values())
    valid = []
    for r in records:
        value = r["value"]
        if _reference_reason(None if value is None else bytes(value)) is None:
            body = json.loads(bytes(value).decode())
            t = dt.datetime.strptime(body["event_time"].upper(), "%Y-%m-%dT%H:%M:%SZ")
            valid.append(
                {
                    "order": (r["timestamp"], r["partition"], r["offset"]),
                    "card": body["key"],
                    "event_id": body["event_id"],
                    "t": int(t.replace(tzinfo=dt.timezone.utc).timestamp()),
                    "amount": int(body["amount"]),
                    "country": body["country"],
                    "merchant": body["merchant_id"],
                }
            )
    valid.sort(key=lambda v: v["order"])
    clock = {}
    accepted = []
    late = 0
    for v in valid:
        c = clock.get(v["card"])
        c = v["t"] if c is None else max(c, min(v["t"], c + 300))
        clock[v["card"]] = c
        if c - v["t"] > 180:
            late += 1
        else:
            accepted.append(v)
    kept, ids = [], set()
    for v in accepted:
        if v["event_id"] not in ids:
            ids.add(v["event_id"])
            kept.append(v)
    windows = {}
    for v in kept:
        w = windows.setdefault((v["card"], v["t"] - v["t"] % 60), [0, 0, set(), set()])
        w[0] += 1
        w[1] += v["amount"]
        w[2].add(v["country"])
        w[3].add(v["merchant"])
    alerts = set()
    for (card, start), (n, total, countries, merchants) in windows.items():
        for name, hit in [
            ("HIGH_FREQUENCY", n >= 6),
            ("HIGH_AMOUNT", total > 5_000_000),
            ("MULTI_COUNTRY", len(countries) >= 2),
            ("MULTI_MERCHANT", len(merchants) >= 4),
        ]:
            if hit:
                alerts.add((f"{card}|{_fmt(start)}|{_fmt(start + 60)}|{name}", n, total, tuple(sorted(countries)), len(merchants)))
    counters = {
        "input_records": len(records),
        "valid_events": len(valid),
        "dropped_too_late": late,
        "duplicates_dropped": len(accepted) - len(kept),
        "unique_events": len(kept),
    }
    return alerts, counters


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, tables_root):
    tables = os.path.join(tables_root, request.param)
    return tables, _python_run(tables)


def test_alerts_match_plain_reading(spark, case):
    tables, (expected, _) = case
    got = {
        (r["alert_id"], r["transaction_count"], r["amount_sum"], tuple(r["countries"]), r["merchant_count"])
        for r in monitor.alerts(spark, tables).collect()
    }
    assert got == expected


def test_time_slice_reads_only_its_records(spark, case):
    tables, (whole, _) = case
    expected, _ = _python_run(tables, seconds=4 * 3600)
    got = {
        (r["alert_id"], r["transaction_count"], r["amount_sum"], tuple(r["countries"]), r["merchant_count"])
        for r in outputs.bounded_time_slice(spark, tables, read_seconds=4 * 3600).collect()
    }
    assert got == expected and 0 < len(got) < len(whole)


def test_totals_per_rule_and_windows_with_several_rules(spark, case):
    tables, (alerts, _) = case
    cards, windows = {}, {}
    for alert_id, count, amount, *_ in alerts:
        card, start, _, rule = alert_id.split("|")
        cards.setdefault(rule, []).append(card)
        windows.setdefault((card, start, count, amount), []).append(rule)
    got = {r["alert_type"]: (r["alerts"], r["cards"]) for r in monitor.alert_type_totals(spark, tables).collect()}
    assert got == {rule: (len(found), len(set(found))) for rule, found in cards.items()}
    got = monitor.multi_rule_windows(spark, tables).collect()
    found = {(r["card"], r["window_start"], r["transaction_count"], r["amount_sum"]): r["alert_types"] for r in got}
    assert found == {w: sorted(rules) for w, rules in windows.items() if len(rules) > 1}
    assert all(r["rules"] == len(r["alert_types"]) for r in got)


def test_counters_match_plain_reading(spark, case):
    tables, (_, expected) = case
    row = monitor.run_counters(spark, tables).collect()[0].asDict()
    assert {k: row[k] for k in expected} == expected
    assert row["input_records"] == row["valid_events"] + row["invalid_events"]


def test_processed_export_keeps_bodies_byte_for_byte(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    exported = {bytes(r["key"]).decode(): bytes(r["value"]) for r in outputs.processed_topic_export(spark, tables).collect()}
    processed = {r["event_id"]: r["raw"].encode() for r in monitor.processed_events(spark, tables).collect()}
    assert exported == processed


def test_rejected_export_carries_reason_and_body(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    rows = outputs.rejected_topic_export(spark, tables).collect()
    dead = monitor.dead_letters(spark, tables).collect()
    assert len(rows) == len(dead) and len({bytes(r["key"]) for r in rows}) == len(rows)
    for r in rows:
        doc = json.loads(bytes(r["value"]).decode())
        assert set(doc) == {"raw", "reason"}
        code = doc["reason"].split(":", 1)[0]
        assert code in {"json_invalido", "contrato_invalido", "event_time_invalido", "descartado_por_tardio"}
        if code == "descartado_por_tardio":
            assert doc["reason"].endswith("> limite=180s (ventana=60s + allowed_lateness=120s)")


def test_alert_export_round_trips(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    exported = {
        bytes(r["key"]).decode(): json.loads(bytes(r["value"]).decode())
        for r in outputs.alert_topic_export(spark, tables).collect()
    }
    for a in monitor.alerts(spark, tables).collect():
        doc = exported[a["alert_id"]]
        assert doc["transaction_count"] == a["transaction_count"] and doc["countries"] == list(a["countries"])
        assert doc["generated_at"].endswith("Z")
