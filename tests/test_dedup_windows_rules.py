"""Dedup, card windows, firings and alert rules."""

from __future__ import annotations

import datetime as dt

from helpers import BASE, events_frame

from cardpulse.operators import dedup, rules, windows
from cardpulse.policy import Policy
from cardpulse.sources.tables import split_by


def test_first_arrival_wins_across_cards(spark):
    events = events_frame(spark, [("A", 0, 0, "e1"), ("B", 0, 1, "e1"), ("A", 1, 2, "e2")])
    firsts = {r["event_id"]: (r["offset"], r["dropped"]) for r in dedup.first_arrivals(events).collect()}
    assert firsts == {"e1": (0, 1), "e2": (2, 0)}
    kept = dedup.keep_first(events, dedup.first_arrivals(events))
    assert sorted(r["offset"] for r in kept.collect()) == [0, 2]


def test_rows_of_retried_ids_are_found_without_a_shuffle(spark):
    events = events_frame(spark, [("A", 0, i, f"e{i % 990}") for i in range(1000)])
    single, repeated = split_by(events, dedup.first_arrivals(events).filter("dropped > 0"), ["event_id"])
    assert single.count() + repeated.count() == 1000 and 20 <= repeated.count() < 30
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large log
    try:
        assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    kept = dedup.keep_first(events, dedup.first_arrivals(events))
    assert sorted(r["offset"] for r in kept.collect()) == list(range(990))


def test_horizon_forgets_ids(spark):
    events = events_frame(spark, [("A", 0, 0, "e1"), ("A", 0, 600, "e1"), ("A", 0, 601, "e1")])
    kept = dedup.within_horizon(events, Policy(dedup_horizon_seconds=600))
    assert sorted(r["offset"] for r in kept.collect()) == [0, 2]


def test_duplicate_ids_report_payload_changes(spark):
    rows = events_frame(spark, [("A", 0, 0, "e1"), ("A", 0, 1, "e1"), ("B", 0, 2, "e2"), ("B", 5, 3, "e2")])
    got = {r["event_id"]: (r["copies"], r["cards"], r["payloads"]) for r in dedup.duplicate_ids(rows).collect()}
    # e1 copies differ only in merchant (helpers vary it by position).
    assert got["e2"][0] == 2 and got["e2"][2] == 2


def _stats_frame(spark, rows):
    schema = (
        "card string, event_ts timestamp, amount bigint, country string, merchant_id string, "
        "arrival_ts timestamp, partition int, offset bigint, event_id string"
    )
    data = [
        (c, BASE + dt.timedelta(seconds=t), a, co, m, BASE + dt.timedelta(seconds=arr), 0, i, f"e{i}")
        for i, (c, t, a, co, m, arr) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schema)


def test_window_statistics_and_half_open_bounds(spark):
    rows = [("A", 0, 70, "UY", "m4", 0), ("A", 31, 7, "BO", "m9", 31), ("A", 59, 900, "UY", "m9", 59),
            ("A", 60, 5, "BO", "m4", 60)]
    stats = windows.card_window_stats(_stats_frame(spark, rows)).orderBy("window_start").collect()
    assert [s["transaction_count"] for s in stats] == [3, 1]
    assert stats[0]["amount_sum"] == 977
    assert stats[0]["countries"] == ["BO", "UY"]
    assert stats[0]["merchant_count"] == 2


def _rule_types(spark, count, total, countries, merchants):
    schema = (
        "card string, window_start timestamp, window_end timestamp, transaction_count bigint, "
        "amount_sum bigint, countries array<string>, merchant_count bigint"
    )
    frame = spark.createDataFrame(
        [("A", BASE, BASE + dt.timedelta(seconds=60), count, total, countries, merchants)], schema
    )
    return sorted(r["alert_type"] for r in rules.fan_out(frame).collect())


def test_rule_thresholds(spark):
    assert _rule_types(spark, 1, 10_000, ["PY"], 1) == []
    assert _rule_types(spark, 5, 0, ["PY"], 1) == []
    assert _rule_types(spark, 6, 0, ["PY"], 1) == ["HIGH_FREQUENCY"]
    assert _rule_types(spark, 1, 5_000_000, ["PY"], 1) == []
    assert _rule_types(spark, 1, 5_000_001, ["PY"], 1) == ["HIGH_AMOUNT"]
    assert _rule_types(spark, 1, 0, ["AR", "PY"], 1) == ["MULTI_COUNTRY"]
    assert _rule_types(spark, 1, 0, ["PY"], 3) == []
    assert _rule_types(spark, 1, 0, ["PY"], 4) == ["MULTI_MERCHANT"]
    assert len(_rule_types(spark, 6, 5_000_001, ["AR", "PY"], 4)) == 4


def test_alert_id_is_stable(spark):
    schema = (
        "card string, window_start timestamp, window_end timestamp, transaction_count bigint, "
        "amount_sum bigint, countries array<string>, merchant_count bigint"
    )
    frame = spark.createDataFrame([("A", BASE, BASE + dt.timedelta(seconds=60), 6, 0, ["PY"], 1)], schema)
    row = rules.fan_out(frame).collect()[0]
    assert row["alert_id"] == "A|2026-03-02T00:00:00Z|2026-03-02T00:01:00Z|HIGH_FREQUENCY"


def test_firings_on_time_late_and_dropped(spark):
    rows = [("A", 10, 100, "PY", "m1", 59), ("A", 20, 200, "AR", "m2", 60),
            ("A", 30, 300, "PY", "m3", 179), ("A", 40, 400, "PY", "m4", 180)]
    frame = _stats_frame(spark, rows)
    fired = windows.firings(frame).orderBy("firing").collect()
    assert [(f["firing"], f["late"], f["transaction_count"], f["amount_sum"]) for f in fired] == [
        (0, False, 1, 100), (1, True, 2, 300), (2, True, 3, 600)
    ]
    assert fired[2]["countries"] == ["AR", "PY"] and fired[2]["merchant_count"] == 3
    expired = windows.expired_rows(frame).collect()
    assert [e["event_id"] for e in expired] == ["e3"]


def test_firings_without_on_time_rows_start_at_zero(spark):
    frame = _stats_frame(spark, [("A", 10, 100, "PY", "m1", 70), ("A", 20, 200, "PY", "m1", 90)])
    fired = windows.firings(frame).orderBy("firing").collect()
    assert [(f["firing"], f["transaction_count"]) for f in fired] == [(0, 1), (1, 2)]


def test_memory_transfer_matches_direct_fold():
    import random

    rnd = random.Random(3)
    for _ in range(300):
        copies = sorted((rnd.randint(0, 2000), rnd.randint(0, 2000)) for _ in range(rnd.randint(1, 8)))
        memory = dedup.Memory()
        for arr, lim in copies:
            memory.then_copy(arr, lim)
        for entering in [dedup.FORGOTTEN] + list(range(-50, 2100, 41)):
            limit = entering
            for arr, lim in copies:
                if arr > limit:
                    limit = lim
            assert memory(entering) == limit


def test_split_horizon_dedup_equals_direct_fold(spark):
    import random

    # Invented retries: a few ids copied many times over a long stretch, with
    # tiny slices so every id spans many slices.
    rnd = random.Random(11)
    events, arrival = [], 0.0
    for i in range(500):
        arrival += rnd.random() * 30
        eid = rnd.choice(["hot", "warm", "e1", "e2"]) if rnd.random() < 0.7 else f"u{i}"
        t = int(arrival) - rnd.choice([0, 5, 300, 900])
        events.append(("A", t, arrival, eid))
    policy = Policy(dedup_horizon_seconds=600, gate_slice_seconds=13)
    kept = sorted(r["offset"] for r in dedup.within_horizon(events_frame(spark, events), policy).collect())
    limits, expected = {}, []
    for i, (_, t, arr, eid) in enumerate(events):
        if eid not in limits or arr * 1_000_000 > limits[eid]:
            expected.append(i)
            limits[eid] = (t + 600) * 1_000_000
    assert kept == expected


def test_firings_match_direct_replay(spark):
    import random

    # Invented late traffic: many late rows in few card windows, tiny slices.
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        card = rnd.choice(["A", "B"])
        t = rnd.randint(0, 119)
        arr = (t - t % 60) + 60 + rnd.uniform(-40, 130)
        rows.append((card, t, rnd.randint(1, 9), rnd.choice(["PY", "AR", "BR"]), f"m{rnd.randint(0, 15)}", round(arr, 3)))
    frame = _stats_frame(spark, rows)
    got = sorted(
        (f["card"], f["window_start"].replace(tzinfo=None), f["firing"], f["transaction_count"], f["amount_sum"],
         tuple(f["countries"]), f["merchant_count"])
        for f in windows.firings(frame, Policy(gate_slice_seconds=3)).collect()
    )
    expected = []
    groups = {}
    for i, (card, t, amount, country, merchant, arr) in enumerate(rows):
        start = t - t % 60
        groups.setdefault((card, start), []).append((arr, i, amount, country, merchant))
    for (card, start), items in groups.items():
        items.sort()
        end = start + 60
        on = [x for x in items if x[0] < end]
        late = [x for x in items if end <= x[0] < end + 120]
        acc = list(on)
        firing = 0
        ws = (BASE + dt.timedelta(seconds=start)).replace(tzinfo=None)
        if on:
            expected.append((card, ws, 0, len(acc), sum(x[2] for x in acc), tuple(sorted({x[3] for x in acc})), len({x[4] for x in acc})))
            firing = 1
        for x in late:
            acc.append(x)
            expected.append((card, ws, firing, len(acc), sum(y[2] for y in acc), tuple(sorted({y[3] for y in acc})), len({y[4] for y in acc})))
            firing += 1
    assert got == sorted(expected)


def test_many_copies_of_one_id_in_a_slice(spark):
    # Invented retries: copies that arrive around the moment the id is
    # forgotten, so that what is kept depends on every copy before.
    import random

    rnd = random.Random(5)
    events = [("A", int(i / 4) - 600 + rnd.randint(-3, 9), i / 4, "hot") for i in range(2400)]
    policy = Policy(dedup_horizon_seconds=600, gate_slice_seconds=200)
    kept = sorted(r["offset"] for r in dedup.within_horizon(events_frame(spark, events), policy).collect())
    limit, expected = None, []
    for i, (_, t, arrival, _) in enumerate(events):
        if limit is None or arrival > limit:
            expected.append(i)
            limit = t + 600
    assert kept == expected
