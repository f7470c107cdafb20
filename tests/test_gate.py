"""The per-card gate: fixed vectors and a brute-force comparison of the
split (sliced) fold with a plain sequential fold."""

from __future__ import annotations

import random

import pytest
from helpers import events_frame
from pyspark.sql import functions as F

from cardpulse.operators import gate
from cardpulse.policy import Policy


def lags(spark, events, policy=Policy(), live=False):
    out = gate.card_clock(events_frame(spark, events), policy, live=live)
    return [r["lag_seconds"] for r in out.orderBy("offset").collect()]


def test_lag_is_the_distance_behind_the_latest_payment(spark):
    times = (40, 43, 43, 71, 50, 64, 90)
    assert lags(spark, [("A", t, i) for i, t in enumerate(times)]) == [0, 0, 0, 0, 21, 7, 0]


def test_forward_step_is_capped(spark):
    assert lags(spark, [("A", 0, 0), ("A", 100000, 1), ("A", 0, 2)]) == [0, -99700, 300]


def test_lag_180_passes_and_181_fails(spark):
    out = gate.card_clock(events_frame(spark, [("A", 200, 0), ("A", 20, 1), ("A", 19, 2)]))
    rows = out.orderBy("offset").collect()
    assert [r["lag_seconds"] for r in rows] == [0, 180, 181]
    assert [r["too_late"] for r in rows] == [False, False, True]


def test_capped_clock_rejects_then_accepts(spark):
    out = lags(spark, [("A", 0, 0), ("A", 100000, 1), ("A", 119, 2), ("A", 120, 3)])
    assert out[2] == 181 and out[3] == 180


def test_cards_are_independent(spark):
    assert lags(spark, [("A", 5000, 0), ("B", 0, 1)]) == [0, 0]


def test_idle_card_is_forgotten_in_live_mode(spark):
    policy = Policy(card_ttl_seconds=50)
    events = [("A", 300, 300), ("A", 290, 345), ("A", 270, 346)]
    assert lags(spark, events, policy, live=True) == [0, 10, 0]
    assert lags(spark, events, policy, live=False) == [0, 10, 30]


def test_arrival_at_expiry_does_not_expire(spark):
    policy = Policy(card_ttl_seconds=100)
    assert lags(spark, [("A", 1000, 1000), ("A", 500, 1100)], policy, live=True) == [0, 500]
    assert lags(spark, [("A", 1000, 1000), ("A", 500, 1101)], policy, live=True) == [0, 0]


def _sequential(events, step, ttl):
    clock = {}
    last = {}
    out = []
    for card, t, arr in events:
        if card not in clock or (ttl is not None and arr > last[card] + ttl):
            clock[card] = t
        else:
            clock[card] = max(clock[card], min(t, clock[card] + step))
        last[card] = t
        out.append(clock[card] - t)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("live", [False, True])
@pytest.mark.parametrize("quiet_rows", [0, 100])
def test_split_fold_equals_sequential_fold(spark, seed, live, quiet_rows):
    # Invented traffic: one hot card, late, retried and far-future rows; tiny
    # slices force every card's stream across many slices, or only the hot one's.
    rnd = random.Random(seed)
    events = []
    arrival = 0.0
    for _ in range(600):
        arrival += rnd.random() * 20
        card = "hot" if rnd.random() < 0.5 else rnd.choice("abcdef")
        t = int(arrival) - rnd.choice([0, 0, 0, 2, 70, 90, 200, 400])
        if rnd.random() < 0.02:
            t += 100000
        events.append((card, t, arrival))
    policy = Policy(gate_slice_seconds=7, card_ttl_seconds=150, quiet_card_rows=quiet_rows)
    expected = _sequential(events, policy.max_forward_step_seconds, policy.card_ttl_seconds if live else None)
    assert lags(spark, events, policy, live=live) == expected


@pytest.mark.parametrize("live", [False, True])
def test_backlog_sent_newest_first(spark, live):
    # Invented traffic: within each slice one card's event times fall from row to row.
    events = [("A", 9000 - i if i % 700 else 9000 + i, 9000 + i / 100) for i in range(3000)]
    policy = Policy(card_ttl_seconds=600, quiet_card_rows=0)
    expected = _sequential(events, policy.max_forward_step_seconds, policy.card_ttl_seconds if live else None)
    assert lags(spark, events, policy, live=live) == expected


def test_quiet_cards_are_one_slice(spark):
    # Invented traffic: a payment every ten minutes, and a busy card.
    events = [("quiet", 600 * i, 600 * i) for i in range(5)] + [("busy", 600 * i, 600 * i) for i in range(9)]
    policy, rows = Policy(quiet_card_rows=5), events_frame(spark, events)
    sliced = gate.whole_if_quiet(gate.with_slices(rows, policy, 3), gate.busy_cards(rows, policy))
    found = {r["card"]: r["slices"] for r in sliced.groupBy("card").agg(F.collect_set("slice").alias("slices")).collect()}
    assert found["quiet"] == [3 << gate.RUN_BITS] and len(found["busy"]) == 9


def test_transfer_function_composes_exactly():
    rnd = random.Random(7)
    for _ in range(200):
        ts = [rnd.randint(0, 2000) for _ in range(rnd.randint(1, 12))]
        g = gate.Transfer()
        for t in ts:
            g.then_step(t, 300)
        for c in range(-500, 2600, 37):
            clock = c
            for t in ts:
                clock = max(clock, min(t, clock + 300))
            assert g(c) == clock
