"""Threshold sweeps and recovered payments against plain counting."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from cardpulse.functions import formats
from cardpulse.plans import monitor, reviews


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_sweep_counts_every_threshold(spark, tables):
    stats = monitor.card_window_stats(spark, tables).collect()
    value = {
        formats.HIGH_FREQUENCY: lambda r, t: r["transaction_count"] >= t,
        formats.HIGH_AMOUNT: lambda r, t: r["amount_sum"] > t,
        formats.MULTI_COUNTRY: lambda r, t: len(r["countries"]) >= t,
        formats.MULTI_MERCHANT: lambda r, t: r["merchant_count"] >= t,
    }
    wanted = {}
    for rule, listed in reviews.THRESHOLDS.items():
        for t in listed:
            cards = [r["card"] for r in stats if value[rule](r, t)]
            wanted[(rule, t)] = (len(cards), len(set(cards)))
    got = reviews.rule_threshold_sweep(spark, tables).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == wanted and len(got) == len(wanted)


def test_recovered_payments_join_their_windows(spark, tables):
    run = monitor.bounded_run(spark, tables)
    valid = {(r["partition"], r["offset"]): r for r in run.valid.collect()}
    rejected = {(r["partition"], r["offset"]) for r in run.clocked.filter("too_late").collect()}
    processed = run.processed.collect()
    seen, recovered = {r["event_id"] for r in processed}, []
    for place in sorted(rejected, key=lambda p: (valid[p]["arrival_ts"], *p)):
        if valid[place]["event_id"] not in seen:
            seen.add(valid[place]["event_id"])
            recovered.append(valid[place])
    by_window = defaultdict(lambda: ([], []))
    for kind, rows in enumerate((processed, recovered)):
        for r in rows:
            by_window[(r["card"], int(r["event_ts"].timestamp()) // 60)][kind].append(r)

    def met(rows):
        count, amount = len(rows), sum(r["amount"] for r in rows)
        countries, merchants = {r["country"] for r in rows}, {r["merchant_id"] for r in rows}
        hits = (count >= 6, amount > 5_000_000, len(countries) >= 2, len(merchants) >= 4)
        names = (formats.HIGH_FREQUENCY, formats.HIGH_AMOUNT, formats.MULTI_COUNTRY, formats.MULTI_MERCHANT)
        return [n for n, hit in zip(names, hits) if hit], (count, amount, sorted(countries), len(merchants))

    wanted = {}
    for (card, _), (old, late) in by_window.items():
        if late:
            names, totals = met(old + late)
            for name in names:
                wanted[(card, name, *totals[:2])] = (totals, len(late), name not in met(old)[0])
    got = reviews.late_payment_recovery(spark, tables).collect()
    assert len(got) == sum(len(met(o + n)[0]) for o, n in by_window.values() if n)
    for r in got:
        totals = (r["transaction_count"], r["amount_sum"], r["countries"], r["merchant_count"])
        assert wanted[(r["key"], r["alert_type"], *totals[:2])] == (totals, r["recovered_count"], r["is_new"])
