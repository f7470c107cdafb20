"""Incidents against plain grouping of made-up payments, and their laws on whole tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardpulse.plans import incidents, monitor

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def plain(rows, gap):
    by_window = defaultdict(list)
    for card, at, *payment in rows:
        by_window[card, int((at - START).total_seconds()) // 60].append(payment)
    found = []
    for (card, minute), paid in sorted(by_window.items()):
        amounts, countries, merchants = zip(*paid)
        met = {
            "HIGH_FREQUENCY": len(paid) >= 6,
            "HIGH_AMOUNT": sum(amounts) > 5_000_000,
            "MULTI_COUNTRY": len(set(countries)) >= 2,
            "MULTI_MERCHANT": len(set(merchants)) >= 4,
        }
        types = [name for name, hit in met.items() if hit]
        if not types:
            continue
        if not found or found[-1][0] != card or 60 * (minute - found[-1][2] - 1) > gap:
            found.append([card, minute, minute, [], []])
        found[-1][2] = minute
        found[-1][3].append(types)
        found[-1][4].extend(paid)
    for card, first, last, types, paid in found:
        amounts, countries, merchants = map(list, zip(*paid))
        yield (
            card, first, last + 1, len(types), sum(map(len, types)), sorted(set(sum(types, []))),
            len(paid), sum(amounts), sorted(set(countries)), len(set(merchants)),
        )


def test_incidents_of_random_payments(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("abc"), START + timedelta(seconds=rng.randrange(14_400)), rng.choice([10, 10, 4_000_000]),
         rng.choice(["PY", "PY", "PY", "PY", "BR"]), f"merch-{rng.randrange(9)}")
        for _ in range(400)
    ]
    frame = spark.createDataFrame(rows, "card string, event_ts timestamp, amount long, country string, merchant_id string")
    minute = lambda name: ((F.unix_seconds(name) - int(START.timestamp())) / 60).cast("int").alias(name)
    for gap in (0, 60, 300):
        got = incidents.incidents(frame, gap)
        got = got.select("card", minute("incident_start"), minute("incident_end"), *got.columns[3:])
        assert sorted(map(tuple, got.collect())) == sorted(plain(rows, gap))
    assert incidents.incidents(frame.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_alert_is_in_one_incident(spark, tables_root, name):
    tables = os.path.join(tables_root, name)
    found = incidents.alert_incidents(spark, tables).collect()
    assert sum(r["alerts"] for r in found) == monitor.alerts(spark, tables).count()
    assert len(found) >= incidents.alert_incidents(spark, tables, 3600).count()
