"""Builders of small log records for tests.

Every payment, card token, id and body built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)

LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, read_seq bigint"
)


def payment(**overrides) -> dict:
    """A contract-valid payment body; fields overridden or removed (None
    value with ``drop=True`` semantics handled by :func:`body`)."""
    base = {
        "schema_version": "1.0",
        "event_id": "e-1",
        "key": "tok_a",
        "event_time": "2026-03-02T00:00:00Z",
        "customer_id": "cust-0000000001",
        "merchant_id": "merch-00001",
        "amount": 1000,
        "currency": "PYG",
        "country": "PY",
        "channel": "POS",
        "status": "APPROVED",
    }
    base.update(overrides)
    return base


def without(d: dict, *names: str) -> dict:
    return {k: v for k, v in d.items() if k not in names}


def iso(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def record(body, offset: int, arrival_s: float, partition: int = 0, key: bytes | None = b"tok_a"):
    """One log row; ``body`` is a dict (encoded as JSON), str or bytes."""
    if isinstance(body, dict):
        value = json.dumps(body).encode()
    elif isinstance(body, str):
        value = body.encode()
    else:
        value = body
    ts = BASE + dt.timedelta(seconds=arrival_s)
    return (key, value, "card-transactions", partition, offset, ts, offset)


def log_frame(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def events_frame(spark, events):
    """Valid events from (card, event_second, arrival_second[, event_id]) tuples
    in arrival order; offsets follow the list order."""
    rows = []
    for i, ev in enumerate(events):
        card, t, arr = ev[:3]
        eid = ev[3] if len(ev) > 3 else f"e{i}"
        rows.append(
            (
                0,
                i,
                BASE + dt.timedelta(seconds=arr),
                eid,
                card,
                "cust-1",
                f"merch-{i % 3}",
                1000,
                "PY",
                "POS",
                "APPROVED",
                BASE + dt.timedelta(seconds=t),
                "{}",
            )
        )
    schema = (
        "partition int, offset bigint, arrival_ts timestamp, event_id string, card string, "
        "customer_id string, merchant_id string, amount bigint, country string, channel string, "
        "status string, event_ts timestamp, raw string"
    )
    return spark.createDataFrame(rows, schema)
