"""Validation: screening, contract 1.0 and event time, on hand-made bodies."""

from __future__ import annotations

import json
import math
import re

import pytest
from helpers import log_frame, payment, record, without
from pyspark.sql import functions as F

from cardpulse.functions import contract
from cardpulse.operators import validation
from cardpulse.session import materialize
from cardpulse.sources import tables

# Bodies below are made up for the tests, several deliberately malformed.
CASES = [
    ("every field right", payment(channel="ATM", status="DECLINED"), None, None),
    ("cut off after a comma", json.dumps(payment())[:40] + ",", "json_invalido", None),
    ("amount below zero", payment(amount=-1), "contrato_invalido", "amount:minimum"),
    ("amount above the limit", payment(amount=1_000_000_001), "contrato_invalido", "amount:maximum"),
    ("amount beyond 64 bits", payment(amount=10**19), "contrato_invalido", "amount:maximum"),
    ("amount of 26 digits", payment(amount=10**25), "contrato_invalido", "amount:maximum"),
    ("other currency", payment(currency="BRL"), "contrato_invalido", "currency:enum"),
    ("version as a number", payment(schema_version=1.0), "contrato_invalido", "schema_version:type; schema_version:enum"),
    ("no merchant", without(payment(), "merchant_id"), "contrato_invalido", "merchant_id:required"),
    ("time without a date", payment(event_time="10:15:00Z"), "event_time_invalido", None),
    ("array", "[1]", "json_invalido", None),
    ("json null", "null", "json_invalido", None),
    ("empty body", "", "json_invalido", None),
    ("invalid utf-8", b'{"a": "\xff"}', "json_invalido", None),
    ("trailing text", json.dumps(payment()) + " x", "json_invalido", None),
    ("trailing bracket", json.dumps(payment()) + "]", "json_invalido", None),
    ("trailing brace", json.dumps(payment()) + "}", "json_invalido", None),
    ("single quotes", "{'a': 1}", "json_invalido", None),
    ("bare NaN", '{"amount": NaN}', "json_invalido", None),
    ("amount 0", payment(amount=0), None, None),
    ("amount max", payment(amount=1_000_000_000), None, None),
    ("amount 1.0", payment(amount=1.0), None, None),
    ("extra field", payment(note="ñandú ß"), None, None),
    ("amount string", payment(amount="1"), "contrato_invalido", "amount:type"),
    ("amount bool", payment(amount=True), "contrato_invalido", "amount:type"),
    ("amount fraction", payment(amount=1.5), "contrato_invalido", "amount:type"),
    ("amount null", payment(amount=None), "contrato_invalido", "amount:type"),
    ("numeric key", payment(key=263301), "contrato_invalido", "key:type"),
    ("lower-case country", payment(country="py"), "contrato_invalido", "country:pattern"),
    ("country with cr", payment(country="PY\r"), "contrato_invalido", "country:pattern"),
    ("country with lf", payment(country="PY\n"), None, None),
    (
        "four violations",
        without(payment(amount=True, currency=5, event_id=""), "status"),
        "contrato_invalido",
        "status:required; amount:type; currency:type",
    ),
    ("unpadded time", payment(event_time="2026-8-2T4:0:0Z"), None, None),
    ("lower t and z", payment(event_time="2026-03-02t10:00:00z"), None, None),
    ("fraction", payment(event_time="2026-03-02T10:00:00.123Z"), "event_time_invalido", None),
    ("offset", payment(event_time="2026-03-02T10:00:00+00:00"), "event_time_invalido", None),
    ("30 february", payment(event_time="2026-02-30T10:00:00Z"), "event_time_invalido", None),
    ("hour 24", payment(event_time="2026-03-02T24:00:00Z"), "event_time_invalido", None),
    ("second 60", payment(event_time="2026-03-02T10:00:60Z"), "event_time_invalido", None),
    ("bad amount and bad time", payment(amount=-1, event_time="x"), "contrato_invalido", "amount:minimum"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [record(body, i, i) for i, (_, body, _, _) in enumerate(CASES)]
    rows.append((b"k", None, "card-transactions", 0, len(CASES), rows[0][5], len(CASES)))
    out = validation.classify(log_frame(spark, rows)).select("offset", "reason_code", "violations")
    return {r["offset"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(classified, i):
    _, _, code, violations = CASES[i]
    row = classified[i]
    assert row["reason_code"] == code
    if violations is not None:
        assert row["violations"] == violations


def test_violations_are_listed_only_where_a_check_fails():
    assert str(contract.violations()).startswith("Column<'CASE WHEN")


def test_null_body_is_json_invalid(classified):
    assert classified[len(CASES)]["reason_code"] == "json_invalido"


def test_repeated_key_keeps_last_value(spark):
    body = json.dumps(payment())[:-1] + ', "currency": "USD"}'
    out = validation.classify(log_frame(spark, [record(body, 0, 0)])).collect()[0]
    assert out["violations"] == "currency:enum"


def test_valid_events_take_payload_key_and_keep_extra_fields(spark):
    body = payment(key="tok_payload", note="extra")
    rows = [record(body, 0, 0, key=b"tok_message")]
    valid = validation.valid_events(validation.classify(log_frame(spark, rows))).collect()[0]
    assert valid["card"] == "tok_payload"
    assert json.loads(valid["raw"])["note"] == "extra"
    assert valid["amount"] == 1000


# --- brute force over the odd table ------------------------------------------
# A direct reading of the contract with Python's own JSON parser; the Spark
# classification must agree with it record by record.

_STRINGS = [
    "schema_version", "event_id", "key", "event_time", "customer_id",
    "merchant_id", "currency", "country", "channel", "status",
]
_REQ = [
    "schema_version", "event_id", "key", "event_time", "customer_id",
    "merchant_id", "amount", "currency", "country", "channel", "status",
]
_ENUMS = {
    "schema_version": ["1.0"], "currency": ["PYG"], "channel": ["POS", "WEB", "ATM"],
    "status": ["APPROVED", "PENDING", "DECLINED"],
}
_TIME = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}[Zz]")


def _reference_reason(value: bytes | None) -> str | None:
    import datetime as dt

    if value is None:
        return "json_invalido"
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return "json_invalido"
    if not isinstance(obj, dict):
        return "json_invalido"
    bad = False
    for f in _REQ:
        if f not in obj:
            bad = True
            continue
        v = obj[f]
        if f in _STRINGS:
            if not isinstance(v, str):
                bad = True
            if f in _ENUMS and not (isinstance(v, str) and v in _ENUMS[f]):
                bad = True
            if isinstance(v, str) and f in ("event_id", "key", "customer_id", "merchant_id") and v == "":
                bad = True
            if f == "country" and isinstance(v, str) and not re.search(r"^[A-Z]{2}$", v):
                bad = True
        else:
            is_num = isinstance(v, (int, float)) and not isinstance(v, bool)
            whole = isinstance(v, int) and not isinstance(v, bool) or (
                isinstance(v, float) and math.isfinite(v) and v.is_integer()
            )
            if not whole:
                bad = True
            if is_num and (v < 0 or v > 1_000_000_000):
                bad = True
    if bad:
        return "contrato_invalido"
    t = obj["event_time"]
    if not _TIME.fullmatch(t):
        return "event_time_invalido"
    try:
        dt.datetime.strptime(t.upper(), "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "event_time_invalido"
    return None


def test_agrees_with_direct_reading_on_odd_table(spark, tables_root):
    import os

    from cardpulse.sources import tables as T

    folder = os.path.join(tables_root, "odd") if os.path.isdir(os.path.join(tables_root, "odd")) else os.path.join(
        tables_root, "sf0.01"
    )
    log = T.distinct_records(T.payment_log(spark, folder))
    got = {
        (r["partition"], r["offset"]): r["reason_code"]
        for r in validation.classify(log).select("partition", "offset", "reason_code").collect()
    }
    values = {(r["partition"], r["offset"]): r["value"] for r in log.select("partition", "offset", "value").collect()}
    mismatches = [k for k, v in values.items() if _reference_reason(None if v is None else bytes(v)) != got[k]]
    assert mismatches == []


@pytest.mark.parametrize("most_sent", [0, 10])
def test_copied_records_count_once(spark, most_sent):
    rows = [record(payment(event_id=f"e-{i}"), i, i) for i in range(4)]
    log = log_frame(spark, rows + rows[1:3] + rows[2:3])
    once = tables.without_copies(log, most_sent)
    assert sorted(tuple(r) for r in once.select("offset", "value").collect()) == [(r[4], r[1]) for r in rows]


def test_only_copied_bodies_are_shuffled(spark):
    rows = [record(payment(event_id=f"e-{i}"), i, i) for i in range(4)]
    plan = tables.without_copies(log_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_stored_stages_are_compressed_well(spark):
    assert all(".zstd." in name for name in materialize(spark.range(3)).inputFiles())


def test_types_of_a_plain_body_come_from_its_shape(spark):
    texts = {name: "x" for name in contract.STRING_FIELDS}
    bodies = [texts | {"amount": 5}, texts | {"amount": 5, "note": "y"}, texts | {"amount": "5"}, {"amount": 1.5}]
    rows = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "n int, text string")
    parsed = rows.select("n", F.parse_json("text").alias("body"))
    types = [contract.type_col(name) for name in contract.REQUIRED_FIELDS]
    columns = contract.field_columns(F.col("body"), F.schema_of_variant("body"))
    found = [r.asDict() for r in parsed.select("n", *columns).orderBy("n").select(*types).collect()]
    usual = {t: "STRING" for t in types} | {"_t_amount": "BIGINT"}
    odd = dict.fromkeys(types) | {"_t_amount": "DECIMAL(2,1)"}
    assert found == [usual, usual, usual | {"_t_amount": "STRING"}, odd]
    # With the shape known, no field of a plain body is cut out to learn its type.
    given = contract.field_columns(F.lit(None).cast("variant"), F.schema_of_variant("body"))
    assert parsed.filter("n = 0").select(*given).select(*types).first().asDict() == usual
