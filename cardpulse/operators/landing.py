"""Validation of typed landed payment rows (JSON-lines landing).

The landing already carries typed columns, so contract 1.0 reduces to value
checks: every field present, the enumerations, non-empty identifiers, the
amount range and the country pattern. Values are compared as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import contract, formats
from cardpulse.functions.event_time import parse_event_time


def contract_ok(rows: DataFrame) -> F.Column:
    checks = [F.col(f).isNotNull() for f in contract.REQUIRED_FIELDS]
    checks += [F.col(f).isin(*values) for f, values in contract.ENUMS.items()]
    checks += [F.length(F.col(f)) > 0 for f in contract.NON_EMPTY_FIELDS]
    checks += [
        F.col("amount").between(contract.AMOUNT_MINIMUM, contract.AMOUNT_MAXIMUM),
        F.col("country").rlike(contract.COUNTRY_PATTERN),
    ]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def validate(rows: DataFrame) -> DataFrame:
    """Adds ``event_ts``, ``reason_code`` and ``valid`` to landed rows."""
    event_ts = F.when(contract_ok(rows), parse_event_time(F.col("event_time")))
    reason = F.when(~contract_ok(rows), F.lit(formats.CONTRACT_INVALID)).when(
        F.col("event_ts").isNull(), F.lit(formats.EVENT_TIME_INVALID)
    )
    out = rows.withColumn("event_ts", event_ts).withColumn("reason_code", reason)
    return out.withColumn("valid", F.col("reason_code").isNull())


def as_valid_events(validated: DataFrame) -> DataFrame:
    """Valid landed rows in the shape the gate, dedup and windows take.

    The landing is one ordered stream: ``partition`` is 0 and ``offset`` is
    the landing order ``arrival_seq``, which follows ``arrival_ts``.
    """
    body = F.to_json(F.struct(*contract.REQUIRED_FIELDS))
    return validated.filter("valid").select(
        F.lit(0).alias("partition"),
        F.col("arrival_seq").alias("offset"),
        "arrival_ts",
        "event_id",
        F.col("key").alias("card"),
        "customer_id",
        "merchant_id",
        "amount",
        "country",
        "channel",
        "status",
        "event_ts",
        body.alias("raw"),
    )
