"""Validation of raw log records: screening, contract 1.0 and event time.

Checks short-circuit in the order JSON, contract, event time, so every
invalid record carries exactly one reason code. All checks are stateless
column expressions, so a stream and a batch validate alike and Catalyst
keeps the whole stage in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import contract, formats
from cardpulse.functions.event_time import parse_event_time
from cardpulse.functions.payload import parse_in_array, parse_in_object, field
from cardpulse.functions.text import utf8_lossy_or_empty

EXTRACTED = [contract.type_col(f) for f in contract.REQUIRED_FIELDS] + [
    contract.text_col(f) for f in contract.STRING_FIELDS
] + [contract.NUMBER_COL]

# Typed columns a valid payment carries downstream.
VALID_COLUMNS = [
    "partition",
    "offset",
    "arrival_ts",
    "event_id",
    "card",
    "customer_id",
    "merchant_id",
    "amount",
    "country",
    "channel",
    "status",
    "event_ts",
    "raw",
]


def classify(records: DataFrame) -> DataFrame:
    """Validate every record; one output row per input row.

    Adds ``is_object``, ``body`` (VARIANT), ``viol`` (contract violations in
    reporting order), ``event_ts``, ``reason_code`` (null for a valid record)
    and ``violations`` (first three 'field:check', contract failures only).
    ``arrival_ts`` is the record's log timestamp.
    """
    text = F.col("value").cast("string")
    wrapped = parse_in_array(text)
    stage1 = records.select(
        "*",
        F.col("timestamp").alias("arrival_ts"),
        wrapped.alias("_wrapped"),
    ).select(
        "*",
        F.variant_get(F.col("_wrapped"), "$[0]", "variant").alias("_first"),
        F.variant_get(F.col("_wrapped"), "$[1]", "variant").alias("_second"),
    ).select("*", F.schema_of_variant(F.col("_first")).alias("_shape"))
    looks_object = (
        F.col("value").isNotNull()
        & F.is_valid_utf8(text)
        & F.col("_first").isNotNull()
        & F.col("_second").isNull()
        & F.startswith(F.col("_shape"), F.lit("OBJECT"))
    )
    is_object = F.coalesce(
        F.when(looks_object, ~F.contains(text, F.lit("]")) | parse_in_object(text).isNotNull()), F.lit(False)
    )
    stage2 = stage1.select(
        "*",
        is_object.alias("is_object"),
    ).select(
        "*",
        F.when(F.col("is_object"), F.col("_first")).alias("body"),
    )
    fields = stage2.select("*", *contract.field_columns(F.col("body"), F.col("_shape")))
    viol = F.when(F.col("is_object"), contract.violations())
    stage3 = fields.select("*", viol.alias("viol")).select(
        "*",
        F.when(
            F.col("is_object") & (F.size("viol") == 0),
            parse_event_time(F.col(contract.text_col("event_time"))),
        ).alias("event_ts"),
    )
    reason = (
        F.when(~F.col("is_object"), F.lit(formats.JSON_INVALID))
        .when(F.size("viol") > 0, F.lit(formats.CONTRACT_INVALID))
        .when(F.col("event_ts").isNull(), F.lit(formats.EVENT_TIME_INVALID))
    )
    done = stage3.select(
        "*",
        reason.alias("reason_code"),
        F.when(F.size("viol") > 0, contract.first_violations_text(F.col("viol"))).alias(
            "violations"
        ),
    ).drop("_wrapped", "_first", "_second", "_shape", *EXTRACTED)
    return settle(done)


def settle(df: DataFrame) -> DataFrame:
    """Pin the computed columns so later filters use them as values.

    Catalyst pushes a filter below the projections that define the columns
    it tests, substituting their definitions; a filter on ``reason_code``
    would then parse every body dozens of times. Filters cannot move below a
    generator's output, so the columns are passed through a one-row
    ``inline`` and every body is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def payload_screening(classified: DataFrame) -> DataFrame:
    """partition, offset, is_object and 'json_invalido' for non-objects."""
    return classified.select(
        "partition",
        "offset",
        "is_object",
        F.when(~F.col("is_object"), F.lit(formats.JSON_INVALID)).alias("reason_code"),
    )


def contract_violations(classified: DataFrame) -> DataFrame:
    """One row per (record, field, check) violated by an object body."""
    return classified.filter("is_object").select(
        "partition", "offset", F.explode("viol").alias("v")
    ).select("partition", "offset", F.col("v.field").alias("field"), F.col("v.check").alias("check"))


def event_time_check(classified: DataFrame) -> DataFrame:
    """Event-time verdict of every contract-valid object body."""
    return classified.filter(F.col("is_object") & (F.size("viol") == 0)).select(
        "partition",
        "offset",
        F.col("event_ts").isNotNull().alias("time_ok"),
        "event_ts",
    )


def rejection_reasons(classified: DataFrame) -> DataFrame:
    """The reason code of every invalid record, with contract violations."""
    return classified.filter(F.col("reason_code").isNotNull()).select(
        "partition", "offset", "reason_code", "violations"
    )


def invalid_records(classified: DataFrame) -> DataFrame:
    """Invalid records with their body text (lossy UTF-8) and reason code."""
    return classified.filter(F.col("reason_code").isNotNull()).select(
        "partition",
        "offset",
        utf8_lossy_or_empty(F.col("value")).alias("raw"),
        "reason_code",
    )


TYPED_COLUMNS = [c for c in VALID_COLUMNS if c != "raw"]


def typed_verdicts(classified: DataFrame) -> DataFrame:
    """Position, arrival time and verdict of every classified record, with the
    typed payment fields of valid records and the body text of invalid ones."""
    body = F.col("body")
    ok = F.col("reason_code").isNull()

    def s(name: str):
        return F.when(ok, F.try_variant_get(body, f"$.{name}", "string"))

    return classified.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        "reason_code",
        "violations",
        s("event_id").alias("event_id"),
        s("key").alias("card"),
        s("customer_id").alias("customer_id"),
        s("merchant_id").alias("merchant_id"),
        F.when(ok, F.try_variant_get(body, "$.amount", "bigint")).alias("amount"),
        s("country").alias("country"),
        s("channel").alias("channel"),
        s("status").alias("status"),
        "event_ts",
        F.when(~ok, utf8_lossy_or_empty(F.col("value"))).alias("raw"),
    )


def valid_events(classified: DataFrame) -> DataFrame:
    """Typed valid payments with event time and arrival position.

    ``card`` is the payload's key field, never the message key; ``raw`` is the
    original body text, extra fields included.
    """
    body = F.col("body")

    def s(name: str):
        return F.try_variant_get(body, f"$.{name}", "string")

    return classified.filter(F.col("reason_code").isNull()).select(
        "partition",
        "offset",
        "arrival_ts",
        s("event_id").alias("event_id"),
        s("key").alias("card"),
        s("customer_id").alias("customer_id"),
        s("merchant_id").alias("merchant_id"),
        F.try_variant_get(body, "$.amount", "bigint").alias("amount"),
        s("country").alias("country"),
        s("channel").alias("channel"),
        s("status").alias("status"),
        "event_ts",
        F.col("value").cast("string").alias("raw"),
    )


def schema_versions(classified: DataFrame) -> DataFrame:
    """Declared schema_version of every object body: a JSON string as given,
    any other JSON value as compact JSON text, null when absent."""
    v = field(F.col("body"), "schema_version")
    as_text = F.when(
        F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))
    return classified.filter("is_object").select("partition", "offset", as_text.alias("schema_version"))
