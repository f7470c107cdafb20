"""Reading the alert and reject topics back: decoding, latest alert per id,
new-versus-update labels and run summaries.

A compacted alert topic keeps the last record of every alert id; here the
same result is an aggregate (``max_by`` on the record order), which combines
map-side, so an alert re-sent many times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.functions.payload import field, is_json_object, parse_body
from cardpulse.functions.text import utf8_lossy_or_empty
from cardpulse.sources.tables import ALERT_TOPIC, REJECTED_TOPIC

RECORD_ORDER = ["timestamp", "partition", "offset"]

ALERT_FIELDS = [
    "alert_id",
    "card",
    "window_start",
    "window_end",
    "alert_type",
    "transaction_count",
    "amount_sum",
    "countries",
    "merchant_count",
]

LATEST_COLUMNS = [
    "alert_id",
    "key",
    "window_start",
    "window_end",
    "alert_type",
    "transaction_count",
    "amount_sum",
    "countries",
    "merchant_count",
]

LATEST_SCHEMA = (
    "alert_id string, key string, window_start string, window_end string, alert_type string, "
    "transaction_count bigint, amount_sum bigint, countries array<string>, merchant_count bigint"
)


def _text(body: Column, name: str) -> Column:
    v = field(body, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _whole(body: Column, name: str) -> Column:
    v = field(body, name)
    t = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    whole = (t == "BIGINT") | (
        (F.startswith(t, F.lit("DECIMAL")) | (t == "DOUBLE")) & (d == F.floor(d).cast("double"))
    )
    return F.when(whole, F.try_variant_get(v, "$", "bigint"))


def decode(records: DataFrame) -> DataFrame:
    """Decode every output record and dispatch its fields by topic.

    Keeps the record columns and adds ``decoded``, the alert fields (alert
    topic) and ``raw`` / ``reason`` (reject topic). Undecodable bodies keep
    null fields instead of stopping the job.
    """
    with_body = records.select(
        "*",
        is_json_object(F.col("value")).alias("decoded"),
    ).select("*", F.when(F.col("decoded"), parse_body(F.col("value"))).alias("_body"))
    body = F.col("_body")
    is_alert = F.col("decoded") & (F.col("topic") == ALERT_TOPIC)
    is_reject = F.col("decoded") & (F.col("topic") == REJECTED_TOPIC)
    decoded = with_body.select(
        *records.columns,
        "decoded",
        F.when(is_alert, _text(body, "alert_id")).alias("alert_id"),
        F.when(is_alert, _text(body, "key")).alias("card"),
        F.when(is_alert, _text(body, "window_start")).alias("window_start"),
        F.when(is_alert, _text(body, "window_end")).alias("window_end"),
        F.when(is_alert, _text(body, "alert_type")).alias("alert_type"),
        F.when(is_alert, _whole(body, "transaction_count")).alias("transaction_count"),
        F.when(is_alert, _whole(body, "amount_sum")).alias("amount_sum"),
        F.when(is_alert, F.try_variant_get(body, "$.countries", "array<string>")).alias("countries"),
        F.when(is_alert, _whole(body, "merchant_count")).alias("merchant_count"),
        F.when(is_alert, _text(body, "generated_at")).alias("generated_at"),
        F.when(is_reject, _text(body, "raw")).alias("raw"),
        F.when(is_reject, _text(body, "reason")).alias("reason"),
    )
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def alert_records(decoded: DataFrame) -> DataFrame:
    """Decoded alert-topic records that carry an alert id."""
    return decoded.filter(
        (F.col("topic") == ALERT_TOPIC) & F.col("decoded") & F.col("alert_id").isNotNull()
    )


def _order() -> Column:
    return F.struct(*RECORD_ORDER)


def latest(alerts: DataFrame, keep_order: bool = False) -> DataFrame:
    """The fields of the last record of every alert id (record order
    timestamp, partition, offset)."""
    extra = ["_order"] if keep_order else []
    values = F.struct(*[c for c in ALERT_FIELDS if c != "alert_id"], *extra)
    return (
        alerts.groupBy("alert_id")
        .agg(F.max_by(values, _order()).alias("v"))
        .select(
            "alert_id",
            F.col("v.card").alias("key"),
            *[F.col(f"v.{c}").alias(c) for c in LATEST_COLUMNS[2:]],
            *[F.col(f"v.{c}").alias(c) for c in extra],
        )
    )


def latest_with_order(alerts: DataFrame) -> DataFrame:
    """Latest alert per id with the record order of the version kept."""
    return latest(alerts.withColumn("_order", _order()), keep_order=True)


def keep_latest(table: DataFrame) -> DataFrame:
    """Reduce rows of :func:`latest_with_order` to the latest per alert id."""
    values = F.struct(*[c for c in table.columns if c != "alert_id"])
    return table.groupBy("alert_id").agg(F.max_by(values, F.col("_order")).alias("v")).select(
        "alert_id", "v.*"
    )


def strip_order(table: DataFrame) -> DataFrame:
    """Latest-alert rows without their record order."""
    return table.select(*LATEST_COLUMNS)


def changes(alerts: DataFrame) -> DataFrame:
    """Label each alert record new (first of its id) or update.

    The first record of every id comes from an aggregate and is joined back
    on the id, so a heavily re-sent id is split by the skew-join handling
    instead of being sorted in one task.
    """
    first = alerts.groupBy("alert_id").agg(F.min(_order()).alias("_first"))
    return alerts.join(first, "alert_id").select(
        "partition",
        "offset",
        "alert_id",
        (_order() != F.col("_first")).alias("is_update"),
    )


def _falls(rows: DataFrame, value: str, slice_us: int) -> DataFrame:
    """Alert ids where ``value`` ever falls from one record to the next
    non-null one in record order.

    Neighbours are compared inside time slices of the record order; each
    slice's first value is then compared with the previous slice's last, so
    an alert id re-sent very often is still spread over many tasks.
    """
    present = rows.filter(F.col(value).isNotNull()).select(
        "alert_id", F.unix_micros("timestamp").alias("ts_us"), "partition", "offset", value
    ).withColumn("_slice", F.floor(F.col("ts_us") / F.lit(slice_us)).cast("long"))
    order = ["ts_us", "partition", "offset"]
    inside = Window.partitionBy("alert_id", "_slice").orderBy(*order)
    within = present.select(
        "alert_id", (F.col(value) < F.lag(value).over(inside)).alias("fell")
    ).filter("fell")
    ends = present.groupBy("alert_id", "_slice").agg(
        F.min_by(value, F.struct(*order)).alias("_first"),
        F.max_by(value, F.struct(*order)).alias("_last"),
    )
    across = Window.partitionBy("alert_id").orderBy("_slice")
    edges = ends.select(
        "alert_id", (F.col("_first") < F.lag("_last").over(across)).alias("fell")
    ).filter("fell")
    return within.unionByName(edges).select("alert_id").distinct()


def revision_stats(alerts: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """Per alert id: records, distinct versions, first and last write time,
    and whether its totals never fell from one record to the next (null
    totals skipped)."""
    slice_us = slice_seconds * 1_000_000
    fell = _falls(alerts, "transaction_count", slice_us).unionByName(
        _falls(alerts, "amount_sum", slice_us)
    ).distinct().withColumn("_fell", F.lit(True))
    stats = alerts.groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(
            F.struct("transaction_count", "amount_sum", "countries", "merchant_count")
        ).alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return stats.join(fell, "alert_id", "left").select(
        "alert_id", "records", "versions", "first_seen", "last_seen", F.col("_fell").isNull().alias("grew")
    )


def reject_reasons(decoded: DataFrame) -> DataFrame:
    """Rejected records per reason code (text before the first ':', trimmed);
    a missing reason counts as 'sin_motivo'."""
    rejected = decoded.filter((F.col("topic") == REJECTED_TOPIC) & F.col("decoded"))
    code = F.when(F.col("reason").isNull(), F.lit(formats.NO_REASON)).otherwise(
        F.trim(F.substring_index(F.col("reason"), ":", 1))
    )
    return rejected.groupBy(code.alias("reason_code")).agg(F.count(F.lit(1)).alias("records"))


def malformed(decoded: DataFrame) -> DataFrame:
    """Records whose body is not a JSON object, with lossy body text."""
    return decoded.filter(~F.col("decoded")).select(
        "topic", "partition", "offset", utf8_lossy_or_empty(F.col("value")).alias("raw")
    )


def summary(decoded: DataFrame) -> DataFrame:
    """One row: distinct alerts, alert records, updates, decoded rejects and
    undecodable records."""
    alerts = alert_records(decoded)
    counts = decoded.agg(
        F.count_if(
            (F.col("topic") == ALERT_TOPIC) & F.col("decoded") & F.col("alert_id").isNotNull()
        ).alias("alert_records"),
        F.count_if((F.col("topic") == REJECTED_TOPIC) & F.col("decoded")).alias("rejected_records"),
        F.count_if(~F.col("decoded")).alias("undecoded_records"),
    )
    distinct = alerts.agg(F.count_distinct("alert_id").alias("distinct_alerts"))
    return counts.crossJoin(distinct).select(
        "distinct_alerts",
        "alert_records",
        (F.col("alert_records") - F.col("distinct_alerts")).alias("update_records"),
        "rejected_records",
        "undecoded_records",
    )


def card_history(latest_alerts: DataFrame) -> DataFrame:
    """Per card: windows alerted, alerts, rule types, first and last alerted
    window and the largest window sum."""
    return latest_alerts.groupBy(F.col("key").alias("card")).agg(
        F.count_distinct("window_start").alias("windows"),
        F.count(F.lit(1)).alias("alerts"),
        F.sort_array(F.collect_set("alert_type")).alias("alert_types"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("amount_sum").alias("max_amount_sum"),
    )


def latency(decoded: DataFrame) -> DataFrame:
    """Seconds from each alert emission's window end to its generated_at
    (wall clock when the alert was built); negative when clocks disagree.
    Records without a parseable time give null."""
    alerts = alert_records(decoded)
    end = F.try_to_timestamp(F.col("window_end"), F.lit(formats.ISO_SECOND))
    generated = F.try_to_timestamp(
        F.regexp_replace(F.col("generated_at"), "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    return alerts.select(
        "partition",
        "offset",
        "alert_id",
        "alert_type",
        ((F.unix_micros(generated) - F.unix_micros(end)) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )
