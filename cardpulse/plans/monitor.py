"""The monitoring job over the payment log in bounded mode, and its views.

Bounded mode reads a finished slice of the log: no gate clock or event id
expires and no window closes early. The job chains

    distinct records -> validation -> per-card gate -> first-arrival dedup
        -> 60 s card windows -> four rules -> alerts

and routes invalid and too-late records to the dead-letter output. Every
function taking ``(spark, tables)`` reads the tables below ``tables`` and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.functions.text import utf8_lossy
from cardpulse.operators import dedup, gate, rules, validation, windows
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.session import materialize
from cardpulse.sources import tables as T

POSITION = ["partition", "offset"]

PROCESSED_COLUMNS = [
    "event_id",
    "partition",
    "offset",
    "card",
    "event_ts",
    "amount",
    "country",
    "merchant_id",
    "channel",
    "status",
    "raw",
]


@dataclass
class BoundedRun:
    """Lazily built stages of one bounded run over the log records (copies
    of a record, equal in topic, partition and offset, count once)."""

    records: DataFrame
    policy: Policy = DEFAULT_POLICY

    @cached_property
    def classified(self) -> DataFrame:
        """Validation of every record, copies included, with parsed body and
        violations. The validation views drop copies from their own narrow
        rows, so no body is shuffled."""
        return validation.classify(self.records)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Every distinct record's verdict and typed fields; the few invalid
        ones keep their body text.

        Parsing and checking bodies is the costliest step per record, so it
        runs once; every later stage reads this narrow table, and the body
        text of valid records is joined back by position only where an output
        carries it.
        """
        records = T.without_copies(T.spread(self.records))
        return materialize(validation.typed_verdicts(validation.classify(records)), "verdicts")

    def with_raw(self, df: DataFrame, few: bool = False) -> DataFrame:
        """``df`` (keyed by position) with the record's body text as ``raw``.
        ``few`` says that its positions were counted and fit a broadcast."""
        text = F.col("value").cast("string")
        bodies = self.records.select(*POSITION, text.alias("raw"))
        if few:
            # Few rows go to the scan, so that no body of another record moves.
            bodies = bodies.join(F.broadcast(df.select(*POSITION)), POSITION, "left_semi")
        return df.join(bodies.dropDuplicates(POSITION), POSITION)

    @cached_property
    def valid(self) -> DataFrame:
        """Valid payments, typed, without the body text."""
        return self.verdicts.filter(F.col("reason_code").isNull()).select(*validation.TYPED_COLUMNS)

    @cached_property
    def invalid(self) -> DataFrame:
        return self.verdicts.filter(F.col("reason_code").isNotNull()).select(*POSITION, "raw", "reason_code")

    @cached_property
    def judged(self) -> DataFrame:
        """Valid payments with the gate's verdict, computed once: most later
        stages start from them."""
        return materialize(gate.judge(self.valid, self.policy), "gate")

    @cached_property
    def clocked(self) -> DataFrame:
        """Position, card, clock and verdict of every valid payment."""
        return self.judged.select(*gate.VERDICT_COLUMNS)

    @cached_property
    def too_late(self) -> DataFrame:
        return gate.too_late_events(self.judged, self.policy)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.judged.filter(~F.col("too_late")).drop("clock_ts", "lag_seconds", "too_late")

    @cached_property
    def firsts(self) -> DataFrame:
        return materialize(dedup.first_arrivals(self.accepted), "first-arrivals")

    @cached_property
    def processed(self) -> DataFrame:
        """Processed payments (typed, without the body text), stored once:
        the windows, firings and drill-downs all start from them."""
        return materialize(dedup.keep_first(self.accepted, self.firsts), "processed")

    @cached_property
    def stats(self) -> DataFrame:
        return windows.card_window_stats(self.processed, self.policy)

    @cached_property
    def alerts(self) -> DataFrame:
        return rules.fan_out(self.stats, self.policy)

    @cached_property
    def dead_letters(self) -> DataFrame:
        invalid = self.invalid.select(
            *POSITION, "reason_code", F.lit(None).cast("long").alias("lag_seconds"), "raw"
        )
        late = self.too_late.select(*POSITION, "lag_seconds")
        late = self.with_raw(late, few=late.count() <= T.MOST_SENT).select(
            *POSITION,
            F.lit(formats.TOO_LATE).alias("reason_code"),
            "lag_seconds",
            "raw",
        )
        return invalid.unionByName(late)

    @cached_property
    def counters(self) -> DataFrame:
        """The five run counters plus the input count, in one pass over the
        validated records and one over the dedup summary."""
        per_record = self.verdicts.agg(
            F.count(F.lit(1)).alias("input_records"),
            F.count_if(F.col("reason_code").isNull()).alias("valid_events"),
            F.count_if(F.col("reason_code").isNotNull()).alias("invalid_events"),
        )
        late = self.clocked.agg(F.count_if("too_late").alias("dropped_too_late"))
        kept = self.firsts.agg(
            F.coalesce(F.sum("dropped"), F.lit(0)).cast("long").alias("duplicates_dropped"),
            F.count(F.lit(1)).alias("unique_events"),
        )
        return per_record.crossJoin(late).crossJoin(kept)


def bounded_run(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> BoundedRun:
    """A bounded run over every record of the payment log."""
    return BoundedRun(T.payment_log(spark, tables), policy)


# --- validation views -------------------------------------------------------


def payload_screening(spark: SparkSession, tables: str) -> DataFrame:
    """Is each record's body UTF-8 text holding exactly one JSON object?"""
    return validation.payload_screening(bounded_run(spark, tables).classified).dropDuplicates(POSITION)


def contract_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Every contract 1.0 violation of every object body, by field and check."""
    return validation.contract_violations(bounded_run(spark, tables).classified).distinct()


def rejection_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """One reason code per invalid record, with its first three violations."""
    return validation.rejection_reasons(bounded_run(spark, tables).classified).dropDuplicates(POSITION)


def event_time_check(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time verdict of every contract-valid record."""
    return validation.event_time_check(bounded_run(spark, tables).classified).dropDuplicates(POSITION)


def valid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Typed valid payments with event time and arrival position."""
    run = bounded_run(spark, tables)
    return run.with_raw(run.valid).select(*validation.VALID_COLUMNS)


def invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid records with body text and reason code."""
    return bounded_run(spark, tables).invalid


def schema_version_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Records per declared contract version, and whether it is supported."""
    versions = validation.schema_versions(bounded_run(spark, tables).classified).dropDuplicates(POSITION)
    return (
        versions.groupBy("schema_version")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "schema_version",
            "records",
            F.coalesce(F.col("schema_version") == "1.0", F.lit(False)).alias("supported"),
        )
    )


# --- gate and dedup views ---------------------------------------------------


def card_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Per-card progress clock and lag of every valid payment (bounded mode)."""
    return bounded_run(spark, tables).clocked


def gate_idle_expiry(
    spark: SparkSession, tables: str, ttl_seconds: int = DEFAULT_POLICY.card_ttl_seconds
) -> DataFrame:
    """The gate in live mode: a card idle past the time-to-live restarts."""
    policy = Policy(card_ttl_seconds=ttl_seconds)
    run = bounded_run(spark, tables, policy)
    return gate.card_clock(run.valid, policy, live=True)


def too_late_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid payments rejected because they lag their card's clock too far."""
    return bounded_run(spark, tables).too_late


def card_clock_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Final gate state per card, to seed a live stream after a backfill."""
    run = bounded_run(spark, tables)
    return gate.clock_snapshot(run.judged, run.policy)


def dedup_first_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """First arrival of every accepted event id and how many copies it hid."""
    return bounded_run(spark, tables).firsts


def dedup_horizon(
    spark: SparkSession, tables: str, horizon_seconds: int = DEFAULT_POLICY.dedup_horizon_seconds
) -> DataFrame:
    """Live-mode dedup: ids forgotten ``horizon_seconds`` after the kept copy."""
    policy = Policy(dedup_horizon_seconds=horizon_seconds)
    return dedup.within_horizon(bounded_run(spark, tables, policy).accepted, policy)


def duplicate_event_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Retried event ids among accepted payments, and whether copies differ."""
    return dedup.duplicate_ids(bounded_run(spark, tables).accepted)


def processed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid, on-time, first-arrival payments with their original body."""
    run = bounded_run(spark, tables)
    return run.with_raw(run.processed).select(*PROCESSED_COLUMNS)


def dead_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid and too-late records: the rejected output."""
    return bounded_run(spark, tables).dead_letters


def run_counters(spark: SparkSession, tables: str) -> DataFrame:
    """The five run counters and the input count of a bounded run."""
    return bounded_run(spark, tables).counters


def reason_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Dead-letter records per reason code, all four codes shown."""
    spark_codes = spark.createDataFrame([(c,) for c in formats.REASON_CODES], "reason_code string")
    counts = bounded_run(spark, tables).dead_letters.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("records")
    )
    return spark_codes.join(counts, "reason_code", "left").select(
        "reason_code", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def disposition_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival minute: invalid, too-late, duplicate and processed records."""
    run = bounded_run(spark, tables)
    kept = run.firsts.select(*POSITION, F.lit(True).alias("_kept"))
    clocked = run.clocked.select(*POSITION, "too_late")
    rows = (
        run.verdicts.select(*POSITION, "arrival_ts", "reason_code")
        .join(clocked, POSITION, "left")
        .join(kept, POSITION, "left")
    )
    invalid = F.col("reason_code").isNotNull()
    late = ~invalid & F.coalesce(F.col("too_late"), F.lit(False))
    processed = ~invalid & ~late & F.col("_kept").isNotNull()
    return (
        rows.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(invalid).alias("invalid"),
            F.count_if(late).alias("too_late"),
            F.count_if(~invalid & ~late & ~processed).alias("duplicates"),
            F.count_if(processed).alias("processed"),
        )
    )


def hot_cards(spark: SparkSession, tables: str) -> DataFrame:
    """The ten cards with the most valid payments, with their share."""
    valid = bounded_run(spark, tables).valid
    per_card = valid.groupBy("card").agg(F.count(F.lit(1)).alias("records"))
    total = valid.agg(F.count(F.lit(1)).alias("total"))
    top = per_card.orderBy(F.desc("records"), F.asc("card")).limit(10)
    ranked = top.crossJoin(total).select(
        F.row_number().over(Window.orderBy(F.desc("records"), F.asc("card"))).alias("rank"),
        "card",
        "records",
        (F.col("records") / F.col("total")).alias("share"),
    )
    return ranked


def arrival_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay per partition."""
    valid = bounded_run(spark, tables).valid
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000)
    return valid.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "partition",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# --- windows and alerts -----------------------------------------------------


def card_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per card and 60 s window: count, sum, countries and merchants."""
    stats = bounded_run(spark, tables).stats
    return stats.select("card", "window_start", "window_end", *windows.STATS_COLUMNS)


def _rule(spark: SparkSession, tables: str, rule: str) -> DataFrame:
    run = bounded_run(spark, tables)
    return rules.rule_hits(run.stats, rule, run.policy)


def high_frequency_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Card windows with six or more processed payments."""
    return _rule(spark, tables, formats.HIGH_FREQUENCY)


def high_amount_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Card windows whose processed amounts sum to more than 5,000,000."""
    return _rule(spark, tables, formats.HIGH_AMOUNT)


def multi_country_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Card windows with payments from two or more countries."""
    return _rule(spark, tables, formats.MULTI_COUNTRY)


def multi_merchant_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Card windows with payments at four or more merchants."""
    return _rule(spark, tables, formats.MULTI_MERCHANT)


def alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Zero to four alerts per card window, with stable ids."""
    return bounded_run(spark, tables).alerts


def alerts_with_policy(
    spark: SparkSession,
    tables: str,
    window_seconds: int = DEFAULT_POLICY.window_seconds,
    min_count: int = DEFAULT_POLICY.min_count,
    amount_above: int = DEFAULT_POLICY.amount_above,
    min_countries: int = DEFAULT_POLICY.min_countries,
    min_merchants: int = DEFAULT_POLICY.min_merchants,
) -> DataFrame:
    """The alert job with its window length and thresholds as parameters.

    The gate and dedup keep their defaults; only windows and rules change.
    """
    run = bounded_run(spark, tables)
    policy = Policy(
        window_seconds=window_seconds,
        min_count=min_count,
        amount_above=amount_above,
        min_countries=min_countries,
        min_merchants=min_merchants,
    )
    return rules.fan_out(windows.card_window_stats(run.processed, policy), policy)


def alert_type_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts and alerted cards per rule type, all four types shown."""
    types = spark.createDataFrame([(t,) for t in formats.ALERT_TYPES], "alert_type string")
    counts = bounded_run(spark, tables).alerts.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("key").alias("cards")
    )
    return types.join(counts, "alert_type", "left").select(
        "alert_type",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
    )


def multi_rule_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Card windows that broke two or more rules at once."""
    run = bounded_run(spark, tables)
    hits = run.stats.select(
        "card",
        formats.iso_second(F.col("window_start")).alias("window_start"),
        F.sort_array(rules.met_rules(run.policy)).alias("alert_types"),
        "transaction_count",
        "amount_sum",
    )
    return hits.filter(F.size("alert_types") >= 2).select(
        "card",
        "window_start",
        "alert_types",
        F.size("alert_types").cast("long").alias("rules"),
        "transaction_count",
        "amount_sum",
    )


def alert_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Each alert of a bounded run with the processed payments behind it."""
    run = bounded_run(spark, tables)
    rows = windows.with_window(run.processed, run.policy).select(
        F.col("card").alias("key"),
        formats.iso_second(F.col("window_start")).alias("window_start"),
        "event_id",
        "event_ts",
        "amount",
        "country",
        "merchant_id",
        "status",
    )
    return run.alerts.select("alert_id", "key", "window_start", "alert_type").join(
        rows, ["key", "window_start"]
    ).select("alert_id", "event_id", "alert_type", "event_ts", "amount", "country", "merchant_id", "status")


# --- live-mode windows ------------------------------------------------------


def window_firings(spark: SparkSession, tables: str) -> DataFrame:
    """On-time and late firings of every card window (live mode)."""
    run = bounded_run(spark, tables)
    return windows.firings(run.processed, run.policy)


def expired_window_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Processed payments arriving after their window closed."""
    run = bounded_run(spark, tables)
    return windows.expired_rows(run.processed, run.policy)


def alert_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Live-mode alert emissions: every firing re-emits each rule it meets."""
    run = bounded_run(spark, tables)
    fired = windows.firings(run.processed, run.policy).withColumn(
        "window_end", F.col("window_start") + F.make_interval(secs=F.lit(run.policy.window_seconds))
    )
    out = rules.fan_out(fired, run.policy, extra=["firing"])
    return out.select("alert_id", "firing", *[c for c in rules.ALERT_COLUMNS if c != "alert_id"])


def key_payload_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose message key is missing, empty or not the payload's card."""
    classified = bounded_run(spark, tables).classified
    card = F.try_variant_get(F.col("body"), "$.key", "string")
    rows = classified.filter(
        F.col("is_object") & (F.schema_of_variant(F.variant_get("body", "$.key", "variant")) == "STRING")
    ).select("partition", "offset", "key", card.alias("card"))
    kind = (
        F.when(F.col("key").isNull(), F.lit("null"))
        .when(F.length("key") == 0, F.lit("empty"))
        .when(F.col("key") != F.col("card").cast("binary"), F.lit("different"))
    )
    return rows.select(
        "partition",
        "offset",
        kind.alias("kind"),
        utf8_lossy(F.col("key")).alias("message_key"),
        "card",
    ).filter(F.col("kind").isNotNull()).dropDuplicates(POSITION)
