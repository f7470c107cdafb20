"""Reviews of the monitoring job's settings over a bounded run: how many alerts
other thresholds would raise, and what the lateness limit hides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.operators import rules, windows
from cardpulse.plans.monitor import bounded_run
from cardpulse.policy import DEFAULT_POLICY, Policy

THRESHOLDS = {
    formats.HIGH_FREQUENCY: range(2, 13),
    formats.HIGH_AMOUNT: range(1_000_000, 20_000_001, 1_000_000),
    formats.MULTI_COUNTRY: range(2, 7),
    formats.MULTI_MERCHANT: range(2, 13),
}


def sweep(stats: DataFrame, thresholds: Mapping[str, Sequence[int]] = THRESHOLDS) -> DataFrame:
    """Card windows and cards that each rule flags at each listed threshold:
    alert_type, threshold, windows, cards.

    A window's level is the number of thresholds that it meets. Windows are
    counted once per level, and cards once, at their highest; every threshold's
    numbers are sums over the levels from its own up.
    """
    listed = {rule: sorted(set(map(int, values))) for rule, values in thresholds.items() if values}
    measures = {
        formats.HIGH_FREQUENCY: F.col("transaction_count"),
        formats.HIGH_AMOUNT: F.col("amount_sum") - 1,  # the only rule that its threshold doesn't meet
        formats.MULTI_COUNTRY: F.size("countries"),
        formats.MULTI_MERCHANT: F.col("merchant_count"),
    }

    def level(rule: str) -> F.Column:
        met = F.filter(F.array(*[F.lit(t).cast("long") for t in listed[rule]]), lambda t: measures[rule] >= t)
        return F.struct(F.lit(rule).alias("alert_type"), F.size(met).alias("level"))

    levels = stats.select("card", F.explode(F.array(*map(level, listed))).alias("at")).select("card", "at.*")
    per_card = levels.filter("level > 0").groupBy("card", "alert_type", "level").agg(F.count("*").alias("windows"))
    highest = per_card.groupBy("card", "alert_type").agg(F.max("level").alias("level"))
    counted = per_card.select("alert_type", "level", "windows", F.lit(0).cast("long").alias("cards")).unionByName(
        highest.select("alert_type", "level", F.lit(0).cast("long").alias("windows"), F.lit(1).cast("long").alias("cards"))
    )
    counted = counted.groupBy("alert_type", "level").agg(F.sum("windows").alias("windows"), F.sum("cards").alias("cards"))
    asked = [(rule, t, i + 1) for rule, values in listed.items() for i, t in enumerate(values)]
    asked = stats.sparkSession.createDataFrame(asked, "alert_type string, threshold long, least int")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    # One row per listed threshold on both sides.
    met = (F.col("asked.alert_type") == F.col("c.alert_type")) & (F.col("level") >= F.col("least"))
    return (
        asked.alias("asked")
        .join(F.broadcast(counted.alias("c")), met, "left")
        .groupBy("asked.alert_type", "threshold")
        .agg(total("windows"), total("cards"))
    )


def rule_threshold_sweep(
    spark: SparkSession, tables: str, thresholds: Mapping[str, Sequence[int]] = THRESHOLDS
) -> DataFrame:
    """Windows and cards that each alert rule would flag at other thresholds."""
    return sweep(bounded_run(spark, tables).stats, thresholds)


def recovered_alerts(processed: DataFrame, recovered: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alerts of the card windows that ``recovered`` payments belong to, over
    these and the ``processed`` payments together: the columns of an alert,
    recovered_count, and is_new if the processed ones alone don't raise it.

    Only windows with a recovered payment are computed.
    """
    keys = ["card", "window_start", "window_end"]
    values = ["amount", "country", "merchant_id"]
    late = windows.with_window(recovered, policy).select(*keys, *values, F.lit(True).alias("late"))
    touched = late.select("card", "window_start").distinct()
    known = windows.with_window(processed, policy).select(*keys, *values, F.lit(False).alias("late"))
    rows = late.unionByName(known.join(touched, ["card", "window_start"], "left_semi"))

    def totals(counted: F.Column) -> F.Column:
        of = lambda name: F.when(counted, F.col(name))
        return F.struct(
            F.count_if(counted).alias("transaction_count"),
            F.coalesce(F.sum(of("amount")), F.lit(0)).alias("amount_sum"),
            F.sort_array(F.collect_set(of("country"))).alias("countries"),
            F.size(F.collect_set(of("merchant_id"))).cast("long").alias("merchant_count"),
        )

    sums = rows.groupBy(*keys).agg(
        F.count_if("late").alias("recovered_count"), totals(~F.col("late")).alias("old"), totals(F.lit(True)).alias("new")
    )
    before = sums.select(*keys, "recovered_count", "new", "old.*").withColumn("known", rules.met_rules(policy))
    now = before.select(*keys, "recovered_count", "known", "new.*")
    return rules.fan_out(now, policy, extra=["recovered_count", "known"]).select(
        *rules.ALERT_COLUMNS, "recovered_count", (~F.array_contains("known", F.col("alert_type"))).alias("is_new")
    )


def late_payment_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts that the lateness limit hid or understated: payments rejected as
    too late join their windows, one per event id that was never processed."""
    run = bounded_run(spark, tables)
    lost = run.judged.filter("too_late").join(run.firsts.select("event_id"), "event_id", "left_anti")
    row = F.struct("card", "event_ts", "arrival_ts", "amount", "country", "merchant_id")
    first = lost.groupBy("event_id").agg(F.min_by(row, F.struct("arrival_ts", "partition", "offset")).alias("row"))
    return recovered_alerts(run.processed, first.select("row.*"), run.policy)
