"""Cases for analysts: a card's alerted windows that lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.operators import rules, windows
from cardpulse.plans.monitor import bounded_run
from cardpulse.policy import DEFAULT_POLICY, Policy


def incidents(processed: DataFrame, gap_seconds: int = 300, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per incident: alerted windows of a card, each starting at most
    ``gap_seconds`` after the end of the one before it.

    The totals cover the payments in the alerted windows, each once. Only one
    row per alerted window is put in order, so a busy card is no burden.
    """
    stats = (
        windows.with_window(processed, policy)
        .groupBy("card", "window_start", "window_end")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("amount_sum"),
            F.collect_set("country").alias("countries"),
            F.collect_set("merchant_id").alias("merchants"),
        )
        .withColumn("merchant_count", F.size("merchants"))
        .withColumn("alert_types", rules.met_rules(policy))
    )
    in_order = Window.partitionBy("card").orderBy("window_start")
    gap = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_end").over(in_order))
    begins = F.when(F.coalesce(gap > gap_seconds, F.lit(True)), F.col("window_start"))
    placed = (
        stats.filter(F.size("alert_types") > 0)
        .withColumn("begins", begins)
        .withColumn("incident_start", F.max("begins").over(in_order))
    )
    # A row per merchant of a window; the window's own numbers count on the first.
    rows = placed.select("*", F.posexplode("merchants").alias("nth", "merchant"))
    once = lambda value: F.when(F.col("nth") == 0, value)
    all_of = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(once(F.col(name))))))
    return rows.groupBy("card", "incident_start").agg(
        F.max("window_end").alias("incident_end"),
        F.count(once(F.lit(1))).alias("windows"),
        F.sum(once(F.size("alert_types"))).alias("alerts"),
        all_of("alert_types").alias("alert_types"),
        F.sum(once(F.col("transaction_count"))).alias("transaction_count"),
        F.sum(once(F.col("amount_sum"))).alias("amount_sum"),
        all_of("countries").alias("countries"),
        F.count_distinct("merchant").alias("merchant_count"),
    )


def alert_incidents(spark: SparkSession, tables: str, gap_seconds: int = 300) -> DataFrame:
    """Alerts of a bounded run, joined into incidents per card."""
    run = bounded_run(spark, tables)
    return incidents(run.processed, gap_seconds, run.policy)
