"""Alert rules over card-window statistics, and the alert fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.policy import DEFAULT_POLICY, Policy

ALERT_COLUMNS = [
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


def rule_conditions(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """(rule name, condition) over the statistics columns. Every rule is a
    lower bound, so a window that meets a rule keeps meeting it as rows add."""
    return [
        (formats.HIGH_FREQUENCY, F.col("transaction_count") >= policy.min_count),
        (formats.HIGH_AMOUNT, F.col("amount_sum") > policy.amount_above),
        (formats.MULTI_COUNTRY, F.size("countries") >= policy.min_countries),
        (formats.MULTI_MERCHANT, F.col("merchant_count") >= policy.min_merchants),
    ]


def met_by(count: int, amount: int, countries: int, merchants: int, policy: Policy) -> list[str]:
    """``met_rules`` of one window's numbers outside of a query."""
    met = {
        formats.HIGH_FREQUENCY: count >= policy.min_count,
        formats.HIGH_AMOUNT: amount > policy.amount_above,
        formats.MULTI_COUNTRY: countries >= policy.min_countries,
        formats.MULTI_MERCHANT: merchants >= policy.min_merchants,
    }
    return [name for name, holds in met.items() if holds]


def rule_hits(stats: DataFrame, rule: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Card windows meeting one rule, with their statistics."""
    cond = dict(rule_conditions(policy))[rule]
    return stats.filter(cond).select(
        "card", "window_start", "transaction_count", "amount_sum", "countries", "merchant_count"
    )


def met_rules(policy: Policy = DEFAULT_POLICY) -> Column:
    """Array of the names of the rules a row's statistics meet, in rule order."""
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rule_conditions(policy)]))


def fan_out(stats: DataFrame, policy: Policy = DEFAULT_POLICY, extra: list[str] = ()) -> DataFrame:
    """One alert row per (card window, rule met), with the stable alert id
    and the window's full statistics. ``extra`` columns are carried along."""
    ws = formats.iso_second(F.col("window_start"))
    we = formats.iso_second(F.col("window_end"))
    exploded = stats.select(
        "*",
        ws.alias("_ws"),
        we.alias("_we"),
        F.explode(met_rules(policy)).alias("alert_type"),
    )
    return exploded.select(
        formats.alert_id(F.col("card"), F.col("_ws"), F.col("_we"), F.col("alert_type")).alias(
            "alert_id"
        ),
        F.col("card").alias("key"),
        F.col("_ws").alias("window_start"),
        F.col("_we").alias("window_end"),
        "alert_type",
        "transaction_count",
        "amount_sum",
        "countries",
        "merchant_count",
        *extra,
    )
