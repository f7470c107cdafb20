"""Per-card tumbling event-time windows and their firings.

Windows are epoch-aligned and half-open. The statistics are an ordinary
aggregate keyed by (card, window start): Spark combines map-side, so a card
holding a large share of traffic is spread over its many windows and each
window is pre-aggregated before the shuffle. Distinct countries and
merchants are exact sets (the rule thresholds are exact).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.gate import RUN_BITS
from cardpulse.policy import DEFAULT_POLICY, Policy

STATS_COLUMNS = ["transaction_count", "amount_sum", "countries", "merchant_count"]


def window_start(event_ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ts``."""
    secs = F.unix_seconds(event_ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def with_window(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds window_start and window_end to rows with card and event_ts."""
    ws = window_start(F.col("event_ts"), policy.window_seconds)
    return rows.withColumn("window_start", ws).withColumn(
        "window_end", F.col("window_start") + F.make_interval(secs=F.lit(policy.window_seconds))
    )


def card_window_stats(processed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count, amount sum, sorted distinct countries and distinct merchant
    count per (card, window). Declined and pending payments count."""
    return (
        with_window(processed, policy)
        .groupBy("card", "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("amount_sum"),
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.size(F.collect_set("merchant_id")).cast("long").alias("merchant_count"),
        )
    )


# A part of a card window: what some of its payments add up to. Parts of one
# window merge in any order. Payments after the window's end are parts of their
# own, because each of them fires.
PART_COLUMNS = ["transaction_count", "amount_sum", "countries", "merchants"]
TOTALS_SCHEMA = "transaction_count bigint, amount_sum bigint, countries array<string>, merchants array<string>"
PART_SCHEMA = (
    "card string, start_s bigint, late boolean, arrival_us bigint, partition int, offset bigint, " + TOTALS_SCHEMA
)
FIRING_COLUMNS = ["card", "start_s", "firing", "late", *STATS_COLUMNS]
FIRING_SCHEMA = (
    "card string, start_s bigint, firing bigint, late boolean, "
    "transaction_count bigint, amount_sum bigint, countries array<string>, merchant_count bigint"
)


class Totals:
    """Merged parts of one card window."""

    def __init__(self, count: int = 0, amount: int = 0, countries: Iterable[str] = (), merchants: Iterable[str] = ()):
        self.count, self.amount = int(count), int(amount)
        self.countries, self.merchants = set(countries), set(merchants)

    def add(self, count: int, amount: int, countries: Iterable[str], merchants: Iterable[str]) -> None:
        self.count += int(count)
        self.amount += int(amount)
        self.countries.update(countries)
        self.merchants.update(merchants)

    def stored(self) -> tuple[int, int, list[str], list[str]]:
        return self.count, self.amount, sorted(self.countries), sorted(self.merchants)

    def result(self) -> tuple[int, int, list[str], int]:
        """The window's statistics, in the order of ``STATS_COLUMNS``."""
        return self.count, self.amount, sorted(self.countries), len(self.merchants)


def parts(processed: DataFrame, policy: Policy = DEFAULT_POLICY, bounded: bool = False) -> DataFrame:
    """The parts that payments add to their card windows: one per window for
    those before its end, one for each late payment, none for dropped ones.
    With ``bounded`` no payment is late or dropped."""
    rows = lateness(processed, policy).withColumn("late", F.col("timing") == "late")
    rows = rows.withColumn("late", F.lit(False)) if bounded else rows.filter("timing <> 'dropped'")
    if_late = lambda column, name: F.when(F.col("late"), column).alias(name)
    return rows.groupBy(
        "card",
        F.unix_seconds("window_start").alias("start_s"),
        "late",
        if_late(F.unix_micros("arrival_ts"), "arrival_us"),
        if_late(F.col("partition"), "partition"),
        if_late(F.col("offset"), "offset"),
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("amount_sum"),
        F.collect_set("country").alias("countries"),
        F.collect_set("merchant_id").alias("merchants"),
    )


SECOND_SCHEMA = "card string, start_s bigint, slice bigint, " + TOTALS_SCHEMA


def with_seconds(processed: DataFrame, policy: Policy, run: Column | int) -> DataFrame:
    """Payments that count in their windows, with ``start_s`` and the arrival
    second as ``slice``; seconds of a later run are higher."""
    rows = lateness(processed, policy).filter("timing <> 'dropped'")
    run = F.lit(run) if isinstance(run, int) else run
    number = run.cast("long") * (1 << RUN_BITS) + F.unix_seconds("arrival_ts")
    return rows.withColumn("start_s", F.unix_seconds("window_start")).withColumn("slice", number)


def second_parts(counted: DataFrame) -> DataFrame:
    """What each arrival second adds to a card window."""
    return counted.groupBy("card", "start_s", "slice").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("amount_sum"),
        F.collect_set("country").alias("countries"),
        F.collect_set("merchant_id").alias("merchants"),
    )


def running_totals(counted: DataFrame, before: DataFrame) -> DataFrame:
    """A window's statistics after each payment of some arrival seconds, from
    ``before``: card, start_s, slice and the totals (``TOTALS_SCHEMA``) that
    the second finds. Only these seconds are read payment by payment."""
    names = TOTALS_SCHEMA.replace(",", "").split()[::2]
    found = before.select(*[c for c in before.columns if c not in names], F.struct(*names).alias("before"))
    rows = counted.join(found, ["card", "start_s", "slice"])
    order = ["arrival_ts", "partition", "offset"]
    second = Window.partitionBy("card", "start_s", "slice").orderBy(*order)
    so_far = second.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_at = F.row_number().over(Window.partitionBy("card", "start_s", "slice", "merchant_id").orderBy(*order)) == 1
    new = first_at & ~F.array_contains("before.merchants", F.col("merchant_id"))
    return (
        rows.withColumn("new", new.cast("int"))
        .withColumn("transaction_count", F.col("before.transaction_count") + F.row_number().over(second))
        .withColumn("amount_sum", F.col("before.amount_sum") + F.sum("amount").over(so_far))
        .withColumn("seen", F.collect_set("country").over(so_far))
        .withColumn("countries", F.sort_array(F.array_union("before.countries", "seen")))
        .withColumn("merchant_count", F.size("before.merchants") + F.sum("new").over(so_far))
        .drop("before", "new", "seen")
    )


def merge_parts(parts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Statistics of the card windows that ``parts`` add up to."""
    union = lambda name: F.array_distinct(F.flatten(F.collect_set(name)))
    start = F.timestamp_seconds("start_s")
    return (
        parts.groupBy("card", "start_s")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("amount_sum").alias("amount_sum"),
            F.sort_array(union("countries")).alias("countries"),
            F.size(union("merchants")).cast("long").alias("merchant_count"),
        )
        .select(
            "card",
            start.alias("window_start"),
            (start + F.make_interval(secs=F.lit(policy.window_seconds))).alias("window_end"),
            *STATS_COLUMNS,
        )
    )


def lateness(processed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds window bounds and ``timing``: 'on_time' before the window end,
    'late' within the allowed lateness after it, 'dropped' afterwards."""
    close = F.col("window_end") + F.make_interval(secs=F.lit(policy.allowed_lateness_seconds))
    return with_window(processed, policy).withColumn(
        "timing",
        F.when(F.col("arrival_ts") < F.col("window_end"), F.lit("on_time"))
        .when(F.col("arrival_ts") < close, F.lit("late"))
        .otherwise(F.lit("dropped")),
    )


def expired_rows(processed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Processed rows arriving after their window closed: no firing counts them."""
    return lateness(processed, policy).filter(F.col("timing") == "dropped").select(
        "event_id", "card", "window_start", "arrival_ts"
    )


def _prefix_sums(rows: DataFrame, keys: list[str], order: list[str], values: list[str], slice_us: int) -> DataFrame:
    """Running sums of ``values`` (and a running row count ``k``) per group
    in ``order``, without holding a group in one task: sums run inside
    arrival-time slices, and each slice adds the totals of the group's
    earlier slices (one small row per slice)."""
    sliced = rows.withColumn("_slice", F.floor(F.col(order[0]) / F.lit(slice_us)).cast("long"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.select(
        "*",
        F.count(F.lit(1)).over(inside).alias("_k"),
        *[F.sum(v).over(inside).alias(f"_run_{v}") for v in values],
    )
    totals = sliced.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_tot_{v}") for v in values]
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_k0"),
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    joined = local.join(offsets, [*keys, "_slice"])
    return joined.select(
        *rows.columns,
        (F.col("_k0") + F.col("_k")).alias("k"),
        *[(F.col(f"_off_{v}") + F.col(f"_run_{v}")).alias(f"running_{v}") for v in values],
    )


def firings(processed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Live-mode firings of every card window.

    Firing 0 carries all on-time rows (if any); each late row then adds one
    firing, in arrival order, holding full totals up to it. On-time rows are
    pre-aggregated. Late rows get running totals from slice-local prefix
    sums; the distinct sets grow by marking the first late appearance of
    each value not already seen on time, so no card window is ever ordered
    in a single task.
    """
    rows = lateness(processed, policy).filter(F.col("timing") != "dropped")
    keys = ["card", "window_start"]
    on_rows = rows.filter(F.col("timing") == "on_time")
    on_time = on_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n0"),
        F.sum("amount").alias("sum0"),
        F.collect_set("country").alias("countries0"),
        F.size(F.collect_set("merchant_id")).alias("merchants0"),
    )
    order = ["arrival_us", "partition", "offset"]
    late = rows.filter(F.col("timing") == "late").select(
        *keys,
        F.unix_micros("arrival_ts").alias("arrival_us"),
        "partition",
        "offset",
        "amount",
        "country",
        "merchant_id",
    )
    first = F.min(F.struct(*order)).alias("first")
    new_merchants = (
        late.groupBy(*keys, "merchant_id")
        .agg(first)
        .join(on_rows.select(*keys, "merchant_id").distinct(), [*keys, "merchant_id"], "left_anti")
        .select(*keys, *[F.col(f"first.{c}").alias(c) for c in order], F.lit(1).alias("new_merchant"))
    )
    new_countries = (
        late.groupBy(*keys, "country")
        .agg(first)
        .join(on_rows.select(*keys, "country").distinct(), [*keys, "country"], "left_anti")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(F.col("first").alias("pos"), F.col("country"))).alias("late_countries"))
    )
    flagged = late.join(new_merchants, [*keys, *order], "left").withColumn(
        "new_merchant", F.coalesce("new_merchant", F.lit(0)).cast("long")
    )
    running = _prefix_sums(
        flagged, keys, order, ["amount", "new_merchant"], policy.gate_slice_seconds * 1_000_000
    )
    combined = running.join(on_time, keys, "left").join(new_countries, keys, "left")
    pos = F.struct(*order)
    seen_late = F.transform(
        F.filter(F.coalesce("late_countries", F.array()), lambda x: x["pos"] <= pos), lambda x: x["country"]
    )
    empty = F.array().cast("array<string>")
    has_on_time = F.col("n0").isNotNull()
    later = combined.select(
        *keys,
        (F.col("k") - F.when(has_on_time, 0).otherwise(1)).cast("long").alias("firing"),
        F.lit(True).alias("late"),
        (F.coalesce("n0", F.lit(0)) + F.col("k")).cast("long").alias("transaction_count"),
        (F.coalesce("sum0", F.lit(0)) + F.col("running_amount")).cast("long").alias("amount_sum"),
        F.sort_array(F.array_union(F.coalesce("countries0", empty), seen_late)).alias("countries"),
        (F.coalesce("merchants0", F.lit(0)) + F.col("running_new_merchant")).cast("long").alias(
            "merchant_count"
        ),
    )
    first_firing = on_time.select(
        *keys,
        F.lit(0).cast("long").alias("firing"),
        F.lit(False).alias("late"),
        F.col("n0").cast("long").alias("transaction_count"),
        F.col("sum0").cast("long").alias("amount_sum"),
        F.sort_array("countries0").alias("countries"),
        F.col("merchants0").cast("long").alias("merchant_count"),
    )
    return first_firing.unionByName(later)
