"""What the live job remembers from one micro-batch to the next.

Card clocks, known event ids and open windows live in Spark's state store, so
they are part of the checkpoint, and timers free them. A card, an id or a
window gets small summaries here, never its rows: those are replayed in
parallel afterwards, from the state that each of their slices found.

The store's keys are buckets of cards, ids or windows, because every key of a
batch costs a call into Python; within a bucket each has an entry of its own,
so a batch writes only the entries that it touches.

``covered_us`` tells up to which arrival time the summarised rows are complete.
It is the event time of these streams; it never falls, so no summary is ever
too late for the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cardpulse.operators import dedup, gate, rules, windows
from cardpulse.policy import Policy

# Summaries may repeat the last ``covered_us``; the watermark stays below it.
SLACK = "1 second"
# Entries of a bucket that a batch looks up one by one. Each look-up is a call to
# the JVM, so for more of them the bucket is read through, many entries a call.
MOST_LOOKED_UP = 500
# How often a bucket looks for entries to fire or free.
SWEEP_MS = 60_000
CLOCKS_IN = "card string, slice bigint, clock_in bigint, covered_us bigint"
LIMITS_IN = "event_id string, slice bigint, limit_in bigint, covered_us bigint"
CROSSINGS = windows.SECOND_SCHEMA + ", alert_types array<string>, covered_us bigint"


class Bucket(StatefulProcessor):
    """The entries of one bucket. A kind of entry defines their schemas, how
    rows change one, and until when it is of use."""

    key: str
    value: str
    order: list[str]  # of an entry's rows
    result: str

    def __init__(self, policy: Policy):
        self.policy = policy

    def change(self, name: tuple, value: tuple | None, rows: list[dict], covered_us: int) -> tuple[tuple, list[tuple]]:
        """The entry after its rows, and the results that they give."""
        raise NotImplementedError

    def heard(self, lines: list[dict], covered_us: int) -> list[tuple]:
        """Results that a bucket gives for a batch whatever its entries are."""
        return []

    def until(self, name: tuple, value: tuple) -> int:
        """Arrival time in microseconds from which on the entry changes nothing."""
        raise NotImplementedError

    def due(self, name: tuple, value: tuple, covered_us: int) -> tuple[tuple, list[tuple]]:
        """The entry, and results that time alone brings about."""
        return value, []

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.entries = handle.getMapState("entries", self.key, self.value)

    def _stored(self, names: set[tuple]) -> Callable[[tuple], tuple | None]:
        """Finds the entries of ``names`` as they stood before the batch."""
        if not self.entries.exists():
            return lambda name: None
        if len(names) <= MOST_LOOKED_UP:
            return self.entries.getValue
        return {name: value for name, value in self.entries.iterator() if name in names}.get

    def _frame(self, found: list[tuple]) -> Iterator[pd.DataFrame]:
        if found:
            yield pd.DataFrame(found, columns=columns(self.result))

    def _next_sweep(self, now_ms: int) -> None:
        self.handle.registerTimer((now_ms // SWEEP_MS + 1) * SWEEP_MS)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows))
        names = columns(self.key)
        covered_us = int(frame["covered_us"].max())
        frame = frame.sort_values([*names, *self.order])
        lines = [dict(zip(frame.columns, line)) for line in zip(*(frame[c].tolist() for c in frame.columns))]
        named = lambda line: tuple(line[n] for n in names)
        stored, found, kept = self._stored(set(map(named, lines))), self.heard(lines, covered_us), False
        for name, group in groupby(lines, named):
            before = stored(name)
            value, results = self.change(name, before, list(group), covered_us)
            found += results
            if self.until(name, value) >= covered_us:
                self.entries.updateValue(name, value)
                kept = True
            elif before is not None:
                self.entries.removeKey(name)
        if kept:
            self._next_sweep(max(covered_us // 1000, timerValues.getCurrentWatermarkInMs()))
        yield from self._frame(found)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        now_ms = timerValues.getCurrentWatermarkInMs()
        found, left = [], False
        for name, before in list(self.entries.iterator()):
            value, results = self.due(name, before, now_ms * 1000)
            found += results
            if self.until(name, value) < now_ms * 1000:
                self.entries.removeKey(name)
                continue
            left = True
            if results:
                self.entries.updateValue(name, value)
        if left:
            self._next_sweep(now_ms)
        yield from self._frame(found)

    def close(self) -> None:
        pass


def columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


class CardClocks(Bucket):
    key, value = "card string", "clock bigint, last_t bigint"
    order, result = ["slice", "part"], CLOCKS_IN

    def change(self, name, value, rows, covered_us):
        clock, last_t = value or (None, None)
        summaries = [[r[n] for n in gate.FOLLOWED] for r in rows]
        found = []
        followed = gate.follow(summaries, clock, last_t, self.policy.card_ttl_seconds)
        for r, (before, clock, last_t) in zip(rows, followed):
            if r["part"] == 0:
                found.append((*name, r["slice"], int(before), covered_us))
        return (int(clock), int(last_t)), found

    def until(self, name, value):
        return (value[1] + self.policy.card_ttl_seconds) * 1_000_000


class KnownIds(Bucket):
    key, value = "event_id string", "limit_us bigint"
    order, result = ["slice", "part"], LIMITS_IN

    def heard(self, lines, covered_us):
        runs = {line["slice"] >> gate.RUN_BITS: line["slice"] for line in lines}
        return [(None, number, dedup.FORGOTTEN, covered_us) for number in runs.values()]

    def change(self, name, value, rows, covered_us):
        limit = value[0] if value else dedup.FORGOTTEN
        found = []
        for r, (before, limit) in zip(rows, dedup.follow([(r["starts"], r["passes"], r["limits"]) for r in rows], limit)):
            if r["part"] == 0 and (before != dedup.FORGOTTEN or r["copies"] > 1):
                found.append((*name, r["slice"], int(before), covered_us))
        return (int(limit),), found

    def until(self, name, value):
        return value[0]


class OpenWindows(Bucket):
    key, value = "card string, start_s bigint", windows.TOTALS_SCHEMA + ", fired bigint"
    order, result = ["late", "arrival_us", "partition", "offset"], windows.FIRING_SCHEMA

    def _end_us(self, name: tuple) -> int:
        return (name[1] + self.policy.window_seconds) * 1_000_000

    def change(self, name, value, rows, covered_us):
        *stored, fired = value or (0,)
        total, found = windows.Totals(*stored), []
        waiting = fired == 0 and total.count > 0
        fire = lambda late: found.append((*name, fired + len(found), late, *total.result()))
        for r in rows:
            if r["late"] and waiting:
                fire(False)
                waiting = False
            total.add(*(r[n] for n in windows.PART_COLUMNS))
            if r["late"]:
                fire(True)
            else:
                waiting = True
        if waiting and covered_us >= self._end_us(name):
            fire(False)
        return (*total.stored(), fired + len(found)), found

    def due(self, name, value, covered_us):
        *stored, fired = value
        if fired or covered_us < self._end_us(name):
            return value, []
        return (*stored, 1), [(*name, 0, False, *windows.Totals(*stored).result())]

    def until(self, name, value):
        return self._end_us(name) + self.policy.allowed_lateness_seconds * 1_000_000


class RuleCrossings(OpenWindows):
    value = windows.TOTALS_SCHEMA
    order, result = ["slice"], CROSSINGS

    def change(self, name, value, rows, covered_us):
        total, found = windows.Totals(*(value or ())), []
        measured = lambda: rules.met_by(
            total.count, total.amount, len(total.countries), len(total.merchants), self.policy
        )
        met = measured()
        for r in rows:
            before, known = total.stored(), met
            total.add(*(r[n] for n in windows.PART_COLUMNS))
            met = measured()
            if len(met) > len(known):
                new = [rule for rule in met if rule not in known]
                found.append((*name, r["slice"], *before, new, covered_us))
        return total.stored(), found

    def due(self, name, value, covered_us):
        return value, []


def _remembered(rows: DataFrame, bucket: Bucket, buckets: int) -> DataFrame:
    number = F.pmod(F.xxhash64(*columns(bucket.key)), F.lit(buckets))
    return (
        rows.withColumn("covered", F.timestamp_micros("covered_us"))
        .withWatermark("covered", SLACK)
        .withColumn("bucket", number)
        .groupBy("bucket")
        .transformWithStateInPandas(bucket, bucket.result, "append", "eventTime")
    )


def card_clocks(summaries: DataFrame, policy: Policy, buckets: int) -> DataFrame:
    """The clock that every slice of a card finds. A card is forgotten when it
    has been idle for its time-to-live."""
    return _remembered(summaries, CardClocks(policy), buckets)


def known_ids(summaries: DataFrame, policy: Policy, buckets: int) -> DataFrame:
    """How far an event id is remembered when each of its slices begins. It is
    forgotten when that time has passed. Slices with a single payment of an
    unknown id, nearly all, are left out; a row without an id names their run."""
    return _remembered(summaries, KnownIds(policy), buckets)


def window_firings(parts: DataFrame, policy: Policy, buckets: int) -> DataFrame:
    """Firings of card windows, as :func:`windows.firings` numbers them, from
    their parts (:func:`windows.parts`): one when the window has ended, then one
    per late payment, each with full totals. A window is freed after its
    lateness."""
    return _remembered(parts, OpenWindows(policy), buckets)


def rule_crossings(seconds: DataFrame, policy: Policy, buckets: int) -> DataFrame:
    """The arrival seconds (:func:`windows.second_parts`) in which a card window
    first meets a rule, with the totals that they find and the rules met."""
    return _remembered(seconds, RuleCrossings(policy), buckets)
