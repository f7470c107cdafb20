"""Removal of retried payments by event id.

Bounded mode keeps the first arrival of every id forever. The first arrival
is found with a plain aggregate (minimum arrival position per id), which
combines map-side, so an id retried millions of times still costs one row
per map task; the kept rows are then picked with an equi-join on the unique
record position.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.gate import with_slices
from cardpulse.policy import DEFAULT_POLICY, Policy

POSITION = ["partition", "offset"]


def _arrival_key() -> F.Column:
    return F.struct("arrival_ts", "partition", "offset")


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per event_id: the position of its first arrival and how many
    other accepted rows carried the same id."""
    return (
        accepted.groupBy("event_id")
        .agg(F.min(_arrival_key()).alias("first"), F.count(F.lit(1)).alias("rows"))
        .select(
            "event_id",
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            (F.col("rows") - 1).alias("dropped"),
        )
    )


def keep_first(accepted: DataFrame, firsts: DataFrame) -> DataFrame:
    """The accepted rows that are the first arrival of their id."""
    return accepted.join(firsts.select(*POSITION), POSITION, "left_semi")


def duplicate_ids(accepted: DataFrame) -> DataFrame:
    """Event ids accepted more than once, with how many copies, cards and
    distinct payloads they carried."""
    payload = F.struct(
        "card", "customer_id", "merchant_id", "amount", "event_ts", "country", "channel", "status"
    )
    return (
        accepted.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("card").alias("cards"),
            F.count_distinct(payload).alias("payloads"),
        )
        .filter(F.col("copies") >= 2)
    )


# The memory of an id never kept: every copy arrives after it.
FORGOTTEN = -(1 << 62)
# A summary with more runs is closed and another one begun, so work stays linear.
MOST_RUNS = 64
_SUMMARY = ["event_id", "slice", "part", "copies", "starts", "passes", "limits"]


class Memory:
    """How far an id is remembered after a run of its copies, as a function
    of how far it was remembered before (``limit`` in arrival microseconds).

    Runs cover ranges of the entering limit from ``starts[i]`` on; a run
    either passes the entering limit through (no copy kept yet) or holds a
    fixed limit. A copy arriving after the limit is kept and sets the limit
    to its event time plus the horizon.
    """

    __slots__ = ("starts", "passes", "limits")

    def __init__(self):
        self.starts, self.passes, self.limits = [FORGOTTEN], [True], [0]

    def then_copy(self, arrival: int, limit_if_kept: int) -> "Memory":
        starts, passes, limits = [], [], []

        def push(start, through, value):
            if starts and passes[-1] == through and (through or limits[-1] == value):
                return
            starts.append(start)
            passes.append(through)
            limits.append(value)

        n = len(self.starts)
        for i in range(n):
            lo = self.starts[i]
            hi = self.starts[i + 1] if i + 1 < n else None
            if self.passes[i]:
                # Entering limits below the arrival keep this copy.
                if lo < arrival:
                    push(lo, False, limit_if_kept)
                if hi is None or hi > arrival:
                    push(max(lo, arrival), True, 0)
            else:
                kept = arrival > self.limits[i]
                push(lo, False, limit_if_kept if kept else self.limits[i])
        self.starts, self.passes, self.limits = starts, passes, limits
        return self

    def __call__(self, limit: int) -> int:
        i = bisect_right(self.starts, limit) - 1
        return limit if self.passes[i] else self.limits[i]


FOLDED = ["partition", "offset", "event_id", "arrival_us", "t", "slice"]
SUMMARY_SCHEMA = (
    "event_id string, slice bigint, part bigint, copies bigint, starts array<bigint>, passes array<boolean>, limits array<bigint>"
)


def _by_slice(rows: DataFrame) -> DataFrame:
    return rows.repartition("event_id", "slice").sortWithinPartitions(
        "event_id", "slice", "arrival_us", "partition", "offset"
    )


def _summarise(horizon: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, cur, part, copies, memory = [], None, 0, 0, None
        for pdf in batches:
            for eid, sl, arr, t in zip(
                pdf["event_id"].tolist(), pdf["slice"].tolist(), pdf["arrival_us"].tolist(), pdf["t"].tolist()
            ):
                if (eid, sl) != cur or len(memory.starts) > MOST_RUNS:
                    if cur is not None:
                        out.append((*cur, part, copies, memory.starts, memory.passes, memory.limits))
                    part = part + 1 if (eid, sl) == cur else 0
                    cur, copies, memory = (eid, sl), 0, Memory()
                memory.then_copy(arr, (t + horizon) * 1_000_000)
                copies += 1
                if len(out) >= 4096:
                    yield pd.DataFrame(out, columns=_SUMMARY)
                    out = []
        if cur is not None:
            out.append((*cur, part, copies, memory.starts, memory.passes, memory.limits))
        if out:
            yield pd.DataFrame(out, columns=_SUMMARY)

    return run


def follow(summaries: Iterable[tuple], limit: int) -> Iterator[tuple[int, int]]:
    """How far an id is remembered before and after each of its summaries
    (starts, passes, limits)."""
    for starts, passes, limits in summaries:
        memory = Memory()
        memory.starts, memory.passes, memory.limits = list(starts), list(passes), list(limits)
        before, limit = limit, memory(limit)
        yield before, limit


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cur, limit = None, FORGOTTEN
    for pdf in batches:
        entering = np.empty(len(pdf), dtype=np.int64)
        rows = zip(*(pdf[name].tolist() for name in ("event_id", "starts", "passes", "limits")))
        for i, (eid, *summary) in enumerate(rows):
            if eid != cur:
                cur, limit = eid, FORGOTTEN
            entering[i], limit = next(follow([summary], limit))
        yield pdf.assign(limit_in=entering).loc[pdf["part"] == 0, ["event_id", "slice", "limit_in"]]


def _replay(horizon: int, refused: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, limit = None, FORGOTTEN
        for pdf in batches:
            keep = np.zeros(len(pdf), dtype=bool)
            for i, (eid, sl, arr, t, lin) in enumerate(
                zip(
                    pdf["event_id"].tolist(),
                    pdf["slice"].tolist(),
                    pdf["arrival_us"].tolist(),
                    pdf["t"].tolist(),
                    pdf["limit_in"].tolist(),
                )
            ):
                if (eid, sl) != cur:
                    cur, limit = (eid, sl), lin
                if arr > limit:
                    keep[i] = True
                    limit = (t + horizon) * 1_000_000
            yield pdf[keep != refused][["partition", "offset", "event_id"]]

    return run


def summarise(sliced: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One small row per event id and slice: how far the id is remembered
    after it, for any memory that it finds."""
    return _by_slice(sliced.select(*FOLDED)).mapInPandas(
        _summarise(policy.dedup_horizon_seconds), SUMMARY_SCHEMA
    )


def replay(
    sliced: DataFrame, entering: DataFrame, policy: Policy = DEFAULT_POLICY, refused: bool = False
) -> DataFrame:
    """Positions and ids of the rows kept, or of the others if ``refused``, from
    the memory entering each id's slice (event_id, slice, limit_in)."""
    return _by_slice(sliced.select(*FOLDED).join(entering, ["event_id", "slice"])).mapInPandas(
        _replay(policy.dedup_horizon_seconds, refused), "partition int, offset bigint, event_id string"
    )


def seed_summaries(seed: DataFrame) -> DataFrame:
    """Memories from earlier rows (event_id, limit_us), as summaries of a slice
    before all others."""
    return seed.select(
        "event_id",
        F.lit(FORGOTTEN).alias("slice"),
        F.lit(0).cast("long").alias("part"),
        F.lit(0).cast("long").alias("copies"),
        F.array(F.lit(FORGOTTEN)).alias("starts"),
        F.array(F.lit(False)).alias("passes"),
        F.array("limit_us").alias("limits"),
    )


def within_horizon(
    accepted: DataFrame, policy: Policy = DEFAULT_POLICY, seed: DataFrame | None = None
) -> DataFrame:
    """Live-mode dedup: an id is remembered until its kept copy's event time
    plus the horizon; a copy arriving later is kept again. Dropped copies
    never extend the memory.

    Ids that are never retried (nearly all) are settled by an aggregate. The
    copies of retried ids are cut into arrival-time slices and folded in
    three passes, as the card gate is: every slice is summarised in parallel
    as the memory it leaves for each memory it finds, the summaries are
    chained per id, and the slices are replayed in parallel, so even an id
    copied a great many times is spread over many tasks.

    ``seed`` (event_id, limit_us) holds until when ids of earlier rows are
    remembered.
    """
    rows = with_slices(accepted, policy).select(*FOLDED)
    counts = rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"))
    single = counts.filter("copies = 1").select("event_id")
    repeated = counts.filter("copies > 1").select("event_id")
    if seed is not None:
        known = counts.join(seed, "event_id", "left_semi").select("event_id")
        single = single.join(seed, "event_id", "left_anti")
        repeated = repeated.unionByName(known).distinct()
    kept_single = rows.join(single, "event_id", "left_semi").select("partition", "offset", "event_id")
    copies = rows.join(repeated, "event_id", "left_semi")
    summaries = summarise(copies, policy)
    if seed is not None:
        summaries = summaries.unionByName(seed_summaries(seed.join(repeated, "event_id", "left_semi")))
    entering = (
        summaries.repartition("event_id")
        .sortWithinPartitions("event_id", "slice", "part")
        .mapInPandas(_chain, "event_id string, slice bigint, limit_in bigint")
    )
    return kept_single.unionByName(replay(copies, entering, policy))
