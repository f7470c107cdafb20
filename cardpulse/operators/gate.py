"""Per-card lateness gate: a progress clock per card in arrival order.

For one card, with event times ``t`` in arrival order::

    clock(1) = t(1)
    clock(i) = max(clock(i-1), min(t(i), clock(i-1) + step))
    lag(i)   = clock(i) - t(i)          too late when lag(i) > limit

Every row moves the clock, rejected rows included. In live mode a card is
forgotten when a row arrives later than the previous row's event time plus
the time-to-live; that row starts a fresh clock.

The clock is a sequential fold, so no window frame computes it, and one card
may hold a large share of all traffic. To keep such a card from landing in
one task, each card's stream is cut into slices of arrival time and the fold
runs in three passes:

1. *Summarise* every slice in parallel as its transfer function: the clock
   after the slice as a function of the clock before it. Each step
   ``c -> max(c, min(t, c + step))`` is monotone and piecewise linear with
   slopes 0 and 1, so the composition is exactly a short list of pieces,
   each either ``c + d`` or a constant; in-order traffic keeps it at three.
2. *Chain* the slice summaries of each card in order (one small row per
   slice) to find the exact clock entering every slice.
3. *Replay* every slice in parallel from its entering clock.

Passes 1 and 3 shuffle by (card, slice) and stream through sorted
partitions with flat memory; pass 2 touches one row per slice.

Most cards have few payments, which would give nearly as many slices as rows.
Such a quiet card is one slice, so a bounded run needs only pass 3 for it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import formats
from cardpulse.policy import DEFAULT_POLICY, Policy
from cardpulse.session import materialize

# Bounds of the integer clock domain (epoch seconds).
_NEG = -(1 << 62)
_POS = 1 << 62

# A summary with more pieces is closed and another one begun. Event times that
# fall from row to row add pieces with each row; so the work stays linear.
MOST_PIECES = 64

ARRIVAL_ORDER = ["arrival_us", "partition", "offset"]
FOLDED = ["partition", "offset", "card", "arrival_us", "t", "slice"]
RUN_BITS = 32


class Transfer:
    """Clock after a run of rows as a function of the clock before it.

    Pieces cover the integers from ``starts[i]`` up to ``starts[i + 1] - 1``;
    a piece maps ``c`` to ``vals[i]`` when ``consts[i]`` holds, else to
    ``c + vals[i]``. The identity is one piece ``c + 0``.
    """

    __slots__ = ("starts", "consts", "vals")

    def __init__(self, starts=None, consts=None, vals=None):
        self.starts = starts if starts is not None else [_NEG]
        self.consts = consts if consts is not None else [False]
        self.vals = vals if vals is not None else [0]

    @staticmethod
    def constant(value: int) -> "Transfer":
        return Transfer([_NEG], [True], [value])

    def _push(self, out, start, const, val):
        s, c, v = out
        if s and c[-1] == const and v[-1] == val:
            return
        s.append(start)
        c.append(const)
        v.append(val)

    def then_step(self, t: int, step: int) -> "Transfer":
        """Compose with one row of event time ``t``."""
        out = ([], [], [])
        n = len(self.starts)
        for i in range(n):
            x0 = self.starts[i]
            x1 = self.starts[i + 1] if i + 1 < n else _POS
            v = self.vals[i]
            if self.consts[i]:
                self._push(out, x0, True, max(v, min(t, v + step)))
                continue
            b1 = t - step - v  # c < b1: the row pulls the clock up by step
            b2 = t - v  # b1 <= c <= b2: the clock lands on t; c > b2: unchanged
            if x0 < b1:
                self._push(out, x0, False, v + step)
            lo, hi = max(x0, b1), min(x1, b2 + 1)
            if lo < hi:
                self._push(out, lo, True, t)
            lo = max(x0, b2 + 1)
            if lo < x1:
                self._push(out, lo, False, v)
        self.starts, self.consts, self.vals = out
        return self

    def __call__(self, c: int) -> int:
        i = bisect_right(self.starts, c) - 1
        return self.vals[i] if self.consts[i] else c + self.vals[i]


def _step(clock: int, t: int, step: int) -> int:
    return max(clock, min(t, clock + step))


def busy_cards(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hashes (``busy``) of the cards with more rows than one slice should hold.
    A quiet card that shares a hash is cut into slices too, which does no harm."""
    counts = rows.groupBy(F.xxhash64("card").alias("busy")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > policy.quiet_card_rows).select("busy")


def whole_if_quiet(sliced: DataFrame, busy: DataFrame, run: Column | int = 0) -> DataFrame:
    """``sliced`` with one slice per run for every card that is not ``busy``
    (hashes, and their ``run`` where there are several)."""
    named = busy.withColumn("_found", F.lit(True)).withColumnRenamed("busy", "_card")
    same = F.xxhash64("card") == F.col("_card")
    if "run" in busy.columns:
        named = named.withColumnRenamed("run", "_run")
        same = same & (run == F.col("_run"))
    first = F.shiftleft(run_of(F.col("slice")), RUN_BITS)
    return sliced.join(named, same, "left").select(
        *[c for c in sliced.columns if c != "slice"],
        F.when(F.col("_found"), F.col("slice")).otherwise(first).alias("slice"),
    )


def with_slices(rows: DataFrame, policy: Policy = DEFAULT_POLICY, run: Column | int = 0) -> DataFrame:
    """Adds each row's arrival ``slice`` and the numbers that the fold reads.

    ``run`` numbers stretches of rows that are folded one after the other, as
    micro-batches are; slices of a later run are higher.
    """
    number = F.floor(F.col("arrival_us") / F.lit(policy.gate_slice_seconds * 1_000_000))
    run = F.lit(run) if isinstance(run, int) else run
    return (
        rows.withColumn("arrival_us", F.unix_micros("arrival_ts"))
        .withColumn("t", F.unix_seconds("event_ts"))
        .withColumn("slice", (run.cast("long") * (1 << RUN_BITS) + number).cast("long"))
    )


def run_of(slice_number: Column) -> Column:
    """The run that a slice belongs to."""
    return F.shiftright(slice_number, RUN_BITS)


def _sorted_by_slice(df: DataFrame) -> DataFrame:
    return df.repartition("card", "slice").sortWithinPartitions("card", "slice", *ARRIVAL_ORDER)


def _summarise(policy: Policy, live: bool):
    step = policy.max_forward_step_seconds
    ttl = policy.card_ttl_seconds if live else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        cur = None  # (card, slice)
        part = 0  # of the slice's summaries
        state = None  # [transfer, rows, first t, first arrival, last t]

        def flush():
            card, sl = cur
            g, n, first_t, first_arr, last_t = state
            out.append(
                (card, sl, part, n, first_t, first_arr, last_t, list(g.starts), list(g.consts), list(g.vals))
            )

        for pdf in batches:
            cards = pdf["card"].tolist()
            slices = pdf["slice"].tolist()
            ts = pdf["t"].tolist()
            arr = pdf["arrival_us"].tolist()
            for i in range(len(ts)):
                key = (cards[i], slices[i])
                t = ts[i]
                if key != cur or len(state[0].starts) > MOST_PIECES:
                    if cur is not None:
                        flush()
                    part = part + 1 if key == cur else 0
                    cur = key
                    state = [Transfer(), 0, t, arr[i], t]
                elif ttl is not None and arr[i] > (state[4] + ttl) * 1_000_000:
                    # Idle past the time-to-live: the clock restarts here,
                    # whatever it was when the slice began.
                    state[0] = Transfer.constant(t)
                state[0] = state[0].then_step(t, step)
                state[1] += 1
                state[4] = t
                if len(out) >= 4096:
                    yield _summary_frame(out)
                    out = []
        if cur is not None:
            flush()
        if out:
            yield _summary_frame(out)

    return run


SUMMARY_SCHEMA = (
    "card string, slice bigint, part bigint, n bigint, first_t bigint, first_arrival_us bigint, "
    "last_t bigint, starts array<bigint>, consts array<boolean>, vals array<bigint>"
)


def _summary_frame(rows) -> pd.DataFrame:
    return pd.DataFrame(
        rows,
        columns=[
            "card",
            "slice",
            "part",
            "n",
            "first_t",
            "first_arrival_us",
            "last_t",
            "starts",
            "consts",
            "vals",
        ],
    )


def follow(
    summaries: Iterable[tuple], clock: int | None, last_t: int | None, ttl: int | None
) -> Iterator[tuple[int, int, int]]:
    """Clock before and after each of a card's summaries (first_t,
    first_arrival_us, last_t, starts, consts, vals), and its last event time."""
    for first_t, first_arrival, last, starts, consts, vals in summaries:
        fresh = clock is None or (ttl is not None and first_arrival > (last_t + ttl) * 1_000_000)
        before = first_t if fresh else clock
        clock, last_t = Transfer(list(starts), list(consts), list(vals))(before), last
        yield before, clock, last_t


FOLLOWED = ["first_t", "first_arrival_us", "last_t", "starts", "consts", "vals"]


def _chain(ttl: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        card, clock, last_t = None, None, None
        for pdf in batches:
            entering = np.empty(len(pdf), dtype=np.int64)
            rows = zip(pdf["card"].tolist(), *(pdf[name].tolist() for name in FOLLOWED))
            for i, (name, *summary) in enumerate(rows):
                if name != card:
                    card, clock, last_t = name, None, None
                entering[i], clock, last_t = next(follow([summary], clock, last_t, ttl))
            yield pdf.assign(clock_in=entering).loc[pdf["part"] == 0, ["card", "slice", "clock_in"]]

    return run


def _replay(policy: Policy, live: bool):
    step = policy.max_forward_step_seconds
    ttl = policy.card_ttl_seconds if live else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur, clock, last_t, entering = None, 0, 0, {}
        for batch in batches:
            clocks, payments = [], batch.column("clock_in").is_null()
            names = ("card", "slice", "t", "arrival_us", "clock_in")
            for card, number, t, arrival, clock_in in zip(*(batch.column(n).to_pylist() for n in names)):
                if clock_in is not None:
                    entering = {(card, number): clock_in}
                    continue
                if (card, number) != cur:
                    cur = (card, number)
                    clock = _step(entering.get(cur, t), t, step)
                elif ttl is not None and arrival > (last_t + ttl) * 1_000_000:
                    clock = t
                else:
                    clock = _step(clock, t, step)
                last_t = t
                clocks.append(clock)
            yield batch.filter(payments).append_column("clock", pa.array(clocks, pa.int64()))

    return run


def seed_summaries(seed: DataFrame) -> DataFrame:
    """Clocks from earlier rows, as summaries of a slice before all others."""
    one = lambda value: F.array(F.lit(value))
    return seed.select(
        "card",
        F.lit(_NEG).alias("slice"),
        F.lit(0).cast("long").alias("part"),
        F.lit(0).cast("long").alias("n"),
        F.col("clock").alias("first_t"),
        F.lit(_NEG).alias("first_arrival_us"),
        "last_t",
        one(_NEG).alias("starts"),
        one(True).alias("consts"),
        F.array("clock").alias("vals"),
    )


def summarise(sliced: DataFrame, policy: Policy = DEFAULT_POLICY, live: bool = False) -> DataFrame:
    """One small row per card and slice (more for very disordered ones): the
    clock that it leaves for any clock that it finds."""
    return _sorted_by_slice(sliced.select(*FOLDED)).mapInPandas(_summarise(policy, live), SUMMARY_SCHEMA)


def replay(
    sliced: DataFrame, entering: DataFrame, policy: Policy = DEFAULT_POLICY, live: bool = False
) -> DataFrame:
    """``sliced`` with clock_ts, lag_seconds and too_late, from the clock
    entering each card's slice (card, slice, clock_in). A slice without one
    begins with a fresh clock.

    The clocks travel as rows that sort before their slice's payments. A join
    would not do: Spark may cut its partitions anew, and with them the slices.
    """
    none = F.lit(None).cast("long").alias("clock_in")
    rows = sliced.select("*", none).unionByName(entering.select("card", "slice", "clock_in"), True)
    names = [n for n in sliced.columns if n not in ("arrival_us", "t", "slice")]
    schema = rows.schema.add("clock", "long")
    lag = F.col("clock") - F.col("t")
    return _sorted_by_slice(rows).mapInArrow(_replay(policy, live), schema).select(
        *names,
        F.timestamp_seconds("clock").alias("clock_ts"),
        lag.alias("lag_seconds"),
        (lag > F.lit(policy.too_late_limit_seconds)).alias("too_late"),
    )


def judge(
    valid: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    live: bool = False,
    seed: DataFrame | None = None,
) -> DataFrame:
    """``valid`` with clock, lag and verdict of every row.

    ``seed`` (card, clock, last_t in epoch seconds) holds the clocks that
    earlier rows left and the event time of each card's last one.

    Bounded mode (``live=False``) never forgets a card. Live mode forgets a
    card when a row arrives later than the previous row's event time plus
    ``policy.card_ttl_seconds``.
    """
    rows = with_slices(valid, policy)
    if seed is None:
        busy = materialize(busy_cards(valid, policy), "busy-cards")
        rows = whole_if_quiet(rows, busy)
        sliced = rows.join(busy, F.xxhash64("card") == busy["busy"], "left_semi")
        summaries = summarise(sliced, policy, live)
    else:
        summaries = summarise(rows, policy, live).unionByName(seed_summaries(seed))
    entering = (
        summaries.repartition("card")
        .sortWithinPartitions("card", "slice", "part")
        .mapInPandas(
            _chain(policy.card_ttl_seconds if live else None),
            "card string, slice bigint, clock_in bigint",
        )
    )
    return replay(rows, entering, policy, live)


VERDICT_COLUMNS = ["partition", "offset", "card", "clock_ts", "lag_seconds", "too_late"]


def card_clock(
    valid: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    live: bool = False,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Clock, lag and verdict of every valid row, without its other columns;
    see :func:`judge`."""
    needed = valid.select("partition", "offset", "card", "arrival_ts", "event_ts")
    return judge(needed, policy, live, seed).select(*VERDICT_COLUMNS)


def too_late_events(judged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows rejected by the gate, with the exact reason text."""
    return judged.filter("too_late").select(
        "partition",
        "offset",
        "card",
        "event_id",
        "lag_seconds",
        formats.too_late_reason(
            F.col("lag_seconds"), policy.window_seconds, policy.allowed_lateness_seconds
        ).alias("reason"),
    )


def clock_snapshot(judged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Final gate state per card: clock and expiry after its last-arrived row.

    Seeds a live stream that continues from a bounded backfill. A plain
    aggregate with map-side partial results, so a hot card costs nothing
    extra.
    """
    last = F.max_by(
        F.struct("clock_ts", "event_ts"),
        F.struct("arrival_ts", "partition", "offset"),
    )
    return (
        judged.groupBy("card")
        .agg(
            last.alias("last"),
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_if("too_late").alias("too_late_rows"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
        .select(
            "card",
            F.col("last.clock_ts").alias("clock_ts"),
            (F.col("last.event_ts") + F.make_interval(secs=F.lit(policy.card_ttl_seconds))).alias(
                "expires_at"
            ),
            "valid_rows",
            "too_late_rows",
            "max_lag_seconds",
        )
    )
