"""Repair of the structure of conversations: blank, repeated and cut-off turns,
and roles that don't alternate.

A sound conversation is empty, or begins with at most one system turn and goes
on in pairs of a user and an assistant turn. Turns stream past sorted by
conversation and turn; a small table of costs, one per state of that pattern,
moves on with each turn from batch to batch, and leaves back pointers of four
bytes. At a conversation's end they lead back through its cheapest edits. What
is remembered of a giant conversation goes to a temporary file, so memory
stays flat.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from tempfile import TemporaryFile
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
# Costs of the edits, and of each turn that stays cut off.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# States: nothing yet, after the system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # the turn to add or rename in each state
ROLES = ("", "system", "user", "assistant")
KEEPS = {(START, "s"), (START, "u"), (SYSTEM, "u"), (USER, "a"), (ASSISTANT, "u")}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ENDS = ((START, 0), (ASSISTANT, 0), (USER, 1), (SYSTEM, 2))  # turns to add at the end
EDITS = "DKR"  # delete, keep, rename; "I" inserts
# Size from which remembered items go to the file.
KEPT_BYTES = 8_000_000
NO_STATE = 1 << 40


class Spool:
    """Items in order, readable from both ends; the older ones in a file."""

    def __init__(self) -> None:
        self._new: list[Any] = []
        self._size = 0
        self._starts: list[int] = []
        self._file = None

    def add(self, item: Any, size: int) -> None:
        self._new.append(item)
        self._size += size
        if self._size > KEPT_BYTES:
            self._file = self._file or TemporaryFile()
            self._starts.append(self._file.seek(0, 2))
            pickle.dump(self._new, self._file)
            self._new, self._size = [], 0

    def _stored(self, start: int) -> list[Any]:
        self._file.seek(start)
        return pickle.load(self._file)

    def __iter__(self) -> Iterator[Any]:
        return chain(chain.from_iterable(map(self._stored, self._starts)), self._new)

    def __reversed__(self) -> Iterator[Any]:
        older = (reversed(self._stored(start)) for start in reversed(self._starts))
        return chain(reversed(self._new), chain.from_iterable(older))


@lru_cache(maxsize=1 << 16)
def _step(costs: tuple, order: tuple, initial: str, fault: str | None) -> tuple:
    """Move the table of costs over one turn.

    ``costs`` are those of the cheapest edits that lead to each state, and
    ``order`` tells which state's edits spell the smaller text. Returns what
    all costs rose by, the new costs and order, and for each state a back
    pointer: the state before, the turns inserted, and the edit.
    """
    best: list[tuple | None] = [None] * 4
    for before, cost in enumerate(costs):
        if cost >= NO_STATE:
            continue
        found = [(before, cost + DELETE, 0, "D")]
        if fault not in ("blank", "duplicate"):
            at, cost = before, cost + CUT_OFF * (fault == "truncated")
            for inserted in range(3):
                if (at, initial) in KEEPS:
                    found.append((STATE_OF[initial], cost, inserted, "K"))
                found.append((FOLLOWS[at], cost + RENAME, inserted, "R"))
                at, cost = FOLLOWS[at], cost + INSERT
        for state, cost_here, inserted, edit in found:
            pointer = before | inserted << 2 | EDITS.index(edit) << 4
            option = (cost_here, order[before], "I" * inserted + edit, pointer)
            best[state] = min(option, best[state] or option)
    spelled = sorted(b[1:3] for b in best if b)
    low = min(b[0] for b in best if b)
    return (
        low,
        tuple(b[0] - low if b else NO_STATE for b in best),
        tuple(spelled.index(b[1:3]) if b else 0 for b in best),
        bytes(b[3] if b else 0 for b in best),
    )


class Conversation:
    """One conversation's turns, read in order, and its cheapest repair."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = 0
        self._first = self._last = None
        self._distinct = 0
        self._initial = None
        self._turns, self._pointers = Spool(), Spool()
        self._paid, self._costs, self._order = 0, (0, NO_STATE, NO_STATE, NO_STATE), (0, 0, 0, 0)

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if seen else None
        if fault is None and said[-1] not in ENDINGS:
            fault = "truncated"
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self._initial is not None and self._initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self._initial = initial
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last = turn
            self._distinct += 1
        paid, self._costs, self._order, pointers = _step(self._costs, self._order, initial, fault)
        self._paid += paid
        self._pointers.add(pointers, 8)
        self._turns.add((turn, role, text), 100 + len(role) + 4 * len(text))

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return 0 if self._first is None else self._last - self._first + 1 - self._distinct

    def _end(self) -> tuple[int, int, int, int]:
        return min((self._costs[s] + INSERT * more, self._order[s], s, more) for s, more in ENDS)

    @property
    def cost(self) -> int:
        return self._paid + self._end()[0]

    def edits(self) -> Iterator[tuple[str, int | None, str, str]]:
        """Edits in order, each with the turn, role and text that it leaves."""
        *_, state, missing = self._end()
        chosen = Spool()
        for pointers in reversed(self._pointers):
            chosen.add(pointers[state], 8)
            state = pointers[state] & 3
        for (turn, role, text), pointer in zip(self._turns, reversed(chosen)):
            for _ in range(pointer >> 2 & 3):
                state = FOLLOWS[state]
                yield "I", None, ROLES[state], ""
            edit = EDITS[pointer >> 4]
            if edit == "R":
                role = ROLES[FOLLOWS[state]]
            if edit != "D":
                state = STATE_OF[role[0]]
            yield edit, turn, role, text
        for _ in range(missing):
            state = FOLLOWS[state]
            yield "I", None, ROLES[state], ""


REPAIRED = {"place": "bigint", "edit": "string", "turn": "bigint", "role": "string", "text": "string"}
REPORT = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "bigint")
REPORT |= {"audit": "string", "repaired_sha256": "string"}
ARROW = {"bigint": pa.int64(), "string": pa.string()}
# Rows and characters of one batch of results.
BATCH_ROWS, BATCH_CHARS = 5_000, 4_000_000


def _repaired(conversation: Conversation) -> Iterator[tuple]:
    place = 0
    for edit, turn, role, text in conversation.edits():
        if edit != "D":
            yield place, edit, turn, role, text
            place += 1


def _reported(conversation: Conversation) -> Iterator[tuple]:
    digest, audit, mark = hashlib.sha256(), [], b""
    for edit, _, role, text in conversation.edits():
        audit.append(edit)
        if edit != "D":
            digest.update(mark + f"{role}:{text}".encode())
            mark = b"\n"
    counts = (conversation.gaps, *conversation.faults.values(), conversation.illegal, conversation.cost)
    yield *counts, "".join(audit), digest.hexdigest()


def _streamed(
    turns: DataFrame,
    columns: tuple[str, str, str, str],
    result: Callable[[Conversation], Iterator[tuple]],
    fields: dict[str, str],
) -> DataFrame:
    """The rows that ``result`` gives for every conversation, after its id."""
    name, turn, role, text = columns
    rows = turns.select(
        F.col(name).alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    # The window needs no shuffle of its own: rows are dealt out once, by id.
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (
        rows.repartition("id")
        .withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "copy")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def lines() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = [batch.schema.field("id").type, *map(ARROW.get, fields.values())]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), kinds)), names=["id", *fields])

        found, size = [], 0
        for key, group in groupby(lines(), itemgetter(0)):
            conversation = Conversation()
            for _, turn, role, text, copy in group:
                conversation.add(turn, role, text, copy > 1)
            for row in result(conversation):
                found.append((key, *row))
                size += len(row[-1])
                if len(found) == BATCH_ROWS or size > BATCH_CHARS:
                    yield packed(found)
                    found, size = [], 0
        if found:
            yield packed(found)

    schema = [f"id {rows.schema['id'].dataType.simpleString()}", *(f"{n} {kind}" for n, kind in fields.items())]
    return ordered.mapInArrow(run, ", ".join(schema)).withColumnRenamed("id", name)


def repair(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """The turns of every conversation after its cheapest repair: id column,
    place (from 0), edit (K kept, R renamed, I inserted), turn, role, text.

    Blank turns and repetitions of an earlier role and text go. Keeping a turn
    is free, but a cut-off one costs 1; a new role or an inserted empty turn
    costs 2, a deletion 3. Of equally cheap repairs the one whose edits spell
    the smallest text is taken. Turns are ordered by number, null first, then
    by role and text. A null role or text counts as empty, and so do rows
    without an id as one conversation. A conversation of which nothing stays
    has no rows. Other columns are left out.
    """
    columns = (id_column, turn_column, role_column, text_column)
    return _streamed(turns, columns, _repaired, REPAIRED)


def report(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults and repair of every conversation, one row each: id column, gaps
    (missing turn numbers), blank, duplicate, truncated (turns by their first
    fault), illegal (neighbours whose roles can't follow each other), cost and
    audit (the edits as letters, D for deleted) of :func:`repair`, and
    repaired_sha256, the digest of its lines ``role:text``.
    """
    columns = (id_column, turn_column, role_column, text_column)
    return _streamed(turns, columns, _reported, REPORT)
