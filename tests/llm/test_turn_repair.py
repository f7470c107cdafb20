"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from cardpulse.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")
# Invented turns, some broken on purpose.
SAID = ["Yes.", "No!", "Why?", "cut off", "", " \t", "\xa0", "Well. ", "a.b"]


def plain_report(turns):
    """The same report by trying out every edit of a short conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    faults, earlier = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        said = re.sub("[ \t-\r]+$", "", text)
        if not said:
            faults.append("blank")
        elif (role, text) in earlier:
            faults.append("duplicate")
        else:
            faults.append("" if said[-1] in ".!?" else "truncated")
        earlier.add((role, text))

    @lru_cache(None)
    def best(i, roles):
        """Cheapest edits of the turns from i on, after roles (as initials)."""
        found = []
        if i == len(turns) and SOUND.fullmatch(roles):
            found.append((0, "", ()))
        if len(roles) < 2 * len(turns) + 3:
            for role in ("user", "assistant"):
                if alive(roles + role[0]):
                    cost, audit, rest = best(i, roles + role[0])
                    found.append((cost + 2, "I" + audit, (role + ":", *rest)))
        if i < len(turns):
            _, own, text = turns[i]
            cost, audit, rest = best(i + 1, roles)
            found.append((cost + 3, "D" + audit, rest))
            if faults[i] in ("", "truncated"):
                for edit, role, price in (("K", own, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if role and alive(roles + role[0]):
                        cost, audit, rest = best(i + 1, roles + role[0])
                        line = f"{role}:{text or ''}"
                        found.append((cost + price + (faults[i] != ""), edit + audit, (line, *rest)))
        return min(found) if found else (10**6, "", ())

    def alive(roles):
        return any(SOUND.fullmatch(roles + more) for more in ("", "a", "ua"))

    cost, audit, lines = best(0, "")
    numbers = [t[0] for t in turns if t[0] is not None]
    initials = [(t[1] or "")[:1] for t in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def invented(rng, conversations):
    rows = []
    for i in range(conversations):
        for turn in range(rng.randrange(1, 7)):
            number = rng.choice([turn, turn, turn, turn + 1, None])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((i, number, role, rng.choice([*SAID, f"Turn {turn}.", None]), "spare"))
    return rows


SCHEMA = "conv_id long, turn long, role string, text string, id string"


def test_cheapest_repair(spark):
    rows = invented(random.Random(5), 400)
    by_id = defaultdict(list)
    for i, *turn, _ in rows:
        by_id[i].append(tuple(turn))
    got = turn_repair.report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {i: plain_report(t) for i, t in by_id.items()}
    assert len(got) == len(by_id)


def test_repaired_turns_spell_the_reported_digest(spark):
    turns = spark.createDataFrame(invented(random.Random(6), 200), SCHEMA)
    lines = defaultdict(list)
    for r in sorted(turn_repair.repair(turns).collect(), key=lambda r: (r["conv_id"], r["place"])):
        assert r["place"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for r in turn_repair.report(turns).collect():
        said = "\n".join(lines[r["conv_id"]])
        assert r["repaired_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_giant_conversation_is_spilled(monkeypatch):
    rng = random.Random(7)
    turns = [(i, rng.choice(["user", "assistant"]), rng.choice(SAID) + str(i % 50), False) for i in range(3000)]

    def edits():
        conversation = turn_repair.Conversation()
        for turn in turns:
            conversation.add(*turn)
        return conversation.cost, list(conversation.edits()), conversation._turns._starts

    cost, in_memory, starts = edits()
    assert not starts
    monkeypatch.setattr(turn_repair, "KEPT_BYTES", 5_000)
    spilled_cost, spilled, starts = edits()
    assert len(starts) > 10 and (cost, in_memory) == (spilled_cost, spilled)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair(none).isEmpty() and turn_repair.report(none).isEmpty()
