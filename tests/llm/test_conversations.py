"""Conversation repair against a search over all edits, on small conversations made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from moodflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at int, digest string, audit string"
SPACE = "\x20\x09\x0A\x0B\x0C\x0D"


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and edits by searching all edits in order of (cost, edits) over (turns read, role before)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, before = heapq.heappop(queue)
        if at == len(turns) and before in ("", "a"):
            return cost, edits
        if (at, before) in seen:
            continue
        seen.add((at, before))
        wanted = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
        heapq.heappush(queue, (cost + 2, edits + "I", at, wanted[-1]))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, before))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, wanted[-1]))
                if initial and initial in wanted:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, initial))


def expected(rows) -> dict:
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            solid = text.strip(SPACE)
            faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
            seen.add((role, text))
        numbers = {t[1] for t in turns if t[0]}
        pairs = zip(turns, turns[1:])
        cost, audit = _cheapest([(t[2][:1], f) for t, f in zip(turns, faults)])
        lines, left, after = [], iter(turns), "user"
        for edit in audit:
            row = next(left) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                role = row[2] if edit == "K" else after
                after = "assistant" if role[0] == "u" else "user"
                lines.append(f"{role}:{row[3]}")
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                     sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())
    return out


def _conversations(n: int, longest: int) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            if rng.random() < 0.9:
                role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User"])
                text = rng.choice(["Yes.", "What?", "cut off", "cut off \n", "é!\t", "", " \n", None]) if rng.random() < 0.5 else f"Answer {rng.random()}."
                rows += [(conv or None, turn if rng.random() < 0.95 else None, role, text, 1, "x", "y")] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("block", [3, 4096])
def test_repair_is_the_cheapest_and_first(spark, block):
    """Blocks of three turns spread a conversation over many pieces."""
    rows = _conversations(150, 9) + [(1000, t, "user" if t % 3 else "assistant", f"{t % 700}.", 1, "", "") for t in range(1200)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plan = conversations.repair_plan(turns, block).cache()
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(turns, plan).collect()}
    assert {r[0]: (*r[1:], digests[r[0]]) for r in plan.collect()} == expected(rows)


def test_repaired_turns_are_legal(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", 1, "", ""), (1, 1, "user", "Are you there?", 1, "", ""), (1, 2, "assistant", "", 1, "", "")], SCHEMA)
    plan = conversations.repair_plan(turns)
    assert [tuple(r) for r in conversations.repaired_turns(turns, plan).orderBy("position").collect()] == [
        (1, 0, "K", "user", "Hello."), (1, 1, "R", "assistant", "Are you there?")]
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_plan(none).count() == 0 and conversations.repaired_turns(none, conversations.repair_plan(none)).count() == 0
