"""Repair the structure of conversations at the least cost.

A conversation should be an optional system turn and then user and assistant turns in turn. Turns are kept, given
another role or deleted, and empty turns are inserted. The cheapest edits are found by parsing: the grammar's symbols
are pairs of the first and the last role of a span of turns ("su" begins with a system turn and ends with a user turn), a span's cell
holds for each symbol the least (cost, edits), and a rule joins neighbouring spans where the last role of one may stand before
the first role of the other. Insertions belong to the turn they precede.

What a span contributes depends on nothing but its two outer roles, so every split of a span gives the same cell, and
one split each is enough. Spans are joined by length: 1, 2, 4 and more turns. Blocks of turns are
parsed apart, so a conversation of any length is spread over the cluster. Only facts about turns are sorted and parsed; texts
are read again where the repaired turns are wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from moodflow.llm.tables import stored

#: Initials of roles that may follow each other.
LEGAL = frozenset({"su", "ua", "au"})
#: Symbols of a whole conversation in order.
COMPLETE = ("", "ua", "sa")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns that are parsed in one piece.
BLOCK = 4096

Cell = dict[str, tuple[int, str]]
#: Edit, role and text of a repaired turn.
Turn = tuple[str, str, str]

ORDER = ("turn", "role", "beginning", "digest")
SPANS = "conv_id string, block long, first string, last string, low long, high long, turns long, " \
        "blank long, duplicate long, truncated long, illegal long, symbols array<string>, costs array<long>, edits array<string>"
PLAN = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            if not a or not b:
                symbol = a + b
            elif a[1] + b[0] in LEGAL:
                symbol = a[0] + b[1]
            else:
                continue
            cost = cost_a + cost_b
            best = out.get(symbol)
            if best is None or cost < best[0]:
                out[symbol] = cost, edits_a + edits_b
            elif cost == best[0]:
                out[symbol] = cost, min(best[1], edits_a + edits_b)
    return out


def with_insertions(cell: Cell) -> Cell:
    """The cell after any number of insertions ahead of the span, as far as they pay."""
    one = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while True:
        more = joined(one, cell)
        better = {s: min(cell.get(s, more.get(s)), more.get(s, cell.get(s))) for s in {*cell, *more}}
        if better == cell:
            return cell
        cell = better


@lru_cache(1000)
def turn_cell(role: str, fault: str | None) -> Cell:
    """What may become of one turn; a blank or repeated one has to go."""
    cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        cell |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if role in ("s", "u", "a"):
            cell[role * 2] = (KEEP + extra, "K")
    return with_insertions(cell)


def end_cell() -> Cell:
    return with_insertions({"": (0, "")})


def _facts(turns: DataFrame, *more: str) -> DataFrame:
    """What parsing needs to know of each turn, and the fields that order turns; the text only if ``more`` names it."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    solid = F.rtrim(text, F.lit(" \t\n\v\f\r"))
    return turns.select(
        F.col("conv_id").cast("string"), F.col("turn").cast("long"), role.alias("role"), F.left(text, F.lit(64)).alias("beginning"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.when(solid == "", "blank").when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        *[text.alias(c) for c in more])


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    rows = (row for b in batches for at in range(0, b.num_rows, 1000) for row in b.slice(at, 1000).to_pylist())
    return groupby(rows, key=lambda r: tuple(r[k] for k in keys))


def _add(spans: list[tuple[int, Cell]], size: int, cell: Cell) -> None:
    """Append a span, and join the last spans as long as the one before is no longer than the one after."""
    while spans and spans[-1][0] <= size:
        before, left = spans.pop()
        size, cell = before + size, joined(left, cell)
    spans.append((size, cell))


def _whole(spans: list[tuple[int, Cell]]) -> Cell:
    cell = spans[-1][1]
    for _, left in reversed(spans[:-1]):
        cell = joined(left, cell)
    return cell


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each conversation's turns within a block: their cell, their faults, and what the neighbouring blocks need to know."""
    schema = pa.schema([("conv_id", pa.string()), ("block", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                        *[(c, pa.int64()) for c in ("low", "high", "turns", "blank", "duplicate", "truncated", "illegal")],
                        ("symbols", pa.list_(pa.string())), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
    out: list[dict] = []
    for (block, conv), rows in _runs(batches, "block", "conv_id"):
        span = {"conv_id": conv, "block": block, "first": None, "last": None, "low": None, "high": None,
                "turns": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        spans: list[tuple[int, Cell]] = []
        for row in rows:
            initial, fault, turn = row["role"][:1], row["fault"], row["turn"]
            if fault:
                span[fault] += 1
            if span["first"] is None:
                span["first"] = initial
            elif span["last"] + initial not in LEGAL:
                span["illegal"] += 1
            span["last"] = initial
            if turn is not None and turn != span["high"]:
                span["low"] = turn if span["low"] is None else span["low"]
                span["high"] = turn
                span["turns"] += 1
            _add(spans, 1, turn_cell(initial, fault))
        cell = _whole(spans)
        out.append(span | {"symbols": list(cell), "costs": [c for c, _ in cell.values()], "edits": [e for _, e in cell.values()]})
        if len(out) == 1000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole conversation's faults and cheapest edits, from its blocks in order."""
    names = ("blank", "duplicate", "truncated", "illegal")
    schema = pa.schema([("conv_id", pa.string()), ("gaps", pa.int64()), *[(n, pa.int64()) for n in names], ("cost", pa.int64()), ("audit", pa.string())])
    out: list[dict] = []
    for (conv,), blocks in _runs(batches, "conv_id"):
        total = dict.fromkeys((*names, "turns"), 0)
        spans: list[tuple[int, Cell]] = []
        last = low = high = None
        for b in blocks:
            for n in total:
                total[n] += b[n]
            if last is not None and last + b["first"] not in LEGAL:
                total["illegal"] += 1
            if b["low"] is not None:
                total["turns"] -= b["low"] == high
                low, high = b["low"] if low is None else low, b["high"]
            last = b["last"]
            _add(spans, 1, {s: (c, e) for s, c, e in zip(b["symbols"], b["costs"], b["edits"])})
        whole = joined(_whole(spans), end_cell())
        cost, audit = min(whole[s] for s in COMPLETE if s in whole)
        gaps = 0 if low is None else high - low + 1 - total.pop("turns")
        out.append({"conv_id": conv, "gaps": gaps, **{n: total[n] for n in names}, "cost": cost, "audit": audit})
        if len(out) == 1000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_plan(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """The faults of each conversation, and the cheapest edits that give it a legal structure.

    ``turns`` has conv_id, turn, role and text. Turns count in the order of turn (nulls first), role and text (its first 64 characters, then
    its digest). A null role or text counts as one space. Returns, per conv_id: gaps (turn numbers that are missing), the number of turns
    whose first fault is blank, duplicate (equal to an earlier one) or truncated (no ``.``, ``!`` or ``?`` at its end), illegal (neighbouring roles
    that may not follow each other), cost and audit, the edits in order: K keeps a turn, R changes its role, D deletes it, I inserts an
    empty one. Of equally cheap edits the first in ASCII order count. Rows without a conv_id are one conversation. No rows give no rows.
    """
    id_type = turns.schema["conv_id"].dataType
    facts = stored(_facts(turns), "conversations").repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", *ORDER)
    facts = stored(facts.withColumn("at", F.monotonically_increasing_id()), "conversations")
    first = facts.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") == "blank") | F.col("new"), F.col("fault")).otherwise("duplicate")
    spans = facts.join(first, "at", "left").select("conv_id", "turn", "role", "at", fault.alias("fault"), F.floor(F.col("at") / block).cast("long").alias("block"))
    parsed = spans.repartition("block").sortWithinPartitions("block", "at").mapInArrow(_parse_blocks, SPANS)
    plan = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, PLAN)
    return stored(plan.withColumn("conv_id", F.col("conv_id").cast(id_type)), "conversations")


def _replayed(turns: DataFrame, plan: DataFrame, run: Callable[[Iterator[tuple[str, Iterator[Turn]]]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``run`` to the repaired turns of each conversation, which are read one after the other."""
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)

    def repaired(rows: Iterator[dict]) -> Iterator[Turn]:
        after = "user"
        for edit in next(rows)["text"]:
            row = next(rows) if edit != "I" else {"text": ""}
            if edit != "D":
                role = row["role"] if edit == "K" else after
                after = "assistant" if role[0] == "u" else "user"
                yield edit, role, row["text"]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = run((conv, repaired(rows)) for (conv,), rows in _runs(batches, "conv_id"))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    edits = plan.select(F.col("conv_id").cast("string"), F.lit(0).alias("kind"), F.col("audit").alias("text"))
    rows = _facts(turns, "text").withColumn("kind", F.lit(1)).unionByName(edits, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "role", "text")
    return rows.mapInArrow(per_batch, schema).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan``: conv_id, position (from 0), edit (K, R or I), role and text."""
    def run(conversations: Iterator[tuple[str, Iterator[Turn]]]) -> Iterator[dict]:
        for conv, repaired in conversations:
            for i, (edit, role, text) in enumerate(repaired):
                yield {"conv_id": conv, "position": i, "edit": edit, "role": role, "text": text}

    return _replayed(turns, plan, run, "conv_id string, position long, edit string, role string, text string")


def transcript_digests(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as a line ``role:text`` for each turn: conv_id and sha256."""
    def run(conversations: Iterator[tuple[str, Iterator[Turn]]]) -> Iterator[dict]:
        for conv, repaired in conversations:
            digest = sha256()
            for i, (_, role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield {"conv_id": conv, "sha256": digest.hexdigest()}

    return _replayed(turns, plan, run, "conv_id string, sha256 string")
