"""Find personal data and credentials by patterns and by bootstrapping from what they find.

E-mail addresses, IP addresses, card and phone numbers have formats of their own. Other
identifiers (customer numbers, passwords, tokens) are known only by the company they
keep. They are learned in rounds: values already known to be private score the patterns that they stand in, patterns that mostly hold private
values pass their score on to the other values they hold, and these in turn score further patterns. A pattern is a cue (``phone:``, ``password=``), or
one to three words before a value (``my number is _``) or after it. Values that end up with a high score are marked wherever they stand.

Words beside a value say less than a cue. They count only if they stand beside private values far more often than
chance would have it, given how many of all candidates are private.

Each text is scanned once. What later rounds work on is a table of patterns and
values, a small part of the corpus; it is scored with joins and aggregations.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored, texts

BASE_KINDS = ("email", "ip", "card", "phone")
#: Found by format or learned from cues, after the base kinds.
KINDS = (*BASE_KINDS, "secret")
#: Cues that credentials are known to follow, as first patterns.
SEED_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ROUNDS = 3
#: Share of private values from which on a pattern is trusted, and the score from which on a value is.
TRUST = 0.6
#: Added to the number of values of a cue, and of the words beside a value, so that a few values prove little.
DOUBT, MORE_DOUBT = 1, 3
#: Standard errors by which the share of private values beside some words has to exceed the usual one.
SIGMAS = 4
#: Learned values have at least so many characters.
MIN_LENGTH = 6
#: They hold a digit or, after a cue, a capital letter inside.
UNLIKE_WORDS = "[0-9]|[a-z].*[A-Z]"
#: Words on each side, and the characters that are searched for them.
WORDS, REACH = 3, 80
#: Parts that the values of one pattern, and the places of one value, are dealt to.
PARTS = 16

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"\bAKIA[0-9A-Z]{16}\b")
#: A word and a delimiter, then a value that may be quoted.
_CUE = re.compile(r"(?<![^\W_])(\w{2,40}) {0,2}[:=]{1,2} {0,2}[\"']?([^\s\"',;]{2,})")
_WORD = re.compile(r"\w+")
_TOKEN = re.compile(r"[^\s\"',;=:]+")


def _luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ is looked at once, and the characters before it once, so that long runs cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) by kind, then start."""
    out = [("email", *x) for x in emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def beside(text: str, start: int, end: int) -> tuple[str | None, str | None]:
    """Up to three words before and after a value, in lower case; words cut off by the reach are left out."""
    left, right = text[max(0, start - REACH) : start], text[end : end + REACH]
    before = [m[0] for m in _WORD.finditer(left) if m.start() or start <= REACH][-WORDS:]
    after = [m[0] for m in _WORD.finditer(right) if m.end() < REACH][:WORDS]
    return " ".join(before).lower() or None, " ".join(after).lower() or None


def mentions(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str | None, str | None, str, int, int, str | None, str | None]]:
    """Known kind, cue, value, start, end and the words before and after of everything that learning may use."""
    taken: list[tuple[int, int, str]] = []  # disjoint and in order
    for kind, start, end in sorted(base, key=lambda x: x[1:]):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]), taken[-1][2])
        else:
            taken.append((start, end, kind))

    def known(start: int, end: int) -> tuple[int, int, str] | None:
        i = bisect_left(taken, (end,)) - 1
        return taken[i] if i >= 0 and taken[i][1] > start else None

    out, cued = [], set()
    for m in _CUE.finditer(text) if ":" in text or "=" in text else ():
        start, end = m.span(2)
        if inside := known(start, end):
            start, end = inside[:2]
        else:
            end = start + len(m[2].rstrip(".!?)"))
        if end > start:
            cued.add(start)
            out.append((inside[2] if inside else None, m[1].lower(), text[start:end], start, end))
    for m in _KEY.finditer(text) if "AKIA" in text else ():
        cued.add(m.start())
        out.append(("secret", None, m[0], *m.span()))
    out += [(kind, None, text[start:end], start, end) for start, end, kind in taken if start not in cued]
    if any(c in text for c in "0123456789"):
        done = 0
        for digit in re.finditer("[0-9]", text):
            if digit.start() < done:
                continue
            start = digit.start()
            while start > done and not text[start - 1].isspace() and text[start - 1] not in "\"',;=:":
                start -= 1
            done = _TOKEN.match(text, digit.start()).end()
            value = text[start:done].rstrip(".!?)")
            if len(value) >= MIN_LENGTH and start not in cued and not known(start, done):
                out.append((None, None, value, start, start + len(value)))
    return [(*x, *beside(text, *x[3:])) for x in out]


def _dealt(many: DataFrame, one: DataFrame, key: str, by: str) -> DataFrame:
    """Join ``many`` with the only row of ``one`` for their key; the rows of a frequent key are dealt to several tasks."""
    copies = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return many.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")).join(copies, [key, "_part"]).drop("_part")


def _patterns() -> Column:
    """The cue and the words beside a value, with a gap for the value."""
    before = [F.concat(F.substring_index("before", " ", -n), F.lit(" _")) for n in range(1, WORDS + 1)]
    after = [F.concat(F.lit("_ "), F.substring_index("after", " ", n)) for n in range(1, WORDS + 1)]
    return F.array_compact(F.array_distinct(F.array(F.concat("cue", F.lit(":")), *before, *after)))


def _learn(found: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of the values that patterns show to be private."""
    cue, seed = F.col("pattern").endswith(":"), F.col("pattern").isin(*[f"{c}:" for c in SEED_CUES])
    every = stored(found.select("value", "kind", F.explode(_patterns()).alias("pattern")).groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "personal_data")
    usual = every.where(~cue).agg(F.avg(F.col("kind").isNotNull().cast("double"))).first()[0] or 0.0
    doubt = F.when(cue, DOUBT).otherwise(MORE_DOUBT)
    # Patterns of so few values that they can never be trusted, which most are, take no part in the rounds.
    sizes = every.groupBy("pattern").agg(F.count("*").alias("n")).where(seed | (F.col("n") >= TRUST * (F.col("n") + doubt)))
    edges = stored(_dealt(every, sizes, "pattern", "value"), "personal_data")
    seeded = edges.withColumn("kind", F.coalesce("kind", F.when(seed & F.col("value").rlike(UNLIKE_WORDS), "secret")))
    known = seeded.groupBy("value").agg(F.max("kind").alias("kind"), F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("score"), F.max(cue).alias("cued"))
    beyond_chance = F.col("sum") / F.col("n") - usual >= SIGMAS * F.sqrt(usual * (1 - usual) / F.col("n"))
    for _ in range(ROUNDS):
        patterns = edges.select("pattern", "n", "value").join(known, "value").groupBy("pattern", "n").agg(F.sum("score").alias("sum"), F.mode("kind", deterministic=True).alias("pattern_kind"))
        trusted = patterns.withColumn("trust", F.col("sum") / (F.col("n") + doubt)).where((F.col("trust") >= TRUST) & (cue | beyond_chance))
        step = _dealt(edges.select("pattern", "value"), trusted.select("pattern", "trust", "pattern_kind"), "pattern", "value").groupBy("value").agg(
            F.max("trust").alias("trust"), F.max_by("pattern_kind", F.struct("trust", "pattern_kind")).alias("pattern_kind"))
        known = stored(known.join(step, "value", "left").select(
            "value", F.coalesce("kind", "pattern_kind").alias("kind"), F.greatest("score", F.coalesce("trust", F.lit(0.0))).alias("score"), "cued"), "personal_data")
    unlike_words = F.col("value").rlike("[0-9]") | (F.col("cued") & F.col("value").rlike(UNLIKE_WORDS))
    return known.where((F.col("score") >= TRUST) & F.col("kind").isNotNull() & unlike_words & (F.length("value") >= MIN_LENGTH)).select(
        "value", F.col("kind").alias("learned"))


def personal_data(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per text: ``base``, the spans found by format, and ``spans``, these and the learned ones.

    A span is (kind, start, end) in code points, end exclusive, ordered as in ``KINDS``, then by
    start. Null and empty texts have none. Rows that repeat an id, or have none, each give a row of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for b in batches:
            base = [base_spans(t) for t in b.column(1).to_pylist()]
            more = [mentions(t.as_py(), s) for t, s in zip(b.column(1), base)]
            as_structs = lambda rows, *names: [[dict(zip(names, x)) for x in row] for row in rows]
            yield pa.record_batch([pa.array(range(row, row + b.num_rows), pa.int64()), b.column(0), pa.array(as_structs(base, "kind", "start", "end"), span), pa.array(
                as_structs(more, "kind", "cue", "value", "start", "end", "before", "after"), mention)], ["row", "doc_id", "base", "mentions"])
            row += b.num_rows

    fields = lambda *names: [(n, pa.int32() if n in ("start", "end") else pa.string()) for n in names]
    span, mention = pa.list_(pa.struct(fields("kind", "start", "end"))), pa.list_(pa.struct(fields("kind", "cue", "value", "start", "end", "before", "after")))
    source = texts(docs, text, id_col)
    scanned = stored(source.mapInArrow(run, f"""row long, doc_id {source.schema['doc_id'].dataType.simpleString()}, base array<struct<kind:string,start:int,end:int>>,
        mentions array<struct<kind:string,cue:string,value:string,start:int,end:int,before:string,after:string>>"""), "personal_data")
    found = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    known = found.where("kind = 'secret'").select("row", "start", "end", F.lit("secret").alias("learned"))
    learned = _dealt(found.where("kind is null"), _learn(found), "value", "row").select("row", "start", "end", "learned").union(known)
    learned = learned.groupBy("row").agg(
        F.collect_set(F.struct(F.col("learned").alias("kind"), "start", "end")).alias("more"))
    rank = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    ranked = F.transform(F.concat("base", F.coalesce("more", F.array())), lambda x: F.struct(rank(x).alias("r"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return scanned.join(learned, "row", "left").select(
        "doc_id", "base", F.transform(F.sort_array(ranked), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each private span replaced by its kind in brackets; overlapping spans count as one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a: Column, x: Column) -> Column:
        fresh = x["start"] >= a["at"]
        return F.struct(
            F.when(fresh, F.concat(a["out"], F.substr(text, a["at"] + 1, x["start"] - a["at"]), F.lit("["), x["kind"], F.lit("]"))).otherwise(a["out"]).alias("out"),
            F.greatest(a["at"], x["end"]).alias("at"))

    by_start = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("o"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.when(F.size(spans) <= 0, text).otherwise(F.aggregate(by_start, start, step, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1, F.length(text)))))
