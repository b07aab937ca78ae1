"""Feed lines: declared schema, envelope decoding, rejects and replay detection.

A feed line is a JSON object whose members are records ``{"label": L, "text": T}``.
Decoding is done with built-in JSON and array expressions, line by line, so it
needs no shuffle and no Python worker:

1. mark strings and numbers (see :func:`_marked`), then parse the whole line as
   ``map<string,string>``; a member that is not a string keeps its compact JSON text;
2. keep the last member of each repeated outer key, remembering where the key
   first occurred (the record's position in the line);
3. parse each record the same way and check that ``label`` and ``text`` exist
   and are not null.

Bad lines and records are never dropped silently: every one lands in the
rejects output with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.labels import label_class

FEED_SCHEMA = "line_id bigint, feed string, sent_at timestamp, received_at timestamp, value string"

BATCH_MICROS = 5_000_000

RECORD_COLUMNS = ["line_id", "rec_key", "batch_id", "feed", "received_at", "label", "text", "class"]
REJECT_COLUMNS = ["line_id", "rec_key", "batch_id", "reason", "raw"]

# Strict JSON: no single quotes, no NaN or Infinity, no raw control characters.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}
MAP_SCHEMA = "map<string,string>"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read received feed lines with their declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def batch_id(received_at: Column, micros: int = BATCH_MICROS) -> Column:
    """Micro-batch of a receive time: ``floor(micros since epoch / slice)``."""
    m = F.unix_micros(received_at)
    return ((m - F.pmod(m, F.lit(micros))) / F.lit(micros)).cast("long")


def _strip_json_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"\A[ \t\n\r]+|[ \t\n\r]+\z", "")


def _parse_object(c: Column) -> Column:
    return F.from_json(c, MAP_SCHEMA, JSON_OPTIONS)


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name``, evaluated exactly once per row.

    A one-element ``explode`` is a generator, which the optimizer never inlines
    into later projections; without it a parsed JSON value used inside array
    lambdas would be parsed again for every element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _line_records(entries: Column, keys: Column) -> Column:
    """``array<struct<rec_key, raw, pos>>``: last member per key, at the key's first position."""
    tagged = F.transform(
        entries,
        lambda e, i: F.struct(
            e["key"].alias("rec_key"),
            e["value"].alias("raw"),
            (F.array_position(keys, e["key"]) - 1).cast("int").alias("pos"),
            i.alias("at"),
        ),
    )
    last = F.filter(
        tagged,
        lambda r: ~F.exists(F.slice(keys, r["at"] + 2, F.size(keys) + 1), lambda k: k == r["rec_key"]),
    )
    return F.transform(last, lambda r: F.struct(r["rec_key"], r["raw"], r["pos"]))


def _marked(json: Column, mark: Column) -> Column:
    """Put ``mark`` and a type letter before every string and number that is a value, in objects and arrays.

    The parser returns all members as text: a string that holds JSON looks like an object, and
    numbers are written anew (4.00 as 4.0). Marked, strings are told apart, and numbers,
    now strings themselves, keep their spelling. ``mark`` is the line's own hash, which the line cannot contain.
    Each match takes in whole strings, so that none begins inside of one; keys get their mark with the other strings and lose it again.
    """
    space, inside = r"[ \t\n\r]*+", r'(?:[^"\\]++|\\.)*+'
    number = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
    strings = F.regexp_replace(json, F.lit(f'"({inside})"'), F.concat(F.lit('"'), mark, F.lit('S$1"')))
    values = F.regexp_replace(strings, F.concat(F.lit('"'), mark, F.lit(f'S({inside})"({space}:)')), F.lit('"$1"$2'))
    up_to_number = rf'\G((?:"{inside}"|[^"0-9-]++)*+)({number})(?={space}[,}}\]])'
    return F.regexp_replace(values, F.lit(up_to_number), F.concat(F.lit('$1"'), mark, F.lit('N$2"')))


def _unmarked(value: Column, mark: Column) -> Column:
    """The member's text as it was written."""
    plain = F.startswith(value, mark)
    nested = F.regexp_replace(value, F.concat(F.lit('"'), mark, F.lit('N([^"]*+)"')), F.lit("$1"))
    return F.when(plain, F.substr(value, F.length(mark) + 2)).otherwise(F.replace(nested, F.concat(mark, F.lit("S")), F.lit("")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``batch_id``, the parsed object ``_obj`` with marked members, the ``_mark`` and the line reason (NULL when it parsed).

    The parser stops after the first value of a line. Wrapped in an object with a member
    behind it, the line must be one whole value for that last member to be found.
    """
    with_mark = _once(lines.withColumn("batch_id", batch_id(F.col("received_at"))), F.md5(F.col("value")), "_mark")
    wrapped = F.concat(F.lit('{"line":'), _strip_json_ws(F.col("value")), F.lit(',"'), F.col("_mark"), F.lit('":1}'))
    parsed = _once(with_mark, _parse_object(_marked(wrapped, F.col("_mark"))), "_whole")
    is_json = F.coalesce((F.size("_whole") == 2) & F.map_contains_key("_whole", F.col("_mark")), F.lit(False))
    line = F.try_element_at("_whole", F.lit("line"))
    is_object = F.coalesce(F.startswith(line, F.lit("{")), F.lit(False))
    reason = F.when(~is_json, "not_json").when(~is_object, "not_object")
    return _once(parsed.withColumn("_line_reason", reason), F.when(is_json & is_object, _parse_object(line)), "_obj").drop("_whole")


def _record_reason(rm: Column, raw: Column) -> Column:
    label_present = F.map_contains_key(rm, F.lit("label"))
    text_present = F.map_contains_key(rm, F.lit("text"))
    return (
        F.when(raw.isNull() | rm.isNull(), F.lit("record_not_object"))
        .when(~label_present, F.lit("missing_label"))
        .when(~text_present, F.lit("missing_text"))
        .when(F.try_element_at(rm, F.lit("label")).isNull(), F.lit("null_label"))
        .when(F.try_element_at(rm, F.lit("text")).isNull(), F.lit("null_text"))
    )


def exploded_records(parsed: DataFrame) -> DataFrame:
    """One row per distinct outer key of each parsed line, and one without a key per bad line, with the reason (NULL if accepted)."""
    bad = F.col("_line_reason").isNotNull()
    lines = parsed.select("line_id", "batch_id", "feed", "received_at", "_mark", "_line_reason", "_obj", F.when(bad, F.col("value")).alias("_line"))
    ent = _once(lines, F.map_entries(F.col("_obj")), "_entries")
    keyed = _once(ent, F.transform(F.col("_entries"), lambda e: e["key"]), "_keys")
    whole_line = F.array(F.struct(F.lit(None).cast("string").alias("rec_key"), F.col("_line").alias("raw"), F.lit(None).cast("int").alias("pos")))
    recs = keyed.select(
        "line_id", "batch_id", "feed", "received_at", "_mark", "_line_reason",
        F.explode(F.when(bad, whole_line).otherwise(_line_records(F.col("_entries"), F.col("_keys")))).alias("_r"),
    )
    with_rm = _once(recs, F.when(~bad, _parse_object(F.col("_r.raw"))), "_rm")
    rm = F.col("_rm")
    return with_rm.select(
        "line_id",
        F.col("_r.rec_key").alias("rec_key"),
        F.col("_r.pos").alias("rec_pos"),
        "batch_id",
        "feed",
        "received_at",
        F.when(bad, F.col("_r.raw")).otherwise(_unmarked(F.col("_r.raw"), F.col("_mark"))).alias("raw"),
        _unmarked(F.try_element_at(rm, F.lit("label")), F.col("_mark")).alias("label"),
        _unmarked(F.try_element_at(rm, F.lit("text")), F.col("_mark")).alias("text"),
        F.coalesce("_line_reason", _record_reason(rm, F.col("_r.raw"))).alias("reason"),
    )


def outcomes(lines: DataFrame) -> DataFrame:
    """Every record and reject of the lines, told apart by ``reason``; ``raw`` is set for rejects alone."""
    found = exploded_records(parse_lines(lines))
    return found.withColumns({"class": label_class(F.col("label")), "raw": F.when(F.col("reason").isNotNull(), F.col("raw"))})


def parted(found: DataFrame, with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """:func:`outcomes` as ``(records, rejects)``."""
    cols = RECORD_COLUMNS + (["rec_pos"] if with_position else [])
    return found.where(F.col("reason").isNull()).select(*cols), found.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decode(lines: DataFrame, with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode feed lines into ``(records, rejects)``.

    ``records`` has :data:`RECORD_COLUMNS` (plus ``rec_pos`` when asked);
    ``rejects`` has :data:`REJECT_COLUMNS`. A record is in exactly one of them. Whoever needs both
    saves a second pass by caching :func:`outcomes` and taking them from there.
    """
    return parted(outcomes(lines), with_position)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per distinct sent line: the first arrival's columns and the copy count.

    A line is a replay when a line with a smaller ``line_id`` has the same
    ``sent_at`` and value. One aggregation with map-side combine picks the first
    arrival, so even a huge group of copies collapses before the shuffle.
    """
    first = F.min_by(F.struct("line_id", "feed", "received_at"), F.col("line_id"))
    agg = lines.groupBy("sent_at", "value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("_f.line_id", "_f.feed", "sent_at", "_f.received_at", "value", "copies")
