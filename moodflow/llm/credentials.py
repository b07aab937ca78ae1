"""Find passwords, keys and tokens by format, and others by how little they resemble the text around them.

Strings that follow a word like "password" or "bearer" are candidates. Each is judged by the bytes it adds when the text around it is
compressed with a dictionary of identifiers: a name that the corpus uses in several places, or that is put together from known
parts, adds little, whereas a random string adds about a byte for each of its characters.

Texts are read once. What is kept of them is the candidates and 400 characters around each, from which the dictionary is
drawn and on which candidates are judged.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import in_parts, stored, texts

#: Found by format, then by novelty.
KINDS = ("assign", "access", "hex", "novel")
#: Added bytes per character from which on a candidate is reported.
NOVELTY = 0.9
#: Characters between a cue and what it introduces, at most.
REACH = 40
#: Characters on each side that a candidate is compared with.
AROUND = 200
#: A name is an identifier if it stands beside so many different words. The most widely used ones fit in the dictionary.
CONTEXTS, NAMES = 3, 4096

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_CUE = re.compile(r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|key|credential|auth|bearer|signature)[\w-]*", re.A | re.I)
_VALUE = re.compile("[A-Za-z0-9+/_=~-]{12,}")
#: Words and numbers in one style, which are no secrets however rare they are.
_PLAIN = re.compile("[A-Za-z]?[a-z]*|[A-Z]+|[0-9]+|[-_=~+/]+")
_NAME = re.compile(r"(\w+)\W+(\w{6,})", re.A)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) by start, then kind."""
    out = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the first long string after each cue, unless its format is known."""
    starts, ends, furthest = [s for _, s, _ in base], [], 0
    for _, _, end in base:
        ends.append(furthest := max(furthest, end))

    def known(start: int, end: int) -> bool:
        i = bisect_right(starts, end - 1) - 1
        return i >= 0 and ends[i] > start

    found = {}
    for cue in _CUE.finditer(text):
        near = _VALUE.search(text, cue.end(), cue.end() + REACH + 12)
        if near and near.start() not in found:
            start, end = _VALUE.match(text, near.start()).span()
            if not known(cue.start(), end) and not _PLAIN.fullmatch(text, start, end):
                found[start] = end
    return sorted(found.items())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    found = pa.struct([("start", pa.int32()), ("value", pa.string()), ("before", pa.string()), ("after", pa.string())])
    for b in in_parts(batches):
        base, more = [], []
        for value in b.column(1):
            text = value.as_py()
            spans = base_spans(text)
            base.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            more.append([{"start": s, "value": text[s:e], "before": text[max(0, s - AROUND) : s], "after": text[e : e + AROUND]} for s, e in candidates(text, spans)])
        yield pa.record_batch([b.column(0), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(found))], ["doc_id", "base", "found"])


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of six letters and more around candidates, with the word before it."""
    for b in batches:
        pairs = {m.group(2, 1) for found in b.column(0).to_pylist() for x in found for m in _NAME.finditer(x["before"] + x["value"] + x["after"])}
        yield pa.record_batch([pa.array([n for n, _ in pairs], pa.string()), pa.array([w for _, w in pairs], pa.string())], ["name", "beside"])


def added_bytes(compressor: zstandard.ZstdCompressor, before: str, value: str, after: str) -> int:
    size = lambda text: len(compressor.compress(text.encode()))
    return size(before + value + after) - size(before + after)


def find_credentials(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per text: ``base``, the spans found by format, and ``spans``, these and the novel strings.

    A span is (kind, start, end) in code points, end exclusive, ordered by start, then as in ``KINDS``. Null and empty texts have none. Rows
    that repeat an id, or have none, each give a row of their own. No rows give no rows.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    source = texts(docs, text, id_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    scanned = stored(source.mapInArrow(_scan, f"doc_id {id_type}, base {span}, found array<struct<start:int,value:string,before:string,after:string>>"), "credentials")
    names = scanned.where(F.size("found") > 0).select("found").mapInArrow(_names, "name string, beside string")
    used = names.groupBy("name").agg(F.count_distinct("beside").alias("n")).where(F.col("n") >= CONTEXTS)
    known = [r["name"] for r in used.orderBy(F.desc("n"), "name").limit(NAMES).collect()]
    content = " ".join(reversed(known)).encode()  # what stands last is cheapest to refer to

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
        compressor = zstandard.ZstdCompressor(dict_data=names, write_content_size=False)
        for b in batches:
            spans = []
            for base, found in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                novel = [{"kind": "novel", "start": x["start"], "end": x["start"] + len(x["value"])} for x in found
                         if added_bytes(compressor, x["before"], x["value"], x["after"]) >= NOVELTY * len(x["value"])]
                spans.append(sorted(base + novel, key=lambda x: (x["start"], KINDS.index(x["kind"]))) if novel else base)
            yield pa.record_batch([b.column(0), b.column(1), pa.array(spans, b.column(1).type)], ["doc_id", "base", "spans"])

    return scanned.mapInArrow(judge, f"doc_id {id_type}, base {span}, spans {span}")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
