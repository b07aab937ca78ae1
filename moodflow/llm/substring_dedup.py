"""Remove long passages that occur more than once, by suffix sorting.

A passage is repeated if some string of ``length`` bytes (200) in it also starts elsewhere. To find
these strings without sorting every suffix of the corpus against all others, each string is
sent to where its copies must be too: its anchor is the 32-byte piece with the smallest
hash in it, and depends on the string alone. Neighbouring strings mostly share an anchor, so texts fall
into slices, one per anchor. Slices whose anchor occurs once hold nothing repeated, and where all slices of an anchor are
equal, all of their strings are. Where they differ, they are suffix-sorted together, shard by shard.

The sort is deep-shallow: multikey quicksort, eight bytes at a time, up to a shallow depth. Suffixes that
still agree there have long common prefixes. They are ordered by blind tries, which compare a
suffix in full with a single leaf, and branch where it first differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.ngram_scores import fill_filter
from moodflow.llm.tables import in_parts, stored, texts

LENGTH = 200
#: Bytes of slices sorted in one task.
SHARD_BYTES = 4 << 20
#: An anchor with more distinct slices has its strings spread by their own hashes.
MOST_SLICES = 10_000
_PIECE = 32
_SHALLOW = 4  # words of eight bytes
_CHUNK = 1 << 16
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: np.ndarray, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slices of texts that stand in a row: where each begins, how many strings start in it, and its anchor's hash.

    ``ends`` are the texts' ends. Strings never cross them.
    """
    out = []
    span = length - _PIECE + 1
    for at in range(0, max(0, len(text) - length + 1), _CHUNK - length):
        part = text[at : at + _CHUNK]
        if len(part) < length:
            break
        piece, size = _BYTE[part], 1
        while size < _PIECE:
            piece = (piece[:-size] ^ (piece[:-size] >> np.uint64(29))) * _FACTOR + piece[size:]
            size *= 2
        piece = (piece ^ (piece >> np.uint64(32))) * _FACTOR
        least = (piece & ~np.uint64(_CHUNK - 1)) | np.arange(len(piece), dtype=np.uint64)
        size = 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        where = (least & np.uint64(_CHUNK - 1)).astype(np.int64)
        valid = np.ones(len(where), bool)
        for end in ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(where) + length)] - at:
            valid[max(0, end - length + 1) : max(0, end)] = False
        start = np.flatnonzero(valid)[: _CHUNK - length]
        start = start[start < _CHUNK - length]
        if len(start):
            first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(where[start], prepend=-1) != 0))
            out.append((at + start[first], np.diff(first, append=len(start)), piece[where[start[first]]]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def repeated_strings(buffer: np.ndarray, starts: np.ndarray, copies: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each start in ``buffer``, whether its string occurs at least twice, counting each as often as ``copies`` says."""
    padded = np.concatenate((buffer, np.zeros(16, np.uint8)))
    word = np.zeros(len(buffer) + 8, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + len(word)]
    words = -(-length // 8)
    step = [min(8 * i, length - 8) for i in range(words)]  # the last word overlaps the one before
    repeated = copies > 1

    def split(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows in order of the keys, with group numbers; groups of one are settled and left out."""
        order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
        tied = ~(new[:-1] & new[1:])
        return rows[order][tied], np.cumsum(new[:-1])[tied]

    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(_SHALLOW):
        rows, group = split(rows, word[starts[rows] + step[depth]]) if depth == 0 else split(rows, group, word[starts[rows] + step[depth]])
    depth = np.full(len(rows), _SHALLOW)
    while len(rows):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        leaf = np.repeat(rows[first], np.diff(first, append=len(rows)))
        same = np.arange(len(rows))
        branch = np.full(len(rows), words)
        for i in range(int(depth.min()), words):
            equal = word[starts[rows[same]] + step[i]] == word[starts[leaf[same]] + step[i]]
            branch[same[~equal]] = i
            same = same[equal]
        equal_leaf, n = np.unique(leaf[same], return_counts=True)
        repeated[rows[same]] |= n[np.searchsorted(equal_leaf, leaf[same])] > 1
        left = branch < words
        rows, group, branch = rows[left], group[left], branch[left]
        if not len(rows):
            break
        after = word[starts[rows] + np.array(step)[branch]]
        kept, fresh = split(np.arange(len(rows)), group, branch, after)
        depth = branch[kept]
        rows, group = rows[kept], fresh
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    change = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return change[::2], change[1::2]


def _sort_shard(shard: pa.Table, length: int) -> pa.Table:
    """Ranges of repeated strings in each slice of a shard."""
    slices = shard.column("slice").to_pylist()
    strings = np.array([len(s) - length + 1 for s in slices])
    base = np.concatenate(([0], np.cumsum([len(s) for s in slices])))[:-1]
    first = np.concatenate(([0], np.cumsum(strings)))
    starts = np.repeat(base - first[:-1], strings) + np.arange(first[-1])
    flags = repeated_strings(np.frombuffer(b"".join(slices), np.uint8), starts, np.repeat(shard.column("copies").to_numpy(), strings), length)
    apart = np.insert(flags, first[1:-1], False)  # a gap between slices, so that ranges end there
    begin, end = _runs(apart)
    at = np.searchsorted(first + np.arange(len(first)), begin, side="right") - 1
    shift = first[at] + at
    rows = pa.array(at)
    return pa.table({"anchor": shard.column("anchor").take(rows), "digest": shard.column("digest").take(rows), "since": begin - shift, "until": end - shift})


def _anchored(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Per batch its slices: row, start in the text, strings, anchor's hash, the slice's own hash, and the slice."""
    for b in in_parts(batches):
        own = b.column("text").cast(pa.binary()).to_pylist()
        text = b"".join(own)
        ends = np.cumsum([len(t) for t in own])
        start, strings, anchor = anchors(np.frombuffer(text, np.uint8), ends, length)
        row = np.searchsorted(ends, start, side="right")
        slices = lambda at: (text[s : s + n + length - 1] for s, n in zip(start[at].tolist(), strings[at].tolist()))
        digest = np.fromiter(map(xxhash.xxh3_64_intdigest, slices(slice(None))), np.uint64, len(start))
        begin = np.concatenate(([0], ends))[row]
        yield b, row, start - begin, strings, anchor, digest, slices


def _count_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, how often it occurs (``n``), and whether its slices ``differ``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, anchor, digest, _ in _anchored(batches, length):
            yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))], ["anchor", "digest"])

    return docs.select("text").mapInArrow(run, "anchor long, digest long").groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ"))


def _repeated_slices(docs: DataFrame, length: int, counts: DataFrame) -> DataFrame:
    """All slices whose anchor occurs elsewhere, with text where slices of that anchor differ.

    The anchors are looked up in filters of bounded size; a false match adds a slice that then turns out to be unique.
    """
    fill = lambda rows: fill_filter(rows.select(F.col("anchor").alias("gram"), F.lit(1).alias("n")), rows.count() * 12)
    known = docs.sparkSession.sparkContext.broadcast((fill(counts), fill(counts.where("differ"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differ = known.value
        for b, row, start, strings, anchor, digest, slices in _anchored(batches, length):
            at = np.flatnonzero(repeated.levels(anchor))
            for k in range(0, len(at), 50_000):
                some = at[k : k + 50_000]
                parts = [s if d else None for s, d in zip(slices(some), differ.levels(anchor[some]))]
                doc = b.select(["doc_id", "print"]).take(pa.array(row[some]))
                yield pa.record_batch([*doc.columns, *(pa.array(x[some]) for x in (start, strings, anchor.view(np.int64), digest.view(np.int64))), pa.array(parts, pa.binary())],
                                      ["doc_id", "print", "start", "strings", "anchor", "digest", "slice"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, print long, start long, strings long, anchor long, digest long, slice binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_bytes``, the repeated byte ranges ``spans`` (start, end) and the remaining bytes ``kept`` of every text.

    All copies of a repeated string go, the first included; texts are judged as they come. Null and empty texts,
    and those shorter than ``length`` bytes, stay whole. Repeated rows are copies of each other like any equal texts.
    """
    source = texts(docs, text, id_col).select("doc_id", F.xxhash64("text").alias("print"), "text")
    counts = stored(_count_anchors(source, length).where("n > 1"), "substrings")
    slices = stored(_repeated_slices(source, length, counts), "substrings")
    whole = slices.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("strings").alias("until")).where("copies > 1").select(
        "anchor", "digest", F.lit(0).cast("long").alias("since"), "until")
    distinct = stored(slices.where("slice is not null").groupBy("anchor", "digest", "slice").agg(F.count("*").alias("copies")), "substrings")
    crowded = distinct.groupBy(F.col("anchor").alias("crowd")).count().where(F.col("count") > MOST_SLICES).select("crowd")
    shards = 1 + (distinct.agg(F.sum(F.octet_length("slice"))).first()[0] or 0) // SHARD_BYTES
    usual = distinct.join(crowded, F.col("anchor") == F.col("crowd"), "left_anti").withColumn("shard", F.pmod("anchor", F.lit(shards)))
    sorted_ = usual.groupBy("shard").applyInArrow(lambda t: _sort_shard(t, length), "anchor long, digest long, since long, until long")
    strings = distinct.join(crowded, F.col("anchor") == F.col("crowd"), "left_semi").select(
        "anchor", "digest", "copies", "slice", F.explode(F.sequence(F.lit(0), F.octet_length("slice") - length)).alias("since"))
    strings = strings.select("anchor", "digest", "copies", "since", F.xxhash64(F.substr("slice", F.col("since") + 1, F.lit(length))).alias("string"))
    common = strings.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    spread = strings.join(common, ["anchor", "string"]).select("anchor", "digest", F.col("since").cast("long"), F.col("since").cast("long") + 1)
    found = slices.select("doc_id", "print", "start", "anchor", "digest").join(whole.union(sorted_).union(spread), ["anchor", "digest"])
    spans = stored(found.groupBy(F.col("doc_id").alias("id"), F.col("print").alias("own")).agg(F.collect_list(F.struct(
        (F.col("start") + F.col("since")).alias("start"), (F.col("start") + F.col("until") + (length - 1)).alias("end"))).alias("spans")), "substrings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_parts(batches):
            rows = []
            for text, spans in zip(b.column(1).cast(pa.binary()), b.column(2).to_pylist()):
                text, merged, kept, at = text.as_py(), [], [], 0
                for s in sorted(spans or (), key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                for s in merged:
                    kept.append(text[at : s["start"]])
                    at = s["end"]
                rows.append((len(text), merged, b"".join([*kept, text[at:]])))
            size, merged, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([b.column(0), pa.array(size, pa.int64()), pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "spans", "kept"])

    # Most texts have nothing repeated and need not be shuffled: the filter knows those that may.
    touched = source.sparkSession.sparkContext.broadcast(fill_filter(spans.select(F.col("own").alias("gram"), F.lit(1).alias("n")), spans.count() * 12))
    touched_by = F.pandas_udf(lambda x: pd.Series(touched.value.levels(x.to_numpy().view(np.uint64)) > 0), "boolean")
    marked = source.withColumn("touched", touched_by("print"))
    joined = marked.where("touched").join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("own")), "left").select("doc_id", "text", "spans").union(
        marked.where("not touched").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType)))
    kind = source.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
