"""Near-duplicate texts by SimHash fingerprints, searched with vantage-point trees.

A text's fingerprint has 64 bits; bit i is set if more than half of the text's
word shingles have it set in their 64-bit hash. Texts whose fingerprints differ in
at most ``distance`` bits are linked, and linked texts form one component.

All pairs within the distance are found exactly. A vantage-point tree splits the
distinct fingerprints by their Hamming distance to chosen points. Distances obey
the triangle inequality, so two fingerprints within r of each other lie at most r
apart in distance to any vantage point: only a band of width r beside each
boundary is copied to the other side, and every close pair meets in some shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.components import connected_components
from moodflow.llm.tables import stored, texts

#: The tree is fitted on at most this many fingerprints; all are then searched.
TREE_SAMPLE = 262_144
#: Fingerprints a shard should hold; the tree has no more shards than the sample can balance.
SHARD_SIZE = 32_768
_BLOCK = 65_536


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of one text: A-Z lower-cased, split at ASCII white space. No words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes, total, ones = map(xxhash.xxh64_intdigest, grams, repeat(42)), 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, _BLOCK), np.uint64)):
        total += len(block)
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t, shingle) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([b.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    source = texts(docs, text, id_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _split(points: np.ndarray, sample: np.ndarray, r: int) -> tuple[np.uint64, int, float]:
    """Vantage point and radius that leave the smallest larger side, and that side's share."""
    best = (np.uint64(0), 0, 2.0)
    for point in points[:: max(1, len(points) // 8)][:8]:
        below = np.concatenate(([0], np.cumsum(np.bincount(np.bitwise_count(sample ^ point), minlength=65 + r))))
        share = np.maximum(below[np.minimum(np.arange(65) + r, 65)], len(sample) - below[:65]) / len(sample)
        if share.min() < best[2]:
            best = (point, int(share.argmin()), float(share.min()))
    return best


def fit_tree(sample: np.ndarray, shards: int, r: int) -> list | None:
    """Nested (point, radius, inside, outside); None stands for a shard."""
    if shards <= 1 or len(sample) < 32:
        return None
    point, radius, share = _split(sample, sample, r)
    if share > 0.9:
        return None
    away = np.bitwise_count(sample ^ point)
    return [point, radius, fit_tree(sample[away < radius + r], shards // 2, r), fit_tree(sample[away >= radius], shards // 2, r)]


def shards_of(tree: list | None, prints: np.ndarray, r: int, rows: np.ndarray | None = None, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the rows that belong there, those near a boundary on both sides."""
    rows = np.arange(len(prints)) if rows is None else rows
    if tree is None:
        yield path, rows
        return
    point, radius, inside, outside = tree
    away = np.bitwise_count(prints[rows] ^ point)
    yield from shards_of(inside, prints, r, rows[away < radius + r], 2 * path)
    yield from shards_of(outside, prints, r, rows[away >= radius], 2 * path + 1)


def close_pairs(prints: np.ndarray, r: int, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs of distinct ``prints`` at most ``r`` bits apart; every such pair occurs.

    Splits further by vantage points. Where fingerprints lie too close together for
    that, either all pairs are compared or all neighbours looked up, whichever is less work.
    """
    rows = np.arange(len(prints)) if rows is None else rows
    own = prints[rows]
    if len(rows) > 2048:
        point, radius, share = _split(own, own[:: max(1, len(own) // 4096)], r)
        if share < 0.9:
            away = np.bitwise_count(own ^ point)
            yield from close_pairs(prints, r, rows[away < radius + r])
            yield from close_pairs(prints, r, rows[away >= radius])
            return
    masks = [sum(1 << i for i in bits) for k in range(1, r + 1) for bits in combinations(range(64), k)] if r <= 3 else []
    if masks and len(rows) > 100 * len(masks):
        order = np.argsort(own)
        ranked = own[order]
        for mask in masks:
            other = own ^ np.uint64(mask)
            at = np.minimum(np.searchsorted(ranked, other), len(own) - 1)
            hit = np.flatnonzero((ranked[at] == other) & (other > own))
            yield rows[hit], rows[order[at[hit]]]
        return
    step = max(1, (1 << 20) // max(1, len(rows)))
    for i in range(0, len(rows), step):
        a, b = np.nonzero(np.bitwise_count(own[i : i + step, None] ^ own[None, i:]) <= r)
        yield rows[a + i][a < b], rows[b + i][a < b]


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair the smallest root of either, roots fully resolved."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        still = low != high
        a, b = a[still], b[still]
        np.minimum.at(root, high[still], low[still])
        while (further := root[root]).tobytes() != root.tobytes():
            root[:] = further


def _shard_links(shard: pa.Table, r: int) -> pa.Table:
    shard = shard.sort_by("node")
    prints = shard.column("print").to_numpy().view(np.uint64)
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, r):
        _join_up(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    nodes = shard.column("node")
    return pa.table({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(root[linked]))})


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id reachable over links) per row.

    A null or empty text, or one of white space, has fingerprint 0 and is linked like
    any other; equal texts always share a component; repeated rows stay repeated; no rows give no rows.
    Ids may be of any ordered type.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle, text, id_col), "simhash")
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("node")), "simhash")
    count = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.9 * TREE_SAMPLE / max(count, 1)) + 1))
    sample = np.array([x[0] for x in sample.select("print").limit(TREE_SAMPLE).collect()], np.int64).view(np.uint64)
    tree = fit_tree(np.sort(sample), min(count // SHARD_SIZE * 2, TREE_SAMPLE // 64), distance)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, rows in shards_of(tree, b.column(0).to_numpy().view(np.uint64), distance):
                part = b.take(pa.array(rows))
                yield pa.record_batch([pa.array(np.full(len(rows), shard)), *part.columns], ["shard", "print", "node"])

    kind = distinct.schema["node"].dataType.simpleString()
    placed = distinct.select("print", "node").mapInArrow(place, f"shard long, print long, node {kind}")
    links = placed.groupBy("shard").applyInArrow(lambda t: _shard_links(t.select(["print", "node"]), distance), f"a {kind}, b {kind}")
    component = connected_components(links)
    classes = distinct.join(component, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")
