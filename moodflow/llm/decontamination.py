"""Find benchmark passages in training texts with a prefix-filtered set join.

Each benchmark item is cut into windows of ten consecutive words. A text contains a
window only if it contains every shingle (run of five words) of the window, so it is
enough to look up one: the shingle that fewest texts contain. Each match fixes where
the window would have to start; it must fit into the text there (positional and
length bounds), and then all of its words are compared.

Benchmarks are small beside a corpus. They are sent to the tasks in blocks of bounded size, each of which
scans the texts once; the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import in_parts, stored, texts

WINDOW = 10
SHINGLE = 5
#: Benchmark text sent to the tasks at once, in bytes.
BLOCK_BYTES = 16 << 20

#: Words are runs of a-z, 0-9 and everything outside ASCII; A-Z is lower-cased.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` ids."""
    n = max(0, len(ids) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ ids[i : i + n]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


class Windows:
    """The windows of one block of benchmark items, with the shingle to look each up by."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in items:
            own = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
                found.setdefault(tuple(own[i : i + WINDOW]), set()).add(item)
        self.items = [sorted(x, key=str) for x in found.values()]
        self.length = np.array([len(w) for w in found], np.int64)
        self.words = np.zeros((len(found), WINDOW), np.uint64)
        for i, w in enumerate(found):
            self.words[i, : len(w)] = w
        #: For each shingle length: hash, window and offset of every shingle, ordered by hash.
        self.shingles = {}
        sizes = np.minimum(SHINGLE, self.length)
        for size in np.unique(sizes).tolist():
            rows = [(h, k, i) for k in np.flatnonzero(sizes == size) for i, h in enumerate(_hashes(self.words[k, : self.length[k]], size).tolist())]
            h, k, i = (np.array(x, t) for x, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
            order = np.argsort(h, kind="stable")
            self.shingles[size] = h[order], k[order], i[order]

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Keep the rarest shingle of each window by the number of texts that contain it."""
        for size, (h, k, i) in self.shingles.items():
            rarity = np.array([counts.get(int(x.view(np.int64)), 0) for x in h])
            order = np.lexsort((i, rarity, k))
            first = order[np.flatnonzero(np.diff(k[order], prepend=-1))]
            first = np.sort(first)
            self.shingles[size] = h[first], k[first], i[first]

    def encode(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of all texts in a row (0: not in the benchmark), and where each text begins."""
        split = [words(t) for t in batch]
        starts = np.concatenate(([0], np.cumsum([len(x) for x in split], dtype=np.int64)))
        return np.fromiter(map(self.ids.get, chain.from_iterable(split), repeat(0)), np.uint64, int(starts[-1])), starts

    def shingle_hits(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
        """For each shingle length the positions whose hash is listed, with the first row listed for it."""
        for size, listed in self.shingles.items():
            own = _hashes(ids, size)
            seen = np.zeros(1 << 20, bool)
            seen[(listed[0] >> np.uint64(44)).astype(np.int64)] = True
            at = np.flatnonzero(seen[(own >> np.uint64(44)).astype(np.int64)])
            row = np.minimum(np.searchsorted(listed[0], own[at]), len(listed[0]) - 1)
            hit = listed[0][row] == own[at]
            yield at[hit], row[hit], listed

    def find(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and window numbers of all windows that occur."""
        out = []
        for at, row, (h, k, offset) in self.shingle_hits(ids):
            last = np.searchsorted(h, h[row], side="right")
            copies = last - row
            base = np.repeat(row - np.concatenate(([0], np.cumsum(copies)[:-1])), copies) if len(row) else row
            row = base + np.arange(len(base))
            start = np.repeat(at, copies) - offset[row]
            window = k[row]
            text = np.searchsorted(starts, np.repeat(at, copies), side="right") - 1
            fits = (start >= starts[text]) & (start + self.length[window] <= starts[text + 1])
            start, window = start[fits], window[fits]
            same = np.ones(len(start), bool)
            for i in range(WINDOW):
                inside = i < self.length[window]
                same &= ~inside | (ids[np.minimum(start + i, len(ids) - 1)] == self.words[window, i])
            out.append((start[same], window[same]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def _shingle_counts(source: DataFrame, windows: Windows) -> dict[int, int]:
    """Number of texts that contain each benchmark shingle, over all texts."""
    shared = source.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in in_parts(batches):
            ids, starts = shared.value.encode(b.column(0).cast(pa.binary()).to_pylist())
            for at, row, listed in shared.value.shingle_hits(ids):
                once = np.unique(np.stack([np.searchsorted(starts, at, side="right"), row]), axis=1)[1]
                row, n = np.unique(once, return_counts=True)
                yield pa.record_batch([pa.array(listed[0][row].view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = source.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    return {r[0]: r[1] for r in counts.collect()}


def _scan(source: DataFrame, items: list[tuple[str | None, bytes]]) -> DataFrame:
    windows = Windows(items)
    windows.keep_rarest(_shingle_counts(source, windows))
    shared = source.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for b in in_parts(batches):
            ids, starts = w.encode(b.column(1).cast(pa.binary()).to_pylist())
            start, window = w.find(ids, starts)
            change = np.zeros(len(ids) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + w.length[window], -1)
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            text = np.searchsorted(starts, hit, side="right") - 1
            bounds = np.searchsorted(text, np.arange(b.num_rows + 1))
            items = [set() for _ in range(b.num_rows)]
            for t, k in np.unique(np.stack([np.searchsorted(starts, start, side="right") - 1, window]), axis=1).T.tolist():
                items[t].update(w.items[k])
            yield pa.record_batch([
                b.column(0), pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hit - starts[text], pa.int64())),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))], ["doc_id", "n_words", "hits", "items"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_words long, hits array<long>, items array<string>")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
                      item_text: str = "text", item_id: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per text: ``n_words``, positions of words inside benchmark windows (``hits``), ids of the ``items`` found.

    Items with fewer than ten words are one window; null, empty and wordless items and texts match nothing.
    Items that repeat an id count as one, an item without an id goes by the empty string. An empty benchmark hits nothing. Repeated rows of ``docs``
    each give a row, as do rows without an id.
    """
    source = texts(docs, text, id_col)
    items = texts(benchmark, item_text, item_id).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    if blocks > 1:  # rows are numbered once, to put together what the blocks find in each
        source = stored(source.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text"), "decontamination")
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        parts.append(_scan(source, [(r.item, r.text.encode()) for r in block.collect()]))
    if blocks == 1:
        return parts[0]
    found = stored(parts[0], "decontamination")
    for part in parts[1:]:
        found = found.union(stored(part, "decontamination"))
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), merged("hits"), merged("items")).select("doc_id.doc_id", "n_words", "hits", "items")
