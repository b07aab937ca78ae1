"""Score texts with a bigram language model kept in a log-frequency Bloom filter.

All training texts are counted. A word or word pair with count c is entered into the filter at
the levels 1 to 1 + log2(c); its count is read back by asking for one level after the other until one is
missing. The filter has a fixed largest size, whatever the corpus, and is broadcast; what
does not fit, the rarest pairs first, is looked up by a join. Probabilities mix the pair's relative frequency with the
word's, smoothed by one.

Next to the model's score stands a reference score from exact word counts. Frequent words are counted in place from a
broadcast list of bounded length, and the rest by a join.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored

#: Largest filter, in bytes.
FILTER_BYTES = 64 << 20
#: Words whose exact counts are broadcast.
FREQUENT = 1 << 19
#: Weight of the pair's frequency against the single word's.
PAIR_WEIGHT = 0.15
_SEGMENT_BITS = 21
_MARKS = 6  # bits that a gram sets at each level, all in one 64-bit word
_CACHED_WORDS = 400_000
#: Of a token that the filter cannot score alone: hashes of its grams and what the filter says of each.
OPENED = ["pair", "word", "before", "pair_level", "word_level", "before_level"]
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _A
    return x ^ (x >> np.uint64(29))


class Tokens(dict):
    """Numbers for words, with the 64-bit hash of each; the empty word marks the end of a text."""

    def __init__(self):
        super().__init__()
        self.hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all tokens in a row, the hash of each numbered word, and where each text begins."""
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.hashes = array("Q")
        split = [[*t.lower().split(), b""] for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(x) for x in split], dtype=np.int64)))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, int(starts[-1]))
        return numbers, np.array(self.hashes, np.uint64), starts


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; the first follows a text's end."""
    end = np.uint64(xxhash.xxh64_intdigest(b""))
    return _mix(np.concatenate(([end], hashes[:-1])) * _B + hashes)


def _counts(source: DataFrame) -> DataFrame:
    """``gram``, ``pair`` and count ``n`` of all words and word pairs; each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens()
        for b in batches:
            words = []
            for at in range(0, b.num_rows, 1000):
                numbers, hashes, _ = tokens.read(b.column(0).slice(at, 1000).cast(pa.binary()).to_pylist())
                words.append(hashes[numbers])
            for pair in (False, True):
                grams, n = np.unique(np.concatenate([_pairs(w) if pair else w for w in words] or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.record_batch([pa.array(grams.view(np.int64)), pa.array(np.full(len(grams), pair)), pa.array(n)], ["gram", "pair", "n"])

    return source.mapInArrow(run, "gram long, pair boolean, n long").repartition("gram").groupBy("gram", "pair").agg(F.sum("n").alias("n"))


class Filter:
    """64-bit words in segments of 2^15; those of a gram, at all levels, lie in one segment."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def places(grams: np.ndarray, level: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The word that a gram uses at a level, and the numbers of its bits there."""
        x = _mix(grams + np.uint64((level * 8 + 1) * int(_B) % (1 << 64)))
        word_bits = _SEGMENT_BITS - 6
        return x & np.uint64((1 << word_bits) - 1), [x >> np.uint64(word_bits + 6 * i) & np.uint64(63) for i in range(_MARKS)]

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """0 for an absent gram, else 1 + log2(count) rounded down; a false match may raise it."""
        segments = np.uint64(len(self.words) >> (_SEGMENT_BITS - 6))
        out, at = np.zeros(len(grams), np.int64), np.arange(len(grams))
        base = (grams >> np.uint64(1)) % segments << np.uint64(_SEGMENT_BITS - 6)
        for level in range(1, 64):
            word, marks = self.places(grams, level)
            mask = np.uint64(1) << marks[0]
            for mark in marks[1:]:
                mask |= np.uint64(1) << mark
            hit = self.words[base + word] & mask == mask
            grams, base, at = grams[hit], base[hit], at[hit]
            if not len(at):
                break
            out[at] = level
        return out


def _segment(grams: np.ndarray, n: np.ndarray) -> bytes:
    """The bits of one segment from all its grams."""
    bits = np.zeros(1 << _SEGMENT_BITS, bool)
    levels = np.frexp(n.astype(np.float64))[1]  # 1 + log2(n), rounded down
    for level in range(1, int(levels.max()) + 1):
        word, marks = Filter.places(grams[levels >= level], level)
        for mark in marks:
            bits[word << np.uint64(6) | mark] = True
    return np.packbits(bits, bitorder="little").tobytes()


_SHARES = 1024


def _part(grams: np.ndarray) -> np.ndarray:
    """Which of 1,024 parts a gram belongs to; a count level that fits only partly is entered by parts."""
    return (grams >> np.uint64(40)).astype(np.int64) % _SHARES


def fitting(counts: DataFrame, most: int = FILTER_BYTES) -> tuple[Column, int, dict[bool, int]]:
    """Which rows of ``counts`` a filter of ``most`` bytes has room for, and the bits they need.

    Last, for words (False) and pairs (True), the first part of which grams are left out; 1,024 if none are.
    """
    level = F.floor(F.log2("n")).cast("int")
    sizes = sorted(counts.groupBy((~F.col("pair")).alias("word"), level.alias("level")).count().collect(), reverse=True)
    room, need, left = most * 8, 0, {False: _SHARES, True: _SHARES}
    kept = {False: (62, 0), True: (62, 0)}  # lowest level, and how many parts of it
    for word, at, n in sizes:  # words first, then pairs, each from frequent to rare
        more = int(n * (at + 1) * _MARKS * 1.44)
        share = _SHARES if more <= room - need else (room - need) * _SHARES // more
        kept[not word], need = (at, share), need + more * share // _SHARES
        if share < _SHARES:
            left = {False: _SHARES if not word else share if at == 0 else 0, True: share if not word and at == 0 else 0}
            break
    part = F.pmod(F.shiftrightunsigned("gram", 40), F.lit(_SHARES))
    enters = lambda at, share: (F.col("n") >= 1 << at) & ((F.col("n") >= 2 << at if at < 62 else F.lit(False)) | (part < share))
    return F.when(F.col("pair"), enters(*kept[True])).otherwise(enters(*kept[False])), need, left


def build_filter(counts: DataFrame, most: int = FILTER_BYTES) -> Filter:
    """A filter of at most ``most`` bytes, about half of its bits set."""
    inside, need, _ = fitting(counts, most)
    return fill_filter(counts.where(inside), need, most)


def fill_filter(entered: DataFrame, need: int, most: int = FILTER_BYTES) -> Filter:
    """A filter with every ``gram`` at the levels of its ``n``; beyond ``most`` bytes more false matches make up for fewer than ``need`` bits."""
    segments = 1 + min(need, max(0, most * 8 - 1)) // (1 << _SEGMENT_BITS)

    def run(group: pa.Table) -> pa.Table:
        return pa.table({"segment": group.column("segment")[:1], "bits": pa.array([_segment(group.column("gram").to_numpy().view(np.uint64), group.column("n").to_numpy())], pa.binary())})

    number = F.pmod(F.shiftrightunsigned("gram", 1), F.lit(segments)).alias("segment")
    bits = np.zeros((segments, 1 << (_SEGMENT_BITS - 3)), np.uint8)
    for row in entered.select(number, "gram", "n").groupBy("segment").applyInArrow(run, "segment long, bits binary").collect():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return Filter(bits.reshape(-1).view(np.uint64))


def _looked_up(opened: DataFrame, counts: DataFrame, words_too: bool, size: int) -> DataFrame:
    """Per ``row`` the summed score ``more_score`` of the tokens with a gram that may be among ``counts``."""
    for name in ("pair", "word", "before") if words_too else ("pair",):
        listed = counts.where(F.col("pair") if name == "pair" else ~F.col("pair")).select(F.col("gram").alias(name), (F.floor(F.log2("n")) + 1).alias("listed"))
        opened = opened.join(listed, name, "left").withColumn(f"{name}_level", F.greatest(f"{name}_level", F.coalesce("listed", F.lit(0)))).drop("listed")
    count = lambda name: F.when(F.col(f"{name}_level") > 0, F.pow(F.lit(2.0), F.col(f"{name}_level") - 1)).otherwise(0.0)
    single = (count("word") + 1) / F.lit(float(size))
    share = F.least(F.lit(1.0), count("pair") / F.greatest(F.lit(1.0), 2 * count("before") - 1))
    score = F.when(F.col("before_level") > 0, (1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * share).otherwise(single)
    return opened.groupBy("row").agg(F.sum(F.log10(score)).alias("more_score"))


def language_model_scores(docs: DataFrame, training: Column, text: str = "text", id_col: str = "doc_id", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Scores of every text under a model of the texts for which ``training`` is true.

    Columns: ``doc_id``, ``training``, ``n_tokens`` and ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies smoothed by one) and ``score``, both log10 probabilities. The end of a text is
    a token, so null and empty texts have one. Repeated rows are scored, and if for training counted, each.
    Without training texts every token is unknown. Counts beyond a filter of ``filter_bytes`` are joined, which takes longer but scores alike.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(_counts(source.where("training").select("text")), "ngram_scores")
    words = counts.where("not pair").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room, least = FREQUENT, 10_000
    for n, count in sorted(words.groupBy(F.least("n", F.lit(least))).count().collect(), reverse=True):
        if count > room:
            break
        room, least = room - count, n
    frequent = words.where((F.col("n") >= least) & F.lit(room < FREQUENT)).toArrow().sort_by("gram")
    known = (frequent["gram"].to_numpy(), frequent["n"].to_numpy())
    inside, need, left = fitting(counts, filter_bytes)
    shared = spark.sparkContext.broadcast((fill_filter(counts.where(inside), need, filter_bytes), known))
    size = total + distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (grams, n) = shared.value
        tokens, row = Tokens(), TaskContext.get().partitionId() << 33
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                numbers, hashes, starts = tokens.read(part.column(1).cast(pa.binary()).to_pylist())
                used = np.unique(numbers)
                exact, level = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
                if len(grams):
                    found = np.minimum(np.searchsorted(grams, hashes[used].view(np.int64)), len(grams) - 1)
                    exact[used] = np.where(grams[found] == hashes[used].view(np.int64), n[found], 0)
                level[used] = model.levels(hashes[used])
                single = (np.exp2(level - 1.0) * (level > 0) + 1) / size
                before = np.concatenate(([tokens[b""]], numbers[:-1]))
                pairs = _pairs(hashes[numbers])
                pair = model.levels(pairs)
                share = np.minimum(1.0, np.exp2(pair - 1.0) / np.maximum(1.0, np.exp2(level[before]) - 1)) * (pair > 0) * (level[before] > 0)
                score = np.log10(np.where(level[before] > 0, (1 - PAIR_WEIGHT) * single[numbers] + PAIR_WEIGHT * share, single[numbers]))
                missing = (level == 0) & (_part(hashes) >= left[False])
                opened = np.flatnonzero((pair == 0) & (_part(pairs) >= left[True]) | missing[numbers] | missing[before])
                score[opened] = 0
                to_look_up = pa.StructArray.from_arrays([pa.array(x) for x in (
                    pairs[opened].view(np.int64), hashes[numbers[opened]].view(np.int64), hashes[before[opened]].view(np.int64), pair[opened], level[numbers[opened]], level[before[opened]])], OPENED)
                per_text = lambda x: pa.array(np.add.reduceat(x, starts[:-1]))
                rare = np.flatnonzero(exact[numbers] == 0)
                bounds = np.searchsorted(rare, starts).astype(np.int32)
                yield pa.record_batch([
                    pa.array(np.arange(row, row + part.num_rows)), part.column(0), part.column(2), pa.array(np.diff(starts)), per_text((exact[numbers] > 0).astype(np.int64)),
                    per_text(np.log10(exact[numbers] + 1.0)), per_text(score), pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[numbers[rare]].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(opened, starts).astype(np.int32)), to_look_up)],
                    ["row", "doc_id", "training", "n_tokens", "known", "base", "score", "rare", "opened"])
                row += part.num_rows

    kind = source.schema["doc_id"].dataType.simpleString()
    scored = stored(source.mapInArrow(run, f"row long, doc_id {kind}, training boolean, n_tokens long, known long, base double, score double, rare array<long>, opened array<struct<{', '.join(f'{c}:long' for c in OPENED)}>>"), "ngram_scores")
    rest = scored.select("row", F.explode("rare").alias("gram")).join(words, "gram").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    joined = scored.join(rest, "row", "left").withColumn("more_score", F.lit(0.0))
    if min(left.values()) < _SHARES:
        opened = scored.select("row", F.explode("opened").alias("o")).select("row", "o.*")
        joined = joined.drop("more_score").join(_looked_up(opened, counts.where(~inside), left[False] < _SHARES, size), "row", "left")
    return joined.select(
        "doc_id", "training", "n_tokens", (F.col("known") + zero("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * F.log10(F.lit(float(size)))).alias("base_score"), (F.col("score") + zero("more_score")).alias("score"))
