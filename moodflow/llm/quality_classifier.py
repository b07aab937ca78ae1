"""Classify text quality with a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either are features of the line and of its neighbours, and that adjacent
lines tend to be alike. The field is trained on a bounded sample of labelled texts, whose lines take the text's label.
For every text, the forward-backward algorithm gives each line's probability of being good;
weighted by length, these make up the text's quality, which a logistic curve turns into the
probability of the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodflow.llm.tables import stored, texts

#: Labelled texts that training uses at most, half of each label where there are enough.
SAMPLE = 4000
#: Texts are trained on in full, but those with more lines or characters are left out of the sample.
SAMPLE_LINES, SAMPLE_CHARS = 400, 20_000
STEPS = 200
#: Lines, padding included, that are worked on at once; a single longer text is worked on alone.
_LINES_AT_ONCE = 1 << 17
_UPPER, _SYMBOLS, _DIGITS = bytes(range(65, 91)), b"#*$%&|<>{}[]=_~^\\", b"0123456789"
_MARKS = b"!?"
N_LINE = 11


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with a word, with those of its neighbours, and the lines' lengths."""
    rows, sizes, lines = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        count = lambda chars: size - len(line.translate(None, chars))
        grams = list(zip(words, words[1:], words[2:]))
        rows.append((1.0, min(n, 40) / 40, min(size / n, 20) / 10, (count(_UPPER) / size) ** 0.5, (count(_SYMBOLS) / size) ** 0.5,
                     (count(_DIGITS) / size) ** 0.5, (count(_MARKS) / size) ** 0.5, min(1.0, count(_SYMBOLS) / n),
                     (sum(map(eq, words, words[1:])) / n) ** 0.5, 1 - len(set(grams)) / len(grams) if grams else 0.0, float(line in lines)))
        lines.add(line)
        sizes.append(size)
    own = np.array(rows, np.float64).reshape(-1, N_LINE)
    around = np.zeros_like(own)
    around[1:] += own[:-1] / 2
    around[:-1] += own[1:] / 2
    return np.hstack([own, around]), np.array(sizes, np.float64)


def _padded(chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(c) for c in chains])
    out = np.zeros((length.max(initial=1), len(chains)))
    for i, c in enumerate(chains):
        out[: len(c), i] = c
    return out, np.arange(len(out))[:, None] < length


def marginals(scores: list[np.ndarray], link: float) -> tuple[list[np.ndarray], list[float], np.ndarray]:
    """By chain: each line's probability of being good, how many neighbours are expected to agree, and the log normaliser.

    ``scores`` are the log odds of good from the features; ``link`` is what agreement of two neighbours adds.
    """
    odds, inside = _padded(scores)
    t, n = odds.shape
    forward, backward = np.zeros((t, n)), np.zeros((t, n))  # log odds of good from one side
    norm = np.logaddexp(0, odds[0]) * inside[0]
    pass_on = lambda x: np.logaddexp(0, x + link) - np.logaddexp(link, x)
    forward[0] = odds[0]
    for i in range(1, t):
        norm += inside[i] * (np.logaddexp(np.logaddexp(0, forward[i - 1] + link) + odds[i], np.logaddexp(link, forward[i - 1])) - np.logaddexp(0, forward[i - 1]))
        forward[i] = pass_on(forward[i - 1]) + odds[i]
    for i in range(t - 2, -1, -1):
        backward[i] = np.where(inside[i + 1], pass_on(backward[i + 1] + odds[i + 1]), 0)
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
    after = backward[1:] + odds[1:]
    same, differ = np.logaddexp(forward[:-1] + after, 0) + link, np.logaddexp(forward[:-1], after)
    agree = (inside[1:] / (1 + np.exp(np.clip(differ - same, -500, 500)))).sum(0)
    return [good[: len(s), i] for i, s in enumerate(scores)], agree.tolist(), norm


def _alike(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Indices in groups of similar length, so that padding to the longest stays small."""
    order = np.argsort(lengths, kind="stable")
    at = len(order)
    while at:
        some = max(1, _LINES_AT_ONCE // max(256, int(lengths[order[at - 1]])))
        yield order[max(0, at - some) : at]
        at = max(0, at - some)


def _quality(chains: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines per text; texts without words have none."""
    out = np.zeros(len(chains))
    for some in _alike(np.array([len(x) for x, _ in chains], np.int64)):
        good, _, _ = marginals([chains[i][0] @ weights[:-1] for i in some], weights[-1])
        for i, g in zip(some, good):
            out[i] = (g * chains[i][1]).sum() / chains[i][1].sum() if len(g) else 0.0
    return out


class LineModel:
    """Weights of the field, and the logistic curve from a text's share of good lines to its label's probability."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        chains = [line_features(t) for t in texts]
        some = [i for i, (x, _) in enumerate(chains) if 0 < len(x) <= SAMPLE_LINES]
        self.weights = np.zeros(2 * N_LINE + 1)
        step, mean = np.zeros_like(self.weights), np.zeros_like(self.weights)
        balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        groups = []
        for group in _alike(np.array([len(chains[i][0]) for i in some], np.int64)):
            own = np.array(some)[group]
            lines = np.array([len(chains[i][0]) for i in own])
            groups.append((np.concatenate([chains[i][0] for i in own]), np.cumsum(lines)[:-1], lines, labels[own], balance[own] / lines))
        for k in range(STEPS if some else 0):
            slope = -1e-4 * self.weights
            for features, ends, lines, label, weight in groups:
                good, agree, _ = marginals(np.split(features @ self.weights[:-1], ends), self.weights[-1])
                slope[:-1] += (np.repeat(weight, lines) * (np.repeat(label, lines) - np.concatenate(good))) @ features
                slope[-1] += weight @ (lines - 1 - np.array(agree))
            mean = 0.9 * mean + 0.1 * slope
            step = 0.99 * step + 0.01 * slope**2
            self.weights += 0.1 * (mean / (1 - 0.9 ** (k + 1))) / (np.sqrt(step / (1 - 0.99 ** (k + 1))) + 1e-8)
            self.weights[-1] = np.clip(self.weights[-1], 0.0, 2.0)
        share = _quality(chains, self.weights)
        self.curve = np.zeros(2)
        x = np.stack([share, np.ones_like(share)], 1)
        for _ in range(50 if len(x) else 0):  # Newton's method on the balanced logistic loss
            p = 1 / (1 + np.exp(-x @ self.curve))
            hessian = (x * (balance * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
            self.curve += np.linalg.solve(hessian, x.T @ (balance * (labels - p)) - 1e-4 * self.curve)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        share = _quality([line_features(t) for t in texts], self.weights)
        return 1 / (1 + np.exp(-(share * self.curve[0] + self.curve[1])))


def _sample(known: DataFrame, labels: DataFrame | None = None) -> list[Row]:
    """``label`` and ``text`` of the different texts with the lowest hashes.

    Hashes are chosen first, so that few other texts leave their executor. ``labels`` gives the labels by ``doc_id`` if ``known`` has none.
    """
    with_label = lambda rows: (rows if labels is None else rows.join(labels, "doc_id")).where(F.col("label").isin(0, 1))
    key = ["label"] if labels is None else ["doc_id"]
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    short = known.where((F.length("text") <= SAMPLE_CHARS) & (lines <= SAMPLE_LINES)).withColumn("hash", F.xxhash64("text"))
    hashes = stored(with_label(short.select(*key, "hash")).select("label", "hash").distinct(), "quality_classifier")
    lowest = [hashes.where(F.col("label") == k).orderBy("hash").limit(SAMPLE // 2).agg(F.max("hash")).first()[0] for k in (0, 1)]
    chosen = F.lit(False)
    for k, last in enumerate(lowest):
        chosen |= (F.col("label") == k) & (F.col("hash") <= F.lit(last).cast("long"))
    return with_label(short.select(*key, "hash", "text")).where(chosen).groupBy("label", "hash").agg(F.min("text").alias("text")).orderBy("label", "hash").collect()


def quality_scores(docs: DataFrame, labelled: DataFrame, text: str = "text", id_col: str = "doc_id", label: str = "label", labels: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every text.

    ``labelled`` has texts and labels 0 or 1; other labels are ignored. Where ``labels`` holds the labels by id, only ids and hashes are joined with it
    to choose the sample. At most ``SAMPLE`` of
    them, chosen by a hash of the text, train the model; copies count once. Null, empty and blank texts have no good line and score lowest. Repeated rows score alike.
    Without labels every score is one half.
    """
    spark = docs.sparkSession
    as_label = F.col(f"`{label}`").cast("int").alias("label")
    known = texts(labelled, text, id_col) if labels is not None else labelled.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), as_label)
    sample = _sample(known, None if labels is None else labels.select(F.col(f"`{id_col}`").alias("doc_id"), as_label))
    model = spark.sparkContext.broadcast(LineModel([r.text.encode() for r in sample], np.array([r.label for r in sample], np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 2048):
                part = b.slice(at, 2048)
                yield pa.record_batch([part.column(0), pa.array(model.value.scores(part.column(1).cast(pa.binary()).to_pylist()))], ["doc_id", "score"])

    source = texts(docs, text, id_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
