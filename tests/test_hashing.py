"""Hashed counts against a plain-Python MurmurHash3, and additivity of naive Bayes statistics."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from moodflow.operators import features
from moodflow.plans import feed, posts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_plain_murmur_matches_pinned_buckets():
    pins = {"": 52572, "a": 41571, "good": 47896, "day": 57453, "bad": 14308}
    assert {t: murmur3_32(t.encode()) % 65536 for t in pins} == pins


def test_hashing_tf_matches_python(spark):
    data = os.path.join(data_root(), "sf0.001")
    got = {(r.post_id, r.bucket): r["count"] for r in posts.hashing_tf(spark, data).collect()}
    want = Counter()
    for r in posts.tokenize(spark, data).collect():
        for t in r.tokens:
            want[(r.post_id, murmur3_32(t.encode("utf-8")) % 65536)] += 1
    assert got == {k: float(v) for k, v in want.items()}


def test_feed_naive_bayes_statistics_add_up(spark):
    data = os.path.join(data_root(), "sf0.001")
    records, _ = feed.decoded(spark, data)
    whole = {(r["class"], r.bucket): (r.n_class, r.sum_count, r.n_docs) for r in feed.feed_nb_stats(records).collect()}
    parts = [feed.feed_nb_stats(records.where(F.col("line_id") % 2 == k)) for k in (0, 1)]
    summed = (
        parts[0].unionByName(parts[1]).groupBy("class", "bucket")
        .agg(F.sum("sum_count").alias("s"), F.sum("n_docs").alias("d"))
    )
    n_class = {c: n for (c, _), (n, _, _) in whole.items()}
    assert {(r["class"], r.bucket): (n_class[r["class"]], r.s, r.d) for r in summed.collect()} == whole


def test_words_are_summed_up_within_their_row(spark):
    """Without a shuffle or an aggregation over exploded words, whose memory grew with the texts of a task."""
    rows = spark.createDataFrame([(1, "day day night"), (2, ""), (3, None), (4, "night")], "k long, text string")
    found = features.signed_word_features(rows, "text", "k")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    got = {}
    for r in found.collect():
        got.setdefault(r.k, []).append(abs(r.value))
    assert {k: sorted(v) for k, v in got.items()} == {1: pytest.approx([1 / 5**0.5, 2 / 5**0.5]), 4: [1.0]}


def test_terms_are_counted_within_their_row_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", ""]), (2, []), (3, ["a"]), (3, ["a", "c"])], "k int, tokens array<string>")
    counts = features.term_counts(rows, F.col("tokens"), ["k"])
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [(1, "", 1.0), (1, "a", 1.0), (1, "b", 2.0), (3, "a", 1.0), (3, "a", 1.0), (3, "c", 1.0)]
