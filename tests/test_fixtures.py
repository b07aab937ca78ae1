"""Small exact cases for the building blocks (rows are made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from moodflow.functions.labels import label_class
from moodflow.functions.text import text_length, tokenize, words
from moodflow.operators import features as feat
from moodflow.operators import metrics as M
from moodflow.operators.split import exact_split, random_split
from moodflow.plans.evaluation import metric_log_lines
from moodflow.sources import feed as fd


def test_tokenize_cases(spark):
    cases = [
        ("Good  DAY!", ["good", "", "day!"], 10),
        (" a b  ", ["", "a", "b"], 6),
        ("", [""], 0),
        ("   ", [], 3),
        ("a\tb\nc", ["a", "b", "c"], 5),
        ("x\xa0y", ["x\xa0y"], 3),
        ("É😀", ["é😀"], 2),
        ("é", ["é"], 2),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "id int, text string")
    got = {r.id: (r.a, r.b, r.n) for r in df.select("id", tokenize("text").alias("a"), tokenize(F.col("text")).alias("b"), text_length("text").alias("n")).collect()}
    for i, (_, toks, n) in enumerate(cases):
        assert got[i][0] == toks and got[i][1] == toks and got[i][2] == n


def test_murmur_buckets(spark):
    pinned = {"": 52572, "a": 41571, "good": 47896, "day": 57453, "bad": 14308}
    df = spark.createDataFrame([([t],) for t in pinned], "tokens array<string>")
    tf = HashingTF(numFeatures=65536, inputCol="tokens", outputCol="tf").transform(df)
    out = tf.select(F.col("tokens")[0].alias("t"), feat.nonzero_entries(F.col("tf")).alias("e")).collect()
    assert {r.t: r.e[0]["idx"] for r in out} == pinned


def test_words_and_labels(spark):
    r = spark.range(1).select(words(F.lit("I can't wait, Café_2 #go!")).alias("w")).collect()[0]
    assert r.w == ["can", "wait", "café_2", "go"]
    raw = [" 4", "4.0", "4", "0", "0.0", "2", "x", None, "4e0"]
    df = spark.createDataFrame([(x,) for x in raw], "s string")
    got = [r.c for r in df.select(label_class(F.col("s")).alias("c")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, 0.0, None, None, None, 1.0]


def test_signed_word_features_unit_norm(spark):
    df = spark.createDataFrame([(1, "go go wait wait wait can"), (2, "!!"), (3, "a b")], "id long, text string")
    hv = feat.signed_word_features(df, "text", "id")
    sq = {r.id: r.s for r in hv.groupBy("id").agg(F.sum(F.col("value") ** 2).alias("s")).collect()}
    assert set(sq) == {1}
    assert sq[1] == pytest.approx(1.0)


def test_feed_envelopes(spark):
    # Made-up feed lines covering good, repeated-key and malformed input.
    lines = [
        '{"0":{"a":4,"b":"good"}}',
        '{"0":{"label":4,"text":"good"},"1":{"label":0,"text":"bad"}}',
        '{"0":{"text":"hi","label":4}}',
        '{"0":{"label":4.0,"text":true}}',
        '{"0":{"label":1,"text":"x"},"0":{"label":2,"text":"y"}}',
        '{"0":{"label":1,"text":"x"},"1":7}',
        '{"0":{"label":null,"text":"x"},"1":{"label":4}}',
        "{}",
        "oops",
        "[1]",
        "",
        " {\"0\":{\"label\":\"0\",\"text\":\"z\"}}\r",
    ]
    df = spark.createDataFrame(
        [(i, "f", "2026-01-01 00:00:00", "2026-01-01 00:00:07", v) for i, v in enumerate(lines)],
        "line_id long, feed string, sent_at string, received_at string, value string",
    ).select("line_id", "feed", F.col("sent_at").cast("timestamp"), F.col("received_at").cast("timestamp"), "value")
    records, rejects = fd.decode(df)
    acc = sorted((r.line_id, r.rec_key, r.label, r.text, r["class"]) for r in records.collect())
    assert acc == [
        (1, "0", "4", "good", 1.0),
        (1, "1", "0", "bad", 0.0),
        (2, "0", "4", "hi", 1.0),
        (3, "0", "4.0", "true", 1.0),
        (4, "0", "2", "y", None),
        (5, "0", "1", "x", None),
        (11, "0", "0", "z", 0.0),
    ]
    rej = sorted((r.line_id, r.rec_key, r.reason) for r in rejects.collect())
    assert rej == [
        (0, "0", "missing_label"),
        (5, "1", "record_not_object"),
        (6, "0", "null_label"),
        (6, "1", "missing_text"),
        (8, None, "not_json"),
        (9, None, "not_object"),
        (10, None, "not_json"),
    ]
    assert {r.batch_id for r in records.collect()} == {(1767225607 * 1_000_000) // 5_000_000}


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "post_id")
    a = {r.post_id: r.side for r in random_split(df.repartition(1), F.col("post_id")).collect()}
    b = {r.post_id: r.side for r in random_split(df.repartition(7), F.col("post_id")).collect()}
    assert a == b
    e1 = exact_split(df.repartition(1), "post_id", 45, 0.2)
    e2 = exact_split(df.repartition(5), "post_id", 45, 0.2)
    s1 = {r.post_id: r.side for r in e1.collect()}
    s2 = {r.post_id: r.side for r in e2.collect()}
    assert s1 == s2
    assert sum(1 for s in s1.values() if s == "test") == math.ceil(0.2 * 1000)


def test_confusion_and_auc(spark):
    rows = [(1.0, 0.9, 1.0), (1.0, 0.6, 1.0), (0.0, 0.6, 1.0), (1.0, 0.4, 0.0), (1.0, 0.3, 0.0), (0.0, 0.2, 0.0), (0.0, 0.1, 0.0)]
    df = spark.createDataFrame(rows, "label double, raw_score double, prediction double").withColumn("g", F.lit(1))
    c = M.confusion(df, ["g"]).collect()[0]
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 2, 2)
    assert c.precision == pytest.approx(2 / 3) and c.recall == 0.5 and c.f1 == pytest.approx(0.571429, abs=1e-6)
    assert M.roc_auc_exact(df, ["g"]).collect()[0].auc == pytest.approx(0.791667, abs=1e-6)
    assert M.roc_auc_binned(df, ["g"]).collect()[0].auc == pytest.approx(0.791667, abs=1e-6)


def test_silhouette(spark):
    pts = [(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [10.0]), (4, 1, [12.0])]
    df = spark.createDataFrame(
        [(i, "r", 0, c, [0], v) for i, c, v in pts],
        "point_id long, run string, batch_id long, cluster int, feat_idx array<int>, feat_val array<double>",
    )
    assert M.silhouette(df, ["run", "batch_id"]).collect()[0].silhouette == pytest.approx(0.976879, abs=1e-6)
    three = df.where("point_id < 4")
    assert M.silhouette(three, ["run", "batch_id"]).collect()[0].silhouette == pytest.approx(0.659218, abs=1e-6)


def test_log_lines_round_half_even(spark):
    df = spark.createDataFrame(
        [("r", "m", 3, 0.125), ("r", "m", 1, 0.025), ("r", "m", 2, 1.0), ("r", "m", 5, None)],
        "run string, model string, batch_id long, accuracy double",
    )
    got = [(r.batch_id, r.line_no, r.line) for r in metric_log_lines(df).orderBy("line_no").collect()]
    assert got == [(1, 1, "0.03"), (2, 2, "1.00"), (3, 3, "0.12")]


def test_previous_in_order_crosses_blocks(spark):
    from moodflow.operators.metrics import previous_in_order

    ids = [3, 5, 9, 17, 18, 40, 41, 100]
    df = spark.createDataFrame([(i,) for i in ids], "b long")
    got = {r.b: r.p for r in previous_in_order(df, [], "b", "p", block=8).collect()}
    assert got == {b: (ids[i - 1] if i else None) for i, b in enumerate(ids)}


def test_exact_median_with_a_hot_group(spark):
    import random

    from moodflow.operators.metrics import exact_median

    rnd = random.Random(7)
    rows = [("hot", rnd.choice([0.5, 0.57, 0.62]) if i % 3 else rnd.random()) for i in range(20001)]
    rows += [("small", v) for v in (3.0, 1.0, 2.0, 10.0)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: r.median for r in exact_median(df, ["g"]).collect()}
    for g in ("hot", "small", "one"):
        vs = sorted(v for k, v in rows if k == g)
        n = len(vs)
        want = (vs[(n - 1) // 2] + vs[n // 2]) / 2
        assert got[g] == pytest.approx(want)


def test_binned_auc_with_frequent_neighbouring_scores(spark):
    rows = [("g", 1.0, 0.5)] * 4000 + [("g", 0.0, 0.5001)] * 1000 + [("g", 0.0, 0.4999)] * 3000 + [("g", float(i % 2), i / 3000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, label double, raw_score double")
    exact, binned = M.roc_auc_exact(df, ["g"]).first(), M.roc_auc_binned(df, ["g"]).first()
    assert (binned.n_pos, binned.n_neg) == (exact.n_pos, exact.n_neg) and binned.auc == pytest.approx(exact.auc, abs=0.01)
