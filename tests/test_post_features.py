"""Post features recomputed in plain Python from the tokens and the split."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover

from conftest import data_root
from moodflow.operators.features import term_stats
from moodflow.plans import posts


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    kept = {r.post_id: [t for t in r.tokens if t.lower() not in stop] for r in posts.tokenize(spark, folder).collect()}
    return folder, kept


def test_stop_words_are_dropped(spark, tables):
    folder, kept = tables
    assert {r.post_id: list(r.tokens) for r in posts.remove_stopwords(spark, folder).collect()} == kept


def test_terms_are_counted_in_one_aggregation(spark, capsys):
    rows = spark.createDataFrame([(["a", "b", "a"],), (["", "a"],), ([],), (None,)], "tokens array<string>")
    stats = term_stats(rows, "tokens")
    stats.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(stats.collect()) == [("", 1, 1), ("a", 3, 2), ("b", 1, 1)]


def test_length_features_and_class_sums(spark, tables):
    folder, kept = tables
    side = {r.post_id: (r.side, r["class"]) for r in posts.exact_split_posts(spark, folder).collect()}
    length = {r.post_id: r.n_chars for r in posts.text_length(spark, folder).collect()}
    train = [p for p, (s, _) in side.items() if s == "train"]
    total, texts = Counter(), Counter()
    for p in train:
        total.update(kept[p])
        texts.update(set(kept[p]))
    rank = {t: i for i, t in enumerate(sorted(total, key=lambda t: (-total[t], t)))}
    want = {}
    for p in side:
        for t, n in Counter(kept[p]).items():
            if t in rank and (value := n * math.log((len(train) + 1) / (texts[t] + 1))):
                want[p, rank[t]] = value
        if length[p]:
            want[p, len(rank)] = length[p]
    got = posts.features_with_length(spark, folder).collect()
    assert {r.width for r in got} == {len(rank) + 1}
    assert {(r.post_id, r.idx): r.value for r in got} == pytest.approx(want)
    sums, docs = defaultdict(float), Counter()
    for (p, i), value in want.items():
        if side[p][0] == "train":
            sums[side[p][1], i] += value
            docs[side[p][1], i] += 1
    stats = posts.nb_sufficient_stats(spark, folder).collect()
    assert {(r["class"], r.idx): r.sum_value for r in stats} == pytest.approx(dict(sums))
    assert {(r["class"], r.idx): r.n_docs for r in stats} == docs
    assert {r["class"]: r.n_class for r in stats} == Counter(side[p][1] for p in train)


def test_arrival_lag_by_day(spark, tables):
    folder, _ = tables
    lags = defaultdict(list)
    for r in posts.clean_posts(spark, folder).selectExpr("unix_micros(collected_at) c", "unix_micros(posted_at) p").collect():
        lags[dt.date(1970, 1, 1) + dt.timedelta(days=r.c // 86_400_000_000)].append((r.c - r.p) / 1e6)
    got = {r.day: r for r in posts.post_arrival_lag(spark, folder).collect()}
    assert got.keys() == lags.keys()
    for day, own in lags.items():
        own.sort()
        assert (got[day].n_posts, got[day].n_late) == (len(own), sum(x > 3600 for x in own))
        assert got[day].p99_lag_s == own[math.ceil(0.99 * len(own)) - 1]
