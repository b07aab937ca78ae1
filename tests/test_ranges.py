"""Totals, ranks, ROC areas, calibrations and silhouettes of large groups against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from moodflow.operators.calibration import calibrate
from moodflow.operators.labels import index_labels
from moodflow.operators.metrics import roc_auc_exact, silhouette


@pytest.fixture
def in_small_parts(spark):
    """Parts are neither joined by size nor few, so that groups take several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_of_many_labels(spark, in_small_parts):
    counts = [(f"l{i}", i % 7) for i in range(3000)]
    got = index_labels(spark.createDataFrame(counts, "label string, n long"), []).collect()
    assert [(r.label, r.n) for r in sorted(got, key=lambda r: r.label_index)] == sorted(counts, key=lambda x: (-x[1], x[0]))
    assert sorted(r.label_index for r in got) == list(range(3000))


def test_area_of_a_large_group(spark, in_small_parts):
    rng = random.Random(3)
    rows = [("g", float(rng.random() < 0.4), round(rng.random(), 3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, label double, raw_score double")
    pos, neg = ([s for _, c, s in rows if c == x] for x in (1.0, 0.0))
    want = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    assert roc_auc_exact(df, ["g"]).first().auc == pytest.approx(want)
    assert roc_auc_exact(df, ["g"], small=True).first().auc == pytest.approx(want)


def _best_rising(points: list[tuple[float, float]]) -> list[float]:
    """Value at each score by the formula max over starts of min over ends of the mean between them."""
    levels = [(s, [c for _, c in of]) for s, of in groupby(sorted(points), key=lambda x: x[0])]
    mean = lambda a, b: sum(sum(c) for _, c in levels[a:b + 1]) / sum(len(c) for _, c in levels[a:b + 1])
    n = len(levels)
    return [(levels[i][0], max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1))) for i in range(n)]


def test_calibration_equals_the_best_rising_function(spark, in_small_parts):
    rng = random.Random(4)
    rows = [("hot", s := round(rng.uniform(-1, 1) * 16) / 16, float(rng.random() < (s + 1) / 2)) for _ in range(400)]
    rows += [("four", float(i), float(i % 2 == 0)) for i in range(1, 5)] + [("zero", -0.0, 1.0), ("zero", 0.0, 0.0), ("zero", float("nan"), 1.0), ("zero", 1.0, None), ("zero", None, 1.0)]
    found = calibrate(spark.createDataFrame(rows, "run string, raw_score double, label double"), ["run"]).orderBy("run", "step").collect()
    by_run = {k: list(v) for k, v in groupby(found, key=lambda r: r.run)}
    assert [(r.step, r.n_rows, r.n_pos, r.probability) for r in by_run["four"]] == [(1, 1, 0, 0.0), (2, 2, 1, 0.5), (3, 1, 1, 1.0)]
    assert [(r.score_from, r.score_to, r.n_rows, r.n_pos) for r in by_run["zero"]] == [(0.0, 0.0, 2, 1)]
    steps = by_run["hot"]
    assert [r.step for r in steps] == list(range(1, len(steps) + 1)) and len(steps) > 3
    assert all(a.probability < b.probability and a.score_to < b.score_from for a, b in zip(steps, steps[1:]))
    for score, value in _best_rising([(s, c) for g, s, c in rows if g == "hot"]):
        assert [r.probability for r in steps if r.score_from <= score <= r.score_to] == [pytest.approx(value)]


def test_silhouette_of_a_divided_group(spark):
    rng = random.Random(5)
    points = [("hot", i, i % 3, [0, 1 + i % 4], [rng.random() + i % 3, rng.random()]) for i in range(120)] + [("alone", 0, 0, [1], [1.0])]
    df = spark.createDataFrame(points, "g string, point_id long, cluster int, feat_idx array<int>, feat_val array<double>")
    vectors = [(c, dict(zip(idx, val))) for g, _, c, idx, val in points if g == "hot"]
    apart = lambda x, y: sum((x.get(i, 0) - y.get(i, 0)) ** 2 for i in range(5))
    scores = []
    for i, (c, x) in enumerate(vectors):
        mean = lambda k: sum(apart(x, y) for j, (o, y) in enumerate(vectors) if o == k and j != i) / sum(o == k and j != i for j, (o, _) in enumerate(vectors))
        a, b = mean(c), min(mean(k) for k in range(3) if k != c)
        scores.append((b - a) / max(a, b))
    found = {r.g: r for r in silhouette(df, ["g"], part_size=7).collect()}
    assert (found["hot"].n_points, found["hot"].n_clusters) == (120, 3) and found["hot"].silhouette == pytest.approx(sum(scores) / 120)
    assert (found["alone"].n_points, found["alone"].n_clusters, found["alone"].silhouette) == (1, 1, None)
