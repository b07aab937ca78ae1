"""Laws for jobs whose results are approximate or not fixed, on the sf0.001 tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from moodflow.functions.text import tokenize as tokenize_expr
from moodflow.plans import posts


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_approximations_within_bounds(spark, small):
    clean = posts.clean_posts(spark, small)
    exact = clean.select("lang", F.explode(tokenize_expr("text")).alias("t")).groupBy("lang").agg(
        F.countDistinct("t").alias("exact")
    )
    approx = posts.approx_distinct_terms(spark, small)
    for r in approx.join(exact, approx["lang"].eqNullSafe(exact["lang"])).collect():
        assert abs(r["distinct_terms"] - r["exact"]) <= 0.05 * r["exact"]
    terms = clean.select(F.explode(tokenize_expr("text")).alias("term"))
    m = terms.count()
    counts = {r.term: r["count"] for r in terms.groupBy("term").count().collect()}
    top = {r.term: r.est_count for r in posts.approx_vocabulary_topk(spark, small).collect()}
    assert len(top) <= 1000
    kth = sorted(counts.values(), reverse=True)[min(999, len(counts) - 1)]
    assert all(abs(top[t] - counts[t]) <= 0.001 * m for t in top)
    assert all(t in top for t, c in counts.items() if c > kth + 0.002 * m)


def test_vector_export_and_hashing_laws(spark, small):
    ve = posts.vector_export(spark, small).collect()
    for r in ve:
        assert len(r.indices) == len(r.vals) and len(set(r.indices)) == len(r.indices)
        assert all(0 <= i < r.width for i in r.indices) and list(r.indices) == sorted(r.indices)
    tf = posts.hashing_tf(spark, small).groupBy("post_id").agg(F.sum("count").alias("s"))
    toks = posts.tokenize(spark, small).select("post_id", F.size("tokens").alias("n"))
    bad = toks.join(tf, "post_id", "left").where(F.coalesce("s", F.lit(0.0)) != F.col("n")).count()
    assert bad == 0


def test_exact_holdout_size(spark, small):
    s = posts.split_exact(spark, small)
    n = s.count()
    assert s.where("side = 'test'").count() == math.ceil(0.2 * n)
