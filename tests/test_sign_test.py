"""The sign test against known values and plain binomial sums."""

from __future__ import annotations

from math import comb

from pyspark.sql import functions as F

from moodflow.operators.metrics import sign_test


def test_sign_test_matches_binomial_sums(spark):
    wins = [(1, 7), (3, 3), (0, 0), (0, 5), (900, 1100)]
    got = {(r.a, r.b): r.p for r in spark.createDataFrame(wins, "a bigint, b bigint").withColumn("p", sign_test(F.col("a"), F.col("b"))).collect()}
    assert abs(got[1, 7] - 0.0703125) < 1e-12 and got[3, 3] == 1
    for a, b in wins:
        want = min(1.0, 2 * sum(comb(a + b, i) for i in range(min(a, b) + 1)) / 2 ** (a + b))
        assert abs(got[a, b] - want) < 1e-9
