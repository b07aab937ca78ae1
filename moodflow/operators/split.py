"""Seeded train/holdout splits that do not depend on partitioning or row order.

``random_split`` is a pure projection: each row's side comes from an MD5 hash
of its key, so no shuffle is needed and a row keeps its side on every run.

``exact_split`` holds out exactly ``ceil(share * n)`` rows, those with the
largest ``(hash, key)``. Instead of sorting all rows (a global sort or a
single-partition window), it finds the cut with two small histograms of the
32-bit hash, each at most 65,536 counts, and then needs only the rows that share
the exact boundary hash value. The final assignment is again a projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.hashing import TWO_POW_32, md5_prefix_uint

TRAIN = "train"
TEST = "test"
HALF_BITS = 16
HALF_MASK = (1 << HALF_BITS) - 1


def hash_key(key: Column, seed: int) -> Column:
    """The 32-bit split hash of ``'<seed>:<key>'`` as a long."""
    return md5_prefix_uint(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def random_split(
    df: DataFrame, key: Column, seed: int = 100, fraction: float = 0.8, u_col: str = "u"
) -> DataFrame:
    """Add ``u`` and ``side``: 'train' when ``u < fraction``, else 'test'."""
    u = hash_key(key, seed) / F.lit(TWO_POW_32)
    return df.withColumn(u_col, u).withColumn(
        "side", F.when(F.col(u_col) < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def _top_cut(counts: list[tuple[int, int]], need: int) -> tuple[int, int]:
    """Walk ``(value, count)`` pairs from the largest value down until ``need`` rows are covered.

    Returns the boundary value and how many rows must still be taken from it.
    """
    taken = 0
    for value, count in sorted(counts, reverse=True):
        if taken + count >= need:
            return value, need - taken
        taken += count
    raise ValueError("fewer rows than requested")


def exact_split(
    df: DataFrame, key: str, seed: int = 45, test_share: float = 0.2, persist: bool = True
) -> DataFrame:
    """Add ``side``: exactly ``ceil(test_share * n)`` rows with the largest ``(u, key)`` are 'test'.

    ``key`` must be a unique, orderable column. Only bounded summaries reach the
    driver: two histograms of at most 65,536 buckets and the keys sharing the
    boundary hash (a 32-bit collision set).
    """
    h = hash_key(F.col(key), seed)
    hashed = df.withColumn("_h", h)
    if persist:
        hashed = hashed.persist()
    n = hashed.count()
    need = math.ceil(test_share * n)
    if need == 0:
        return hashed.withColumn("side", F.lit(TRAIN)).drop("_h")
    hi = F.shiftright(F.col("_h"), HALF_BITS)
    coarse = [
        (r[0], r[1])
        for r in hashed.groupBy(hi.alias("b")).count().collect()
    ]
    b_hi, need = _top_cut(coarse, need)
    fine = [
        (r[0], r[1])
        for r in hashed.where(hi == b_hi)
        .groupBy(F.col("_h").bitwiseAND(F.lit(HALF_MASK)).alias("b"))
        .count()
        .collect()
    ]
    b_lo, need = _top_cut(fine, need)
    h_cut = (b_hi << HALF_BITS) | b_lo
    ties = (
        hashed.where(F.col("_h") == h_cut)
        .select(key)
        .orderBy(F.col(key).desc())
        .limit(need)
        .agg(F.min(key))
        .collect()[0][0]
    )
    is_test = (F.col("_h") > F.lit(h_cut)) | ((F.col("_h") == F.lit(h_cut)) & (F.col(key) >= F.lit(ties)))
    return hashed.withColumn(
        "side", F.when(is_test, F.lit(TEST)).otherwise(F.lit(TRAIN))
    ).drop("_h")
