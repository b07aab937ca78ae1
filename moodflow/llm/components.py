"""Connected components of an undirected graph, by alternating star operations.

Every node is linked step by step to the smallest node known nearby (first its
larger neighbours, then its smaller ones) until each component is a star around
its smallest node. Each step aggregates minima and joins them back, so no node's
neighbour list is ever collected, however many neighbours it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored


def _stars(pairs: DataFrame, centre: str, leaf: str) -> DataFrame:
    """Link the ``leaf`` of every pair to the smallest node beside its ``centre``."""
    low = pairs.groupBy(centre).agg(F.min(leaf).alias("low"))
    return pairs.join(low, centre)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``; returns ``node`` and ``component``.

    ``component`` is the smallest node reachable. Nodes that are the smallest of
    their component, or that no link names, are left out. Repeated links, links in
    both directions and links of a node to itself change nothing; no links give no rows.
    """
    def oriented(df, x, y):
        return df.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct()

    links = stored(oriented(links, "a", "b"), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        larger = _stars(both, "u", "v").where("v > u").select(F.col("v").alias("a"), F.least("u", "low").alias("b"))
        down = oriented(larger, "a", "b").select(F.col("high").alias("u"), F.col("low").alias("v"))
        smaller = _stars(down, "u", "v").select(
            F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("low").alias("b")),
                              F.struct(F.col("v").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = stored(oriented(smaller, "a", "b"), "components")
