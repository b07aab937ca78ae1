"""The backtest by days and the effect of shards on the online classifier."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodflow.operators import features
from moodflow.plans.posts import clean_posts


def test_shared_counts_weigh_as_a_fit_on_each_side(spark):
    """Every training side used to count and join its terms anew; sharing the counts must not change a weight."""
    rows = spark.createDataFrame([(i % 3, f"good day w{i % 4} " + "rain " * (i % 2) + f"w{i}") for i in range(60)], "part int, text string")
    shared = features.fit_shared_counts(rows, "part", {0: [1, 2], 1: [0]}, vocab_size=6)
    entries = lambda df, terms: sorted((r.text, terms[r.idx], round(r.value, 9)) for r in features.explode_vector(df, "features", ["text"], "idx", "value").collect())
    for side, parts in ((0, [1, 2]), (1, [0])):
        alone = features.fit_counted_features(rows.where(F.col("part").isin(parts)), vocab_size=6)
        found = shared.weigh(side, shared.counts.transform(rows))
        assert entries(found, shared.counts.stages[-1].vocabulary) == entries(alone.transform(rows), alone.vocabulary.terms) != []
