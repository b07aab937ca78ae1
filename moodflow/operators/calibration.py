"""Calibration: the rising function of a score that fits the labels best (isotonic regression)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.operators.ranges import in_ranges


def pooled(levels: pd.DataFrame) -> pd.DataFrame:
    """Steps with strictly rising shares of positives, from neighbouring levels in order of their scores."""
    steps: list[list] = []
    for low, high, n, pos in levels.sort_values("score_from")[["score_from", "score_to", "n_rows", "n_pos"]].itertuples(index=False):
        n, pos = int(n), int(pos)
        while steps and steps[-1][3] * n >= pos * steps[-1][2]:
            low, _, more, more_pos = steps.pop()
            n, pos = n + more, pos + more_pos
        steps.append([low, high, n, pos])
    return pd.DataFrame(steps, columns=["score_from", "score_to", "n_rows", "n_pos"])


def calibrate(pred: DataFrame, keys: list[str], label: str = "label", score: str = "raw_score") -> DataFrame:
    """``keys..., step, score_from, score_to, n_rows, n_pos, probability`` of each group's calibration, steps from 1 by score.

    Pooling neighbours in parts first and then what is left of the parts gives the same steps as pooling all at once. What is left is little:
    shares that rise strictly are different fractions, and n rows have room for no more than about n^(2/3) of these.
    Rows with another label than 0 or 1, or whose score is null or not a number, are left out.
    """
    levels = pred.where(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull() & ~F.isnan(score)).groupBy(*keys, (F.col(score) + 0.0).alias("score_from")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(label) == 1.0).alias("n_pos")).withColumn("score_to", F.col("score_from"))
    placed = in_ranges(levels, keys, [F.col("score_from")], "calibration")
    fields = [f"`{k}` {levels.schema[k].dataType.simpleString()}" for k in keys] + ["score_from double, score_to double, n_rows long, n_pos long"]

    def of_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = pooled(rows)
        for i, k in enumerate(keys):
            out.insert(i, k, [key[i]] * len(out))
        return out

    def of_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = of_part(key, rows)
        return out.assign(step=range(1, len(out) + 1), probability=out["n_pos"] / out["n_rows"])

    parts = placed.groupBy(*keys, "_range").applyInPandas(of_part, ", ".join(fields))
    steps = parts.groupBy(*keys).applyInPandas(of_group, ", ".join([*fields, "step long, probability double"]))
    return steps.select(*keys, "step", "score_from", "score_to", "n_rows", "n_pos", "probability")
