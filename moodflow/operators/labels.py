"""Label indexing: raw label strings to 0.0, 1.0, ... by falling frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.operators.ranges import running_totals


def index_labels(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``label_index`` to ``keys..., label, n`` rows.

    Within each key group, labels rank by ``n`` descending and then by label in
    code-point order, from 0.0. There may be any number of labels.
    """
    ranked = running_totals(counts, keys, [F.col("n").desc(), F.col("label").asc()], {"label_index": F.lit(1)}, "index_labels")
    return ranked.withColumn("label_index", F.col("label_index").cast("double"))
