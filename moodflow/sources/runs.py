"""Artifacts left by model runs: metric logs, scored holdouts and cluster assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METRIC_LINES_SCHEMA = "run string, model string, line_no int, line string"
PREDICTIONS_SCHEMA = (
    "run string, model string, batch_id bigint, row_no int, label double, raw_score double, prediction double"
)
CLUSTER_POINTS_SCHEMA = (
    "point_id bigint, run string, batch_id bigint, cluster int, width int, "
    "feat_idx array<int>, feat_val array<double>"
)


def read_metric_lines(spark: SparkSession, path: str) -> DataFrame:
    """Printed metric logs, one row per line; replayed copies of a line count once."""
    return spark.read.schema(METRIC_LINES_SCHEMA).parquet(path).dropDuplicates(["run", "model", "line_no"])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Scored holdout rows; a replayed batch's repeated rows count once."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(path).dropDuplicates(["run", "model", "batch_id", "row_no"])


def read_cluster_points(spark: SparkSession, path: str) -> DataFrame:
    """Sparse TF-IDF rows with their assigned cluster."""
    return spark.read.schema(CLUSTER_POINTS_SCHEMA).parquet(path)
