"""Handlers that preview and featurise micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.operators.labels import index_labels
from moodflow.plans.feed import hashed_counts
from moodflow.streaming.feed_stream import write_slices


def preview_records(n: int = 10):
    """Handler keeping each batch's first ``n`` records by line and position in the line."""

    def handler(spark: SparkSession, records: DataFrame, epoch: int, job_dir: str) -> None:
        w = Window.partitionBy("batch_id").orderBy("line_id", "rec_pos")
        top = records.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        write_slices(top.select("batch_id", F.col("rank").cast("int").alias("rank"), "line_id", "rec_key", "label", "text"), f"{job_dir}/preview")

    return handler


def hashed_features_per_batch(width: int = 1 << 16, min_doc_freq: int = 5):
    """Handler building hashed TF-IDF per batch with IDF and label index fitted on that batch."""

    def handler(spark: SparkSession, records: DataFrame, epoch: int, job_dir: str) -> None:
        counts = hashed_counts(records, ["batch_id", "line_id", "rec_key", "label"], width=width).persist()
        n = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        df = counts.groupBy("batch_id", "bucket").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_doc_freq)
        labels = index_labels(
            records.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n")), ["batch_id"]
        ).select("batch_id", "label", "label_index")
        weights = df.join(n, "batch_id").select("batch_id", "bucket", F.log((F.col("n") + 1) / (F.col("df") + 1)).alias("weight"))
        out = (
            counts.join(weights, ["batch_id", "bucket"])
            .join(labels, ["batch_id", "label"])
            .select("batch_id", "line_id", "rec_key", "label_index", "bucket", (F.col("count") * F.col("weight")).alias("value"))
            .where(F.col("value") != 0)
        )
        write_slices(out, f"{job_dir}/features")
        counts.unpersist()

    return handler
