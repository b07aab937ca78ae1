"""Streams whose results do not depend on micro-batches: mood by sending time, and live scores.

Both handle each trigger's lines once and store their part under the trigger's epoch, so that a repeated trigger replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import models as ml
from moodflow.session import stream_path
from moodflow.sources import feed as fd
from moodflow.streaming.feed_stream import read_table, write_partitions

TREND_SCHEMA = "n_records long, n_pos long, n_neg long, n_unlabelled long, starts_at long"
LINE_SCHEMA = "sent_at timestamp, digest string, n_records long, n_pos long, n_neg long, epoch int, starts_at long"
SCORES_SCHEMA = "line_id long, rec_key string, batch_id long, class double, probability double, prediction double, epoch int"


def run_lines(spark: SparkSession, source: str, job_dir: str, each: Callable[[DataFrame, int], None], max_files: int | None = None, interval: str | None = None) -> None:
    """Hand every trigger's new lines to ``each``: until the input is used up, or every ``interval`` until the query is stopped."""
    reader = spark.readStream.schema(fd.FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream = reader.parquet(stream_path(source)).writeStream.foreachBatch(each).option("checkpointLocation", f"{job_dir}/checkpoint")
    stream.trigger(**trigger).start().awaitTermination()


def sentiment_trend(spark: SparkSession, source: str, job_dir: str, window: str = "15 minutes", **options) -> DataFrame:
    """Records by class in each ``window`` of the time they were sent.

    A trigger stores the counts of its lines by window and then sums up the windows it touched again, from all their lines. Lines that were
    delivered more than once have equal contents and so equal counts, of which one is taken. So neither the order in which lines arrive nor
    their delay matters, and no state has to be kept open for late ones.
    """
    def each(lines: DataFrame, epoch: int) -> None:
        lines = lines.persist()
        records, rejects = fd.decode(lines)
        rejects.write.mode("overwrite").parquet(f"{job_dir}/rejects/epoch={epoch}")
        of = lambda c: F.count_if(F.col("class") == c)
        counts = records.groupBy("line_id").agg(F.count("*").alias("n_records"), of(1.0).alias("n_pos"), of(0.0).alias("n_neg"))
        sent = lines.select("line_id", "sent_at", F.md5("value").alias("digest"), F.unix_seconds(F.window("sent_at", window)["start"]).alias("starts_at"))
        found = sent.join(counts, "line_id").drop("line_id").withColumn("epoch", F.lit(epoch))
        write_partitions(found, f"{job_dir}/lines", ["epoch", "starts_at"])
        lines.unpersist()
        stored = read_table(spark, f"{job_dir}/lines", LINE_SCHEMA).where(F.col("epoch") <= epoch)
        touched = [r[0] for r in stored.where(F.col("epoch") == epoch).select("starts_at").distinct().collect()]
        once = stored.where(F.col("starts_at").isin(touched)).groupBy("starts_at", "sent_at", "digest").agg(*[F.max(c).alias(c) for c in ("n_records", "n_pos", "n_neg")])
        sums = once.groupBy("starts_at").agg(*[F.sum(c).alias(c) for c in ("n_records", "n_pos", "n_neg")])
        write_partitions(sums.withColumn("n_unlabelled", F.expr("n_records - n_pos - n_neg")), f"{job_dir}/trend", ["starts_at"])

    run_lines(spark, source, job_dir, each, **options)
    share = F.try_divide(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")).cast("double").alias("positive_share")
    return read_table(spark, f"{job_dir}/trend", TREND_SCHEMA).select(F.timestamp_seconds("starts_at").alias("window_start"), "n_records", "n_pos", "n_neg", "n_unlabelled", share)


def live_scores(spark: SparkSession, source: str, job_dir: str, model: PipelineModel, **options) -> DataFrame:
    """The probability of class 1 for every record of the feed, from a model that stays as it is."""
    def each(lines: DataFrame, epoch: int) -> None:
        records, rejects = fd.decode(lines)
        rejects.write.mode("overwrite").parquet(f"{job_dir}/rejects/epoch={epoch}")
        scored = ml.probability_columns(model.transform(records.select("line_id", "rec_key", "batch_id", "class", "text")))
        scored.select("line_id", "rec_key", "batch_id", "class", F.col("probability_1").alias("probability"), F.col("prediction_1").alias("prediction")).write.mode(
            "overwrite").parquet(f"{job_dir}/scores/epoch={epoch}")

    run_lines(spark, source, job_dir, each, **options)
    return read_table(spark, f"{job_dir}/scores", SCORES_SCHEMA).drop("epoch")
