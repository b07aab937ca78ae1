"""A naive Bayes model that grows slice by slice, kept as what each slice adds.

The model before a slice is the sum of all earlier slices' additions. Every slice stores its own, so a late line changes the additions
of one slice. Running sums over the slices then score any number of them in the same few jobs; no slice waits
for another one. Sums up to the newest slice are stored with each trigger, and older additions are read only after a late line.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.hashing import record_key
from moodflow.operators.split import TRAIN, random_split
from moodflow.plans.feed import hashed_counts
from moodflow.session import newest_complete
from moodflow.streaming.feed_stream import Handler, in_order, read_table, write_slices

#: What a slice adds for a bucket in rows of class 0 and 1: the sum of its counts.
ADDED = "bucket int, s0 double, s1 double, info string, batch_id bigint"
#: In place of a bucket: the number of rows, and the sum over all buckets.
ROWS, TOTAL = -1, -2
SETTINGS = {"classes": [0.0, 1.0], "features": "murmur3_token_counts"}


def additions(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``batch_id, bucket, s0, s1`` of training rows and their token counts."""
    one = counts.select("batch_id", "class", F.explode(F.array("bucket", F.lit(TOTAL))).alias("bucket"), "count")
    parts = one.unionByName(rows.select("batch_id", "class", F.lit(ROWS).alias("bucket"), F.lit(1.0).alias("count")))
    return parts.groupBy("batch_id", "bucket").agg(*[F.sum(F.when(F.col("class") == c, F.col("count")).otherwise(0.0)).alias(f"s{c}") for c in (0, 1)])


def _sums_before(spark: SparkSession, job_dir: str, epoch: int, first: int) -> DataFrame:
    """``bucket, s0, s1`` over all slices before ``first``."""
    found = newest_complete(spark, f"{job_dir}/sums", "epoch", epoch)
    if found is not None:
        sums = spark.read.schema(ADDED).parquet(f"{job_dir}/sums/epoch={found}")
        if sums.agg(F.max("batch_id")).first()[0] < first:
            return sums.select("bucket", "s0", "s1")
    earlier = read_table(spark, f"{job_dir}/state", ADDED).where(F.col("batch_id") < first)
    return earlier.groupBy("bucket").agg(F.sum("s0").alias("s0"), F.sum("s1").alias("s1"))


def score_in_order(rows: DataFrame, counts: DataFrame, added: DataFrame, before: DataFrame, width: int) -> DataFrame:
    """``rows`` with ``seen``, the rows learned from before their slice, and the ``prediction`` of that model."""
    so_far = Window.partitionBy("bucket").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = added.unionByName(before.select(F.lit(-1).cast("long").alias("batch_id"), "bucket", "s0", "s1"))
    sums = steps.withColumns({f"s{c}": F.coalesce(F.sum(f"s{c}").over(so_far), F.lit(0.0)) for c in (0, 1)}).where("batch_id >= 0")
    fixed = sums.where(F.col("bucket") == ROWS).select("batch_id", F.col("s0").alias("n0"), F.col("s1").alias("n1")).join(
        sums.where(F.col("bucket") == TOTAL).select("batch_id", F.col("s0").alias("t0"), F.col("s1").alias("t1")), "batch_id", "left")
    terms = [F.sum(F.col("count") * F.log1p(f"s{c}")).alias(f"s{c}") for c in (0, 1)]
    found = counts.join(sums, ["batch_id", "bucket"]).groupBy("batch_id", "rkey").agg(*terms, F.sum("count").alias("length"))
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    score = lambda c: F.log(F.col(f"n{c}") / (F.col("n0") + F.col("n1"))) + zero(f"s{c}") - zero("length") * F.log(zero(f"t{c}") + width)
    one = (F.col("n1") > 0) & ((F.col("n0") == 0) | (score(1) > score(0)))
    return rows.join(fixed, "batch_id").join(found, ["batch_id", "rkey"], "left").select(
        "batch_id", "rkey", "class", (F.col("n0") + F.col("n1")).alias("seen"), F.when(one, 1.0).otherwise(0.0).alias("prediction"))


def incremental_naive_bayes(width: int = 1 << 16) -> Handler:
    """Score every slice's training rows with the model of all slices before it, then add them."""
    def handler(spark: SparkSession, records: DataFrame, epoch: int, job_dir: str) -> None:
        labelled = records.where(F.col("class").isNotNull()).withColumn("rkey", record_key(F.col("line_id"), F.col("rec_key")))
        train = random_split(labelled, F.col("rkey"), 100, 0.8).where(F.col("side") == TRAIN).select("batch_id", "rkey", "class", "text").persist()
        counts = hashed_counts(train, ["batch_id", "rkey", "class"], width=width).persist()
        added = additions(train, counts).persist()
        first, last = added.agg(F.min("batch_id"), F.max("batch_id")).first()
        if first is not None:
            before = _sums_before(spark, job_dir, epoch, first).persist()
            scored = score_in_order(train, counts, added, before, width)
            right = lambda c: F.when(F.max("seen") > 0, c)
            metrics = scored.groupBy("batch_id").agg(
                F.count_if(F.col("seen") > 0).alias("n_scored"),
                right(F.avg((F.col("class") == F.col("prediction")).cast("double"))).alias("accuracy"),
                right(F.coalesce(F.avg(F.when(F.col("prediction") == 1, F.col("class"))), F.lit(0.0))).alias("precision"))
            write_slices(metrics.withColumn("model", F.lit("naive_bayes_incremental")), f"{job_dir}/metrics", "model")
            info = F.lit(json.dumps(SETTINGS | {"width": width}))
            sums = added.select("bucket", "s0", "s1").unionByName(before).groupBy("bucket").agg(F.sum("s0").alias("s0"), F.sum("s1").alias("s1"))
            sums.select("bucket", "s0", "s1", info.alias("info"), F.lit(last).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{job_dir}/sums/epoch={epoch}")
            before.unpersist()  # it may come from the table that is written next
            write_slices(added.withColumn("info", F.when(F.col("bucket") == ROWS, info)), f"{job_dir}/state")
        for table in (train, counts, added):
            table.unpersist()

    return in_order(handler)
