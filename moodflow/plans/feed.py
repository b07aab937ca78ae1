"""Jobs over the live feed read as a table: decoding, rejects, replays and per-batch profiles.

Feed lines are decoded with built-in JSON and array expressions, line by line.
A micro-batch is a 5-second slice of the receive time; every per-batch result
here is an aggregation keyed by ``batch_id`` (and more), so it scales with the
number of records, not with the size of any one batch.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.text import tokenize as tokenize_expr
from moodflow.operators import features as feat
from moodflow.operators import naive_bayes as nb
from moodflow.operators.labels import index_labels
from moodflow.operators.metrics import previous_in_order
from moodflow.plans.posts import clean_posts
from moodflow.session import new_run_dir, table_path
from moodflow.sources import feed as fd

HASH_WIDTH = 1 << 16


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.read_feed(spark, table_path(data_dir, "feed_lines"))


def decoded(spark: SparkSession, data_dir: str, with_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of every received line, replays included."""
    return fd.decode(feed_lines(spark, data_dir), with_position)


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every line into labelled text records; write records by batch and the rejects beside them."""
    records, rejects = decoded(spark, data_dir)
    out = new_run_dir(spark, "decode_feed_lines")
    records.write.partitionBy("batch_id").mode("overwrite").parquet(f"{out}/records")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records").select(*fd.RECORD_COLUMNS)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line and record with the first reason that applies, written beside the records."""
    records, rejects = decoded(spark, data_dir)
    out = new_run_dir(spark, "feed_rejects")
    records.write.partitionBy("batch_id").mode("overwrite").parquet(f"{out}/records")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects").select(*fd.REJECT_COLUMNS)


def feed_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without their later re-deliveries, each with its number of copies."""
    return fd.first_arrivals(feed_lines(spark, data_dir))


FEED_REPLAY_DEDUP_SQL = """
SELECT min(line_id) AS line_id, arg_min(feed, line_id) AS feed, sent_at,
       arg_min(received_at, line_id) AS received_at, value, count(*) AS copies
FROM feed_lines GROUP BY sent_at, value
"""


def feed_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, replays, records, rejects and class balance per micro-batch, with a status flag."""
    lines = feed_lines(spark, data_dir).withColumn("batch_id", fd.batch_id(F.col("received_at")))
    records, rejects = fd.decode(lines.drop("batch_id"))
    per_lines = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    firsts = (
        fd.first_arrivals(lines.drop("batch_id"))
        .withColumn("batch_id", fd.batch_id(F.col("received_at")))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    per_rec = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("class") == 0.0).alias("n_neg"),
        F.count_if(F.col("class") == 1.0).alias("n_pos"),
        F.count_if(F.col("class").isNull()).alias("unlabelled"),
    )
    per_rej = rejects.groupBy("batch_id").agg(
        F.count_if(F.col("rec_key").isNull()).alias("rejected_lines"),
        F.count_if(F.col("rec_key").isNotNull()).alias("rejected_records"),
    )
    z = F.lit(0).cast("long")
    s = (
        per_lines.join(firsts, "batch_id", "left")
        .join(per_rec, "batch_id", "left")
        .join(per_rej, "batch_id", "left")
        .select(
            "batch_id",
            "lines",
            (F.col("lines") - F.coalesce("_firsts", z)).alias("replays"),
            *[F.coalesce(c, z).alias(c) for c in ["records", "rejected_lines", "rejected_records", "n_neg", "n_pos", "unlabelled"]],
        )
    )
    status = (
        F.when(F.col("records") == 0, F.lit("empty"))
        .when(F.col("n_neg") + F.col("n_pos") == 0, F.lit("no_labels"))
        .when((F.col("n_neg") == 0) | (F.col("n_pos") == 0), F.lit("one_class"))
        .otherwise(F.lit("ok"))
    )
    result = s.withColumn("status", status)
    out = new_run_dir(spark, "feed_batch_status")
    result.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)
    return spark.read.parquet(out).select(
        "batch_id", "lines", "replays", "records", "rejected_lines", "rejected_records", "n_neg", "n_pos",
        "unlabelled", "status",
    )


def label_order_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label order a per-batch label index fit gives, exposing class swaps between batches."""
    records, _ = decoded(spark, data_dir)
    counts = records.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n"))
    return index_labels(counts, ["batch_id"])


def vocabulary_overlap_per_batch(spark: SparkSession, data_dir: str, k: int = feat.VOCAB_SIZE) -> DataFrame:
    """How much a per-batch vocabulary refit changes against the previous batch with records."""
    records, _ = decoded(spark, data_dir)
    toks = records.select("batch_id", "line_id", "rec_key", tokenize_expr("text").alias("tokens"))
    totals = toks.select("batch_id", F.explode("tokens").alias("term")).groupBy("batch_id", "term").agg(
        F.count(F.lit(1)).alias("total")
    )
    rank = Window.partitionBy("batch_id").orderBy(F.col("total").desc(), F.col("term").asc())
    vocab = totals.withColumn("idx", F.row_number().over(rank) - 1).where(F.col("idx") < k).drop("total")
    batches = records.select("batch_id").distinct()
    prev = previous_in_order(batches, [], "batch_id", "prev_batch_id")
    shifted = (
        vocab.join(prev.withColumnRenamed("batch_id", "_next").withColumnRenamed("prev_batch_id", "batch_id"), "batch_id")
        .select(F.col("_next").alias("batch_id"), "term", F.col("idx").alias("prev_idx"))
    )
    both = vocab.join(shifted, ["batch_id", "term"], "full_outer")
    per = both.groupBy("batch_id").agg(
        F.count("idx").alias("vocab_size"),
        F.count_if(F.col("idx").isNotNull() & F.col("prev_idx").isNull()).alias("n_new"),
        F.count_if(F.col("idx").isNull() & F.col("prev_idx").isNotNull()).alias("n_dropped"),
        F.count_if(F.col("idx") == F.col("prev_idx")).alias("n_same_index"),
    )
    return prev.join(per, "batch_id", "left").select(
        "batch_id",
        F.coalesce("vocab_size", F.lit(0)).cast("long").alias("vocab_size"),
        "prev_batch_id",
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce("n_same_index", F.lit(0)).cast("long").alias("n_same_index"),
    )


def hashed_counts(df: DataFrame, keys: list[str], text_col: str = "text", width: int = HASH_WIDTH) -> DataFrame:
    """``keys..., bucket, count``: MurmurHash3 bucket counts of each row's tokens."""
    toks = df.select(*keys, tokenize_expr(text_col).alias("tokens"))
    tf = HashingTF(numFeatures=width, inputCol="tokens", outputCol="tf").transform(toks)
    return feat.explode_vector(tf, "tf", keys, "bucket", "count")


def feed_nb_stats(records: DataFrame) -> DataFrame:
    """Mergeable multinomial statistics ``class, bucket, n_class, sum_count, n_docs`` of labelled records.

    Statistics are first formed per ``batch_id`` and then added up, which is
    exactly how a stream adds one batch at a time; any other division of the
    records adds up to the same table.
    """
    lab = records.where(F.col("class").isNotNull())
    counts = hashed_counts(lab, ["batch_id", "line_id", "rec_key", "class"])
    per_batch = counts.groupBy("batch_id", "class", "bucket").agg(
        F.sum("count").alias("sum_count"), F.count(F.lit(1)).alias("n_docs")
    )
    merged = per_batch.groupBy("class", "bucket").agg(
        F.sum("sum_count").alias("sum_count"), F.sum("n_docs").alias("n_docs")
    )
    n_class = lab.groupBy("class").agg(F.count(F.lit(1)).alias("n_class"))
    return merged.join(F.broadcast(n_class), "class").select("class", "bucket", "n_class", "sum_count", "n_docs")


def naive_bayes_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes statistics over the whole feed, added batch by batch; stored under the last batch id."""
    records, _ = decoded(spark, data_dir)
    stats = feed_nb_stats(records).persist()
    last = records.agg(F.max("batch_id")).collect()[0][0]
    out = new_run_dir(spark, "naive_bayes_merge_batches")
    stats.write.mode("overwrite").parquet(f"{out}/version={last}")
    return spark.read.parquet(f"{out}/version={last}")


def score_posts_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with the multinomial model learned from the whole feed."""
    records, _ = decoded(spark, data_dir)
    stats = feed_nb_stats(records).persist()
    # Counted from the records: a class may have none with a token, and still has its share.
    counts = {float(r["class"]): int(r["count"]) for r in records.where(F.col("class").isNotNull()).groupBy("class").count().collect()}
    model = nb.NaiveBayesStats(
        stats.select("class", F.col("bucket").alias("idx"), F.col("sum_count").alias("sum_value"), "n_docs"),
        counts,
        HASH_WIDTH,
    )
    posts = clean_posts(spark, data_dir).select("post_id", "class", "text")
    entries = hashed_counts(posts, ["post_id"]).select("post_id", F.col("bucket").alias("idx"), F.col("count").alias("value"))
    scored = nb.score(model, entries, posts.select("post_id", "class"), ["post_id"], nb.MULTINOMIAL)
    return scored.select("post_id", "class", "score_0", "score_1", "prediction")


LATE_SECONDS = 30


def feed_relay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each relay: lines, re-deliveries, late lines, clock-skewed lines and the worst delay.

    A line is late when it arrives more than 30 s after it was sent, and
    clock-skewed when it arrives before it was sent. Replays are attributed to
    the relay that delivered the later copy. One aggregation per relay after the
    replay marking; relays are few, so the result is small.
    """
    lines = feed_lines(spark, data_dir)
    firsts = fd.first_arrivals(lines).select("line_id", F.lit(True).alias("_first"))
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    marked = lines.join(firsts, "line_id", "left").withColumn("_delay", delay)
    return marked.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_first").isNull()).alias("replays"),
        F.count_if(F.col("_delay") > LATE_SECONDS).alias("late_lines"),
        F.count_if(F.col("_delay") < 0).alias("skewed_lines"),
        F.max("_delay").alias("max_delay_s"),
    )


FEED_RELAY_PROFILE_SQL = """
WITH f AS (SELECT *, min(line_id) OVER (PARTITION BY sent_at, value) AS first_id,
                  (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay FROM feed_lines)
SELECT feed, count(*) AS lines, count(*) FILTER (WHERE line_id <> first_id) AS replays,
       count(*) FILTER (WHERE delay > 30) AS late_lines, count(*) FILTER (WHERE delay < 0) AS skewed_lines,
       max(delay) AS max_delay_s
FROM f GROUP BY feed
"""
