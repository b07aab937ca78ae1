"""Crawled posts: declared schema, reader and validation into clean labelled text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.labels import label_class

POSTS_SCHEMA = (
    "post_id bigint, user_id bigint, posted_at timestamp, collected_at timestamp, "
    "lang string, sentiment string, text string"
)

CLEAN_COLUMNS = ["post_id", "user_id", "posted_at", "sentiment", "text", "class"]


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the post crawl with its declared schema (no inference)."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path)


def validate_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw posts into ``(clean, rejects)``.

    Redelivered copies of a post are identical, so one row per ``post_id`` is
    kept; this is a single hash aggregation on the key with map-side combine.
    Rows whose text is NULL go to ``rejects`` with a reason. ``class`` is derived
    from the raw label (1.0 positive, 0.0 negative, NULL unlabelled) while
    ``sentiment`` and ``text`` are kept exactly as delivered. ``lang`` and
    ``collected_at`` stay on the clean rows for jobs that group by them.
    """
    # Copies of a post are identical, so filtering before deduplication gives
    # the same rows; it lets the NULL-text filter reach the scan and keeps
    # columns a job does not use out of the deduplicating shuffle.
    def dedup(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["post_id"]).withColumn("class", label_class(F.col("sentiment")))

    clean = dedup(posts.where(F.col("text").isNotNull()))
    rejects = dedup(posts.where(F.col("text").isNull())).withColumn("reason", F.lit("null_text"))
    return clean, rejects


def labelled(clean: DataFrame) -> DataFrame:
    """Clean posts whose class is known."""
    return clean.where(F.col("class").isNotNull())


def load_clean_posts(spark: SparkSession, path: str) -> DataFrame:
    """Validated posts of the crawl at ``path`` (rejects discarded)."""
    return validate_posts(read_posts(spark, path))[0]
