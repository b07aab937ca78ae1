"""Streaming merge of the post crawl into one clean table keyed by post_id.

Each trigger validates its rows and inserts the posts not yet in the table;
a redelivered post changes nothing. New rows are written under the trigger's
epoch id and are computed against the table as of earlier epochs only, so a
replayed trigger rewrites exactly the same rows. NULL texts go to a rejects
table. The stream checkpoint makes restarts resume after the last commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import stream_path
from moodflow.sources.posts import CLEAN_COLUMNS, POSTS_SCHEMA, validate_posts


def run_posts_upsert(spark: SparkSession, source: str, job_dir: str, max_files: int | None = None) -> None:
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    posts = reader.parquet(stream_path(source))
    clean_path = f"{job_dir}/clean"

    def each(df: DataFrame, epoch_id: int) -> None:
        clean, rejects = validate_posts(df)
        try:
            existing = spark.read.parquet(clean_path).where(F.col("epoch") < epoch_id).select("post_id")
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            existing = None
        new = clean.select(*CLEAN_COLUMNS)
        if existing is not None:
            new = new.join(existing, "post_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{clean_path}/epoch={epoch_id}")
        rejects.write.mode("overwrite").parquet(f"{job_dir}/rejects/epoch={epoch_id}")

    q = (
        posts.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
