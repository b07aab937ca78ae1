"""Stream jobs over the feed and the post crawl.

Each job runs a Structured Streaming query over ``<data_dir>/feed_lines.parquet``
(or ``posts.parquet``) until all input is processed and returns the table the stream built.
Results, models and the stream's checkpoint are kept in ``job_dir``. A job that is run again with the same
folder takes up only what is new; without one it starts afresh below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import sgd
from moodflow.plans.models import saved_logistic
from moodflow.plans.posts import clean_posts
from moodflow.session import new_run_dir, table_path
from moodflow.streaming import feed_jobs as jobs
from moodflow.streaming import additive, live, online, refits
from moodflow.streaming.feed_stream import final_records, read_table, run_feed_stream
from moodflow.streaming.posts_stream import run_posts_upsert


def _run(spark: SparkSession, data_dir: str, job_dir: str | None, name: str, handler=None) -> str:
    job_dir = job_dir or new_run_dir(spark, name)
    run_feed_stream(spark, table_path(data_dir, "feed_lines"), job_dir, handler)
    return job_dir


def _metrics(spark: SparkSession, job_dir: str, columns: str) -> DataFrame:
    """The job's metrics: ``columns`` beside the model and batch they are stored by."""
    return read_table(spark, f"{job_dir}/metrics", f"{columns}, model string, batch_id bigint")


def feed_stream_decode(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the feed into decoded records and rejects; return the final records table."""
    return final_records(spark, _run(spark, data_dir, job_dir, "feed_stream_decode"))


def feed_stream_preview(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep each micro-batch's first ten records."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_preview", jobs.preview_records(10))
    return read_table(spark, f"{job_dir}/preview", "rank int, line_id bigint, rec_key string, label string, text string, batch_id bigint").select(
        "batch_id", "rank", "line_id", "rec_key", "label", "text")


def feed_stream_hashed_features(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the feed and build hashed TF-IDF per micro-batch, fitted on that batch alone."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_hashed_features", jobs.hashed_features_per_batch())
    return read_table(spark, f"{job_dir}/features", "line_id bigint, rec_key string, label_index double, bucket int, value double, batch_id bigint").select(
        "batch_id", "line_id", "rec_key", "label_index", "bucket", "value"
    )


def _refit(spark: SparkSession, data_dir: str, job_dir: str | None, kind: str, fraction: float) -> DataFrame:
    job_dir = _run(spark, data_dir, job_dir, f"feed_stream_{kind}", refits.refit_classifiers(kind, fraction=fraction, hashed=kind == "logistic_hashed"))
    metrics = _metrics(spark, job_dir, "n_train bigint, n_test bigint, status string, accuracy double")
    return metrics.where(F.col("model") == kind).select(
        "batch_id", "n_train", "n_test", "status", F.when(F.col("status") == "ok", F.col("accuracy")).alias("accuracy")
    )


def feed_stream_logistic_counted(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: refit count TF-IDF logistic regression on 80% and report holdout accuracy."""
    return _refit(spark, data_dir, job_dir, "logistic_regression", 0.8)


def feed_stream_linear_svm(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: refit a count TF-IDF linear SVM on 80% and report holdout accuracy."""
    return _refit(spark, data_dir, job_dir, "linear_svm", 0.8)


def feed_stream_logistic_hashed(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: refit hashed TF-IDF logistic regression on 70%; the log line is in percent."""
    return _refit(spark, data_dir, job_dir, "logistic_hashed", 0.7)


def feed_stream_roc_auc(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: ROC area and accuracy of the refitted logistic regression and linear SVM."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_roc_auc", refits.refit_classifiers("logistic_regression", "linear_svm"))
    return _metrics(spark, job_dir, "status string, n_pos bigint, n_neg bigint, accuracy double, auc double").where("status = 'ok'").select(
        "batch_id", "model", "n_pos", "n_neg", "accuracy", "auc")


def feed_stream_bisecting_kmeans(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: two-way divisive k-means of all records, silhouette and cluster sizes."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_bisecting_kmeans", refits.cluster_batches())
    return _metrics(spark, job_dir, "n_records bigint, size_a bigint, size_b bigint, silhouette double").select("batch_id", "n_records", "size_a", "size_b", "silhouette")


def feed_stream_naive_bayes(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: multinomial and Bernoulli naive Bayes holdout precision; one CSV row per batch."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_naive_bayes", refits.naive_bayes_batches())
    return _metrics(spark, job_dir, "n_train bigint, n_test bigint, naive_bayes_multinomial double, naive_bayes_bernoulli double").select(
        "batch_id", "n_train", "n_test", "naive_bayes_multinomial", "naive_bayes_bernoulli"
    )


def feed_stream_model_comparison(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: four classifiers on one shared feature set, in one metrics table."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_model_comparison", refits.compare_models())
    return _metrics(spark, job_dir, "n_rows bigint, accuracy double").select("batch_id", "model", "n_rows", "accuracy")


def resume_from_saved_model(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per micro-batch: score with the model an earlier batch saved, then refit and save."""
    job_dir = _run(spark, data_dir, job_dir, "resume_from_saved_model", refits.resume_models())
    return _metrics(spark, job_dir, "loaded_from bigint, n_scored bigint, accuracy double").select("batch_id", "loaded_from", "n_scored", "accuracy")


def feed_stream_online_sgd(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """One online hinge-loss classifier updated batch by batch, each batch scored before learning."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_online_sgd", online.online_sgd())
    return _metrics(spark, job_dir, "state_from bigint, n_train bigint, n_scored bigint, accuracy double").select("batch_id", "state_from", "n_train", "n_scored", "accuracy")


def sgd_holdout_eval(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The online classifier's accuracy and ROC area on each batch's held-out fifth after updating."""
    job_dir = _run(spark, data_dir, job_dir, "sgd_holdout_eval", online.online_sgd(holdout=True))
    return _metrics(spark, job_dir, "n_holdout bigint, holdout_accuracy double, auc double").select(
        "batch_id", "n_holdout", F.col("holdout_accuracy").alias("accuracy"), "auc"
    )


def feed_stream_naive_bayes_incremental(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """One multinomial naive Bayes model grown across batches, each batch scored before it is added."""
    job_dir = _run(spark, data_dir, job_dir, "feed_stream_naive_bayes_incremental", additive.incremental_naive_bayes())
    return _metrics(spark, job_dir, "n_scored bigint, accuracy double, precision double").select("batch_id", "n_scored", "accuracy", "precision")


def score_posts_online_sgd(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Score every post with the online classifier's final state after the whole feed."""
    from moodflow.operators import features as feat

    job_dir = _run(spark, data_dir, job_dir, "score_posts_online_sgd", online.online_sgd())
    state = online.sums_before(spark, job_dir, sgd.HINGE)[0].model(sgd.HINGE)
    vectors = feat.signed_word_vectors(clean_posts(spark, data_dir), "text", ["post_id", "class"])
    m = sgd.score_vectors(state, vectors, "features", ["post_id", "class"])
    return m.select("post_id", "class", "margin", F.when(F.col("margin") > 0, 1.0).otherwise(0.0).alias("prediction"))


def posts_stream_upsert(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Stream the crawl in collection order and merge it into one clean table keyed by post_id."""
    job_dir = job_dir or new_run_dir(spark, "posts_stream_upsert")
    run_posts_upsert(spark, table_path(data_dir, "posts"), job_dir)
    return spark.read.parquet(f"{job_dir}/clean").select(
        "post_id", "user_id", "posted_at", "sentiment", "text", "class"
    )


def feed_sentiment_trend(spark: SparkSession, data_dir: str, job_dir: str | None = None, **options) -> DataFrame:
    """Mood of the feed by quarter hours of sending time; late lines count where they belong, redelivered ones once."""
    return live.sentiment_trend(spark, table_path(data_dir, "feed_lines"), job_dir or new_run_dir(spark, "feed_sentiment_trend"), **options)


def feed_live_sentiment(spark: SparkSession, data_dir: str, job_dir: str | None = None, **options) -> DataFrame:
    """Score every record of the feed with a model trained once on posts; ``interval="5 seconds"`` goes on until stopped."""
    job_dir = job_dir or new_run_dir(spark, "feed_live_sentiment")
    return live.live_scores(spark, table_path(data_dir, "feed_lines"), job_dir, saved_logistic(spark, data_dir, job_dir), **options)
