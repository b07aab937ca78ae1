"""Stream jobs build the same tables as the table jobs, and restarts add nothing."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from conftest import data_root
from moodflow.plans import feed, posts, streams
from moodflow.session import new_run_dir, table_path
from moodflow.sources.feed import FEED_SCHEMA
from moodflow.streaming.additive import incremental_naive_bayes
from moodflow.streaming.feed_jobs import preview_records
from moodflow.streaming.feed_stream import final_records, run_feed_stream, write_slices
from moodflow.streaming.posts_stream import run_posts_upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_stream_equals_table_and_restart_is_idempotent(spark):
    data = os.path.join(data_root(), "sf0.001")
    job_dir = new_run_dir(spark, "test_feed_stream")
    run_feed_stream(spark, table_path(data, "feed_lines"), job_dir)
    first = _rows(final_records(spark, job_dir))
    run_feed_stream(spark, table_path(data, "feed_lines"), job_dir)
    assert _rows(final_records(spark, job_dir)) == first
    assert first == _rows(feed.decoded(spark, data)[0])


def test_posts_upsert_equals_validation(spark):
    data = os.path.join(data_root(), "odd")
    job_dir = new_run_dir(spark, "test_posts_upsert")
    run_posts_upsert(spark, table_path(data, "posts"), job_dir)
    run_posts_upsert(spark, table_path(data, "posts"), job_dir)
    cols = ["post_id", "user_id", "posted_at", "sentiment", "text", "class"]
    got = spark.read.parquet(f"{job_dir}/clean").select(*cols)
    assert _rows(got) == _rows(posts.posts_validate(spark, data).select(*cols))


def test_slice_split_across_triggers(spark, tmp_path):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_root(), "sf0.01", "feed_lines.parquet")).sort_by("received_at")
    micros = [int(t.timestamp() * 1_000_000 + 0.5) // 5_000_000 for t in table.column("received_at").to_pylist()]
    cut = next(i + 1 for i in range(len(micros) - 1) if micros[i] == micros[i + 1])
    folder = tmp_path / "landing"
    folder.mkdir()
    for n, (lo, hi) in enumerate([(0, cut), (cut, len(micros) - 5), (len(micros) - 5, len(micros))]):
        path = folder / f"part-{n}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + n * 100, 1_000_000 + n * 100))
    split_dir = new_run_dir(spark, "test_split_triggers")
    run_feed_stream(spark, str(folder), split_dir, preview_records(10), max_files=1)
    whole_dir = new_run_dir(spark, "test_whole_trigger")
    run_feed_stream(spark, table_path(os.path.join(data_root(), "sf0.01"), "feed_lines"), whole_dir, preview_records(10))
    for name in ("preview", "status"):
        a = spark.read.parquet(f"{split_dir}/{name}")
        b = spark.read.parquet(f"{whole_dir}/{name}")
        assert _rows(a.select(*sorted(a.columns))) == _rows(b.select(*sorted(b.columns)))
    assert spark.read.parquet(f"{split_dir}/lines").select("epoch").distinct().count() == 3


# The posts in these lines are made up for the test.
def _line(i: int, second: int, label: int, text: str) -> tuple:
    import datetime as dt
    import json

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    return i, "relay", at, at, json.dumps({str(k): {"label": (0, 4)[(label + k) % 2], "text": f"{text} {k}"} for k in range(12)})


def _stream(spark, tmp_path, name, files, handler):
    folder = tmp_path / name
    for n, rows in enumerate(files):
        path = folder / f"part-{n}"
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(str(path))
        for file in path.glob("*.parquet"):
            os.utime(file, (1_000_000 + n * 100, 1_000_000 + n * 100))
    job_dir = new_run_dir(spark, name)
    run_feed_stream(spark, f"{folder}/*", job_dir, handler, max_files=1)
    return job_dir


def test_streams_take_blank_texts_and_single_slices(spark, tmp_path):
    *line, value = _line(0, 0, 0, "x")
    blank = [(*line, re.sub(r'"text": "[^"]*"', '"text": " "', value))]
    folder = tmp_path / "data"
    spark.createDataFrame(blank, FEED_SCHEMA).coalesce(1).write.parquet(str(folder / "feed_lines.parquet"))
    assert [r.status for r in streams.feed_stream_logistic_counted(spark, str(folder)).collect()] == ["ok"]
    assert [r.loaded_from for r in streams.resume_from_saved_model(spark, str(folder)).collect()] == [None]
    assert streams.feed_stream_hashed_features(spark, str(folder)).count() == 0


def test_class_without_tokens_keeps_its_share(spark, tmp_path):
    """Three positive records hold blanks only, so a post of unknown words is taken for positive."""
    *line, _ = _line(0, 0, 0, "x")
    value = json.dumps({str(i): {"label": 4 if i else 0, "text": " " if i else "word"} for i in range(4)})
    spark.createDataFrame([(*line, value)], FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed_lines.parquet"))
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "posts.parquet")).where("text is not null").limit(1).withColumn("text", F.lit("unheard")).write.parquet(str(tmp_path / "posts.parquet"))
    assert [r.prediction for r in feed.score_posts_naive_bayes(spark, str(tmp_path)).collect()] == [1.0]


def _records(spark, n_slices):
    """Records made up for the test: 20 in each slice."""
    rows = [(b, i, str(b), ("good", "bad")[i % 2] + f" day {i}", float(i % 2 == 0)) for b in range(n_slices) for i in range(20)]
    return spark.createDataFrame(rows, "batch_id long, line_id long, rec_key string, text string, class double")


def test_slices_share_folders_and_replace_their_rows(spark):
    """A folder for each slice used to take longer than the slice's work."""
    path = new_run_dir(spark, "test_slices")
    rows = lambda ids, value: spark.createDataFrame([(b, value) for b in ids], "batch_id long, value int")
    write_slices(rows(range(240), 1), path)
    write_slices(rows([5, 300], 2), path)
    assert {r.batch_id: r.value for r in spark.read.parquet(path).collect()} == {b: 2 if b in (5, 300) else 1 for b in (*range(240), 300)}
    assert spark.read.parquet(path).count() == 241 and spark.read.parquet(path).select("part").distinct().count() == 3


def test_all_lines_of_one_file_are_handled_together(spark, tmp_path):
    """The newest slice used to take a call of its own, with as many jobs as all others; no later run hands it over with old ones."""
    calls = []
    handler = lambda spark, records, step, job_dir: calls.append(sorted({r.batch_id for r in records.select("batch_id").collect()}))
    job_dir = _stream(spark, tmp_path, "together", [[_line(i, 5 * i, i, "good day") for i in range(3)]], handler)
    assert [len(ids) for ids in calls] == [3]
    run_feed_stream(spark, f"{tmp_path}/together/*", job_dir, handler)
    assert calls[1:] == [calls[0][-1:]]
