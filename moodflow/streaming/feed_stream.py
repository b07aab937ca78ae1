"""Structured Streaming over the feed: one runner, many per-batch jobs.

The feed is read with the file source (replayable, parallel) and a declared
schema; each trigger hands a set of lines to ``foreachBatch``. There the lines
are decoded with the same expressions as the table jobs, accepted records and
rejects are written under the trigger's epoch id (an overwrite, so a replayed
trigger replaces its own output), a status row is written per micro-batch, and
the job's own handler runs. A micro-batch is a 5-second slice of the receive
time (``batch_id``), so one trigger may carry several of them; handlers process
them in ``batch_id`` order. What a job keeps by slice, such as metrics, is stored in
folders of ten minutes each, and a slice that is written again replaces its rows instead
of adding to them. The stream checkpoint makes a restart resume after the last committed trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import hadoop_path, newest_complete, stream_path
from moodflow.sources import feed as fd

Handler = Callable[[SparkSession, DataFrame, int, str], None]


def write_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Write ``df`` partitioned by ``cols``, replacing only the partitions it holds.

    Rows of one partition are brought together first, so that it has few files; large partitions are divided.
    """
    (
        df.hint("rebalance", *cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


#: Tasks that decode the lines of a trigger, for each core of the cluster.
TASKS_PER_CORE = 3
#: Slices that share a folder. A folder for each slice would cost more time than the slice's own work.
SLICES_PER_FOLDER = 120


def write_slices(df: DataFrame, path: str, *keys: str) -> None:
    """Write rows of slices, replacing what the table has for the same ``keys`` and slices."""
    spark, by = df.sparkSession, [*keys, "part"]
    new = df.withColumn("part", F.floor(F.col("batch_id") / SLICES_PER_FOLDER).cast("long"))
    folder, fs = hadoop_path(spark, path)
    if not fs.exists(folder):
        write_partitions(new, path, by)
        return
    new = new.persist()
    old = spark.read.schema(new.schema).parquet(path).select(*new.columns)
    kept = old.join(F.broadcast(new.select(*by).distinct()), by, "left_semi").join(F.broadcast(new.select(*keys, "batch_id").distinct()), [*keys, "batch_id"], "left_anti")
    write_partitions(new.unionByName(kept), path, by)
    new.unpersist()


def batch_status(lines: DataFrame, records: DataFrame, rejects: DataFrame) -> DataFrame:
    """``batch_id, lines, records, labelled, rejects, status`` from per-batch counts.

    ``lines`` has ``batch_id, lines``; ``records`` and ``rejects`` are rows.
    """
    per_lines = lines.groupBy("batch_id").agg(F.sum("lines").alias("lines"))
    per_rec = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count("class").alias("labelled")
    )
    per_rej = rejects.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejects"))
    z = F.lit(0).cast("long")
    s = per_lines.join(per_rec, "batch_id", "left").join(per_rej, "batch_id", "left").select(
        "batch_id", F.col("lines").cast("long").alias("lines"), F.coalesce("records", z).alias("records"),
        F.coalesce("labelled", z).alias("labelled"), F.coalesce("rejects", z).alias("rejects"),
    )
    status = (
        F.when(F.col("records") == 0, F.lit("empty"))
        .when(F.col("labelled") == 0, F.lit("no_labels"))
        .otherwise(F.lit("ok"))
    )
    return s.withColumn("status", status)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job writes, with its declared schema; empty as long as nothing was written."""
    folder, fs = hadoop_path(spark, path)
    fs.mkdirs(folder)
    return spark.read.schema(schema).parquet(path)


RECORDS_SCHEMA = (
    "line_id bigint, rec_key string, feed string, received_at timestamp, "
    "label string, text string, class double, rec_pos int, epoch int, batch_id bigint"
)
REJECTS_SCHEMA = "line_id bigint, rec_key string, reason string, raw string, epoch int, batch_id bigint"
LINES_SCHEMA = "batch_id bigint, lines bigint, epoch int"


def in_order(handler: Handler) -> Handler:
    """Mark a handler whose slices build on earlier ones: after a late line, later slices are handled again too."""
    handler.in_order = True
    return handler


def run_feed_stream(
    spark: SparkSession,
    source: str,
    job_dir: str,
    handler: Handler | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> None:
    """Stream ``source`` (feed lines in parquet) through ``handler``.

    Without ``interval`` all input is processed and the call returns; with one ("5 seconds") a
    trigger starts that often until the query is stopped. Started again with the same ``job_dir``, the
    stream goes on where it stopped.

    Output below ``job_dir``: ``records/`` and ``rejects/`` (by epoch), ``status/`` (by batch) and whatever the handler writes; the stream
    checkpoint is ``checkpoint/``.

    The handler gets whole slices, read back from ``records/``: those that got lines since it was last called, however
    late, and the one held back before. The newest slice is held back, as more of its lines may follow; when a
    bounded run ends, it is handled too. In a bounded run a trigger handles what the triggers before it brought, so that the
    last lines and the newest slice are handled together. Handlers are given a number that grows with each call, and is the same when a trigger is replayed.
    ``handled/`` marks the epochs whose slices were handled; whatever a stop leaves unmarked is handled by the next run.
    """
    reader = spark.readStream.schema(fd.FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(stream_path(source))

    def until(name: str, schema: str, epoch_id: int) -> DataFrame:
        return read_table(spark, f"{job_dir}/{name}", schema).where(F.col("epoch") <= epoch_id)

    def handle_until(epoch_id: int, at_end: bool = False) -> None:
        slices = until("lines", LINES_SCHEMA, epoch_id)
        newest = slices.agg(F.max("batch_id")).first()[0]
        if handler is None or newest is None:
            return
        done = newest_complete(spark, f"{job_dir}/handled", "epoch", epoch_id + 1)
        done = -1 if done is None else done
        held = slices.where(F.col("epoch") <= done).agg(F.max("batch_id").alias("batch_id"))
        ready = slices.where(F.col("epoch") > done).select("batch_id").union(held).where("batch_id is not null")
        ready = ready.union(spark.range(newest, newest + 1).toDF("batch_id")) if at_end else ready.where(F.col("batch_id") < newest)
        if not ready.isEmpty():
            handle(ready, newest if at_end else newest - 1, epoch_id, at_end)
        marker, fs = hadoop_path(spark, f"{job_dir}/handled/epoch={epoch_id}/_SUCCESS")
        fs.create(marker).close()

    def handle(ready: DataFrame, newest: int, epoch_id: int, at_end: bool) -> None:
        if getattr(handler, "in_order", False):
            first = ready.agg(F.min("batch_id")).first()[0]
            ready = until("lines", LINES_SCHEMA, epoch_id).select("batch_id").where(F.col("batch_id").between(F.lit(first), F.lit(newest)))
        first, last = ready.agg(F.min("batch_id"), F.max("batch_id")).first()
        near = until("records", RECORDS_SCHEMA, epoch_id).where(F.col("batch_id").between(F.lit(first), F.lit(last)))  # passes over files of other times
        rows = near.join(F.broadcast(ready.distinct()), "batch_id", "left_semi").drop("epoch").persist()
        handler(spark, rows, 2 * epoch_id + at_end, job_dir)
        rows.unpersist()

    def each(df: DataFrame, epoch_id: int) -> None:
        # Decoding takes far longer than reading, so lines are dealt out to all cores, however few files they come from.
        batch = df.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        found = fd.outcomes(batch).persist()
        try:
            records, rejects = fd.parted(found, with_position=True)
            records.write.mode("overwrite").parquet(f"{job_dir}/records/epoch={epoch_id}")
            rejects.write.mode("overwrite").parquet(f"{job_dir}/rejects/epoch={epoch_id}")
            counts = df.groupBy(fd.batch_id(F.col("received_at")).alias("batch_id")).agg(F.count(F.lit(1)).alias("lines"))
            counts.write.mode("overwrite").parquet(f"{job_dir}/lines/epoch={epoch_id}")
        finally:
            found.unpersist()
        # A slice may span triggers: its status counts every epoch's rows.
        slices = until("lines", LINES_SCHEMA, epoch_id)
        touched = slices.where(F.col("epoch") == epoch_id).select("batch_id")
        of_touched = lambda table: table.join(touched, "batch_id", "left_semi")
        status = batch_status(of_touched(slices), of_touched(until("records", RECORDS_SCHEMA, epoch_id)), of_touched(until("rejects", REJECTS_SCHEMA, epoch_id)))
        write_slices(status, f"{job_dir}/status")
        handle_until(epoch_id if interval else epoch_id - 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    q = lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{job_dir}/checkpoint").trigger(**trigger).start()
    q.awaitTermination()
    last = read_table(spark, f"{job_dir}/lines", LINES_SCHEMA).agg(F.max("epoch")).first()[0]
    if last is not None:
        handle_until(last, at_end=True)


def final_records(spark: SparkSession, job_dir: str) -> DataFrame:
    """The decoded records table after the stream; a replayed trigger has replaced its own rows."""
    return read_table(spark, f"{job_dir}/records", RECORDS_SCHEMA).select(*fd.RECORD_COLUMNS)
