"""Session helpers: where jobs keep the tables, models and checkpoints they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Shared folder named by the cluster in ``spark.checkpoint.dir``.

    Everything this library writes (state, models, metric tables, stream
    checkpoints) goes below it, so that a lost executor or a restarted job can
    read it back from any node.
    """
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        path = tempfile.mkdtemp(prefix="moodflow-")  # one machine, so every executor reaches it
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            f"{WORK_DIR_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_dir(spark)}/moodflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, so that what follows has a short plan and no lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source lists a directory; a single parquet file is turned into a
    glob that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return path[: -len(".parquet")] + "[.]parquet"
    return path


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system as the session's Hadoop client sees them, on any shared store."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest_complete(spark: SparkSession, path: str, key: str, below: int | None = None) -> int | None:
    """The largest ``k`` below ``below`` of the folders ``<key>=<k>`` in ``path`` whose write was completed."""
    folder, fs = hadoop_path(spark, path)
    if not fs.exists(folder):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    numbers = sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{key}=")), reverse=True)
    done = (n for n in numbers if (below is None or n < below) and fs.exists(hadoop_path(spark, f"{path}/{key}={n}/_SUCCESS")[0]))
    return next(done, None)
