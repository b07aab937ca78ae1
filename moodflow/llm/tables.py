"""Reading the corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.session import new_run_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def texts(docs: DataFrame, text: str | Column = "text", id_col: str | Column = "doc_id") -> DataFrame:
    """Only the id and the text (null becomes empty), under fixed names.

    Operators start from this, so that further columns of the caller's table,
    whatever their names, are neither read nor able to clash.
    """
    as_column = lambda c: F.col(f"`{c}`") if isinstance(c, str) else c
    return docs.select(as_column(id_col).alias("doc_id"), F.coalesce(as_column(text), F.lit("")).alias("text"))


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what work on their texts takes in memory."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and later
    steps see the same rows however often they are repeated.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
