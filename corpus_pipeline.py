"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept. Documents of poor quality, near-duplicates and texts with
benchmark passages go; personal data is masked; what is left is laid out in sequences. All stages but the last return
the columns of ``documents``. Rows that share an id, or have none, are judged each by what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import decontamination, packing, personal_data, quality_rules, simhash
from moodflow.llm.queries import tokenizer_file
from moodflow.llm.tables import read_table, stored


KEY = "row key"


def _keyed(docs: DataFrame) -> DataFrame:
    """With a key that sorts like the id and differs between rows of one id with different contents."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    return docs.withColumn(KEY, F.concat(number, F.hex(F.xxhash64("text", "lang", "source"))))


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key is not the ``doc_id`` of a row in ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias(KEY)), KEY, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers in their language and source."""
    keyed = _keyed(docs)
    return _without(keyed, quality_rules.quality_verdicts(keyed, id_col=KEY).where("not kept")).drop(KEY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id; a repeated row counts once."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, shingle=3, distance=2, id_col=KEY)
    return _without(keyed, groups.where("doc_id != component_id")).dropDuplicates([KEY]).drop(KEY)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten or more consecutive words of a benchmark item."""
    keyed = _keyed(docs)
    found = decontamination.benchmark_overlap(keyed, read_table(spark, data_dir, "benchmark"), id_col=KEY)
    return _without(keyed, found.where(F.size("hits") > 0)).drop(KEY)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind, and count characters anew."""
    keyed = _keyed(docs)
    found = personal_data.personal_data(keyed, id_col=KEY).where(F.size("spans") > 0).select(F.col("doc_id").alias(KEY), F.col("spans").alias("private spans"))
    joined = keyed.join(found.dropDuplicates([KEY]), KEY, "left")
    masked = joined.withColumn("text", F.when(F.col("private spans").isNull(), F.col("text")).otherwise(personal_data.redacted(F.col("text"), F.col("private spans"))))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay all documents out in sequences of at most 2,048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
