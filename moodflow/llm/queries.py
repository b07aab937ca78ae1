"""The corpus operators applied to the tables of a data folder, each over all rows of its table.

Results carry digests and counts that can be compared between runs; the operators
themselves return texts, spans and layouts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm import credentials, decontamination, ngram_scores, packing, personal_data, quality_classifier, quality_rules, simhash, substring_dedup, token_counts, warc
from moodflow.llm.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes and more that occur more than once."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document laid out in training sequences of at most 2,048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the position of each find."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the rules keep it."""
    found = quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.quality_scores(docs, docs, labels=labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word-piece tokens of every document, for budgets and mixture weights."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def bloom_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus; a seventh of the documents is held out of it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = ngram_scores.language_model_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def capture_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived, read back and put in global order of URL and time."""
    found = warc.archive_pages(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "position")


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts by kind and the position of each find."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(credentials.joined(F.col("base")), 256).alias("base_sha256"),
                        credentials.joined(F.col("spans")).alias("spans"))
