"""Jobs over the post crawl: validation, splits, tokens and term features.

Every job reads the crawl from ``<data_dir>/posts.parquet`` with a declared
schema, validates it (one row per post, NULL texts to rejects, class from the
raw label) and works on the whole table.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import text_length as length_expr
from moodflow.functions.text import tokenize as tokenize_expr
from moodflow.operators import features as feat
from moodflow.operators.naive_bayes import sufficient_stats
from moodflow.operators.split import TEST, TRAIN, exact_split, random_split
from moodflow.session import new_run_dir, table_path
from moodflow.sources.posts import CLEAN_COLUMNS, labelled, read_posts, validate_posts

RANDOM_SEED = 100
TRAIN_FRACTION = 0.8
EXACT_SEED = 45
TEST_SHARE = 0.2


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated posts, rejects left out."""
    return validate_posts(read_posts(spark, table_path(data_dir, "posts")))[0]


def split_posts(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled posts with ``u`` and ``side`` from the seeded hash split."""
    return random_split(labelled(clean_posts(spark, data_dir)), F.col("post_id"), RANDOM_SEED, fraction)


def exact_split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts with ``side`` from the exact one-fifth holdout."""
    return exact_split(labelled(clean_posts(spark, data_dir)), "post_id", EXACT_SEED, TEST_SHARE)


def posts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean post table and its rejects, and return the clean table."""
    clean, rejects = validate_posts(read_posts(spark, table_path(data_dir, "posts")))
    out = new_run_dir(spark, "posts_validate")
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(f"{out}/clean")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/clean")


# Validated posts in SQL: one row per post_id, NULL texts out, class from the trimmed label.
CLEAN_POSTS_SQL = """
SELECT post_id, user_id, posted_at, sentiment, text,
       CASE WHEN regexp_full_match(trim(sentiment, ' \t\n\r\x0b\x0c'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
            THEN CASE CAST(trim(sentiment, ' \t\n\r\x0b\x0c') AS DOUBLE) WHEN 4 THEN 1.0 WHEN 0 THEN 0.0 END END AS class,
       lang
FROM (SELECT DISTINCT ON (post_id) * FROM posts) WHERE text IS NOT NULL
"""

POSTS_VALIDATE_SQL = f"SELECT post_id, user_id, posted_at, sentiment, text, class FROM ({CLEAN_POSTS_SQL})"

SPLIT_RANDOM_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_POSTS_SQL}) WHERE class IS NOT NULL),
h AS (SELECT post_id, class, ('0x' || substr(md5('100:' || post_id), 1, 8))::BIGINT / 4294967296.0 AS u FROM l)
SELECT post_id, class, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS side FROM h
"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/holdout side of every labelled post (seed 100, 80% train)."""
    return split_posts(spark, data_dir).select("post_id", "class", "u", "side")


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly a fifth of the labelled posts held out by hash rank (seed 45)."""
    return exact_split_posts(spark, data_dir).select("post_id", "class", "side")


SPLIT_EXACT_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_POSTS_SQL}) WHERE class IS NOT NULL),
h AS (SELECT post_id, class, ('0x' || substr(md5('45:' || post_id), 1, 8))::BIGINT AS hv FROM l),
r AS (SELECT *, row_number() OVER (ORDER BY hv DESC, post_id DESC) AS rk, count(*) OVER () AS n FROM h)
SELECT post_id, class, CASE WHEN rk <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS side FROM r
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every post."""
    return clean_posts(spark, data_dir).select("post_id", tokenize_expr("text").alias("tokens"))


TOKENIZE_SQL = f"""
SELECT post_id,
       CASE WHEN regexp_full_match(text, '[ \t\n\x0b\x0c\r]+') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\x0b\x0c\r]+$', ''), '[ \t\n\x0b\x0c\r]')
       END AS tokens
FROM ({CLEAN_POSTS_SQL})
"""


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point length of every post's text."""
    return clean_posts(spark, data_dir).select("post_id", length_expr("text").alias("n_chars"))


TEXT_LENGTH_SQL = f"SELECT post_id, CAST(length(text) AS INTEGER) AS n_chars FROM ({CLEAN_POSTS_SQL})"


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every post without English stop words."""
    toks = clean_posts(spark, data_dir).select("post_id", tokenize_expr("text").alias("all_tokens"))
    return feat.stopword_stage("all_tokens", "tokens").transform(toks).select("post_id", "tokens")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every post in 65,536 MurmurHash3 buckets."""
    toks = clean_posts(spark, data_dir).select("post_id", tokenize_expr("text").alias("tokens"))
    tf = HashingTF(numFeatures=feat.HASH_WIDTH, inputCol="tokens", outputCol="tf").transform(toks)
    return feat.explode_vector(tf, "tf", ["post_id"], "bucket", "count")


def hashing_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, L2-normalised hashed word features of every post (262,144 buckets)."""
    return feat.signed_word_features(clean_posts(spark, data_dir), "text", "post_id")


HASHING_VECTORIZE_SQL = f"""
WITH w AS (SELECT post_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS word
           FROM ({CLEAN_POSTS_SQL})),
h AS (SELECT post_id, ('0x' || substr(md5(word), 1, 8))::BIGINT AS hv FROM w),
b AS (SELECT post_id, CAST(hv % 262144 AS INTEGER) AS bucket,
             sum(CASE WHEN hv < 2147483648 THEN 1.0 ELSE -1.0 END) AS raw FROM h GROUP BY ALL),
nz AS (SELECT * FROM b WHERE raw <> 0)
SELECT post_id, bucket, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS value FROM nz
"""


def _train_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_posts(spark, data_dir).where(F.col("side") == TRAIN).withColumn("tokens", tokenize_expr("text"))


# Train-side token occurrences of the seeded split, the input of every vocabulary query below.
TRAIN_TOKEN_ROWS_SQL = f"""
SELECT t.post_id, unnest(t.tokens) AS term
FROM ({TOKENIZE_SQL}) t JOIN ({SPLIT_RANDOM_SQL}) s USING (post_id) WHERE s.side = 'train'
"""

FIT_VOCABULARY_SQL = f"""
WITH st AS (SELECT term, count(*) AS total, count(DISTINCT post_id) AS doc_freq FROM ({TRAIN_TOKEN_ROWS_SQL}) GROUP BY term),
r AS (SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term ASC) - 1 AS INTEGER) AS term_index,
             total, doc_freq FROM st)
SELECT * FROM r WHERE term_index < 65536
"""


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 65,536 most frequent training tokens with their totals and document counts."""
    return feat.fit_vocabulary(_train_tokens(spark, data_dir), "tokens", feat.VOCAB_SIZE).table


COUNT_VECTORIZE_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
t AS (SELECT t.post_id, unnest(t.tokens) AS term
      FROM ({TOKENIZE_SQL}) t JOIN ({SPLIT_RANDOM_SQL}) s USING (post_id))
SELECT t.post_id, v.term_index, CAST(count(*) AS DOUBLE) AS count FROM t JOIN v USING (term) GROUP BY ALL
"""


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-vocabulary token counts of every labelled post (vocabulary from the train side)."""
    vocab = feat.fit_vocabulary(_train_tokens(spark, data_dir), "tokens", feat.VOCAB_SIZE)
    rows = split_posts(spark, data_dir).withColumn("tokens", tokenize_expr("text"))
    cv = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="tokens", outputCol="tf").transform(rows)
    return feat.explode_vector(cv, "tf", ["post_id"], "term_index", "count")


def _counted(spark: SparkSession, data_dir: str) -> tuple[feat.FeatureModel, DataFrame]:
    rows = split_posts(spark, data_dir).persist()
    fm = feat.fit_counted_features(rows.where(F.col("side") == TRAIN))
    return fm, fm.transform(rows)


FIT_IDF_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
n AS (SELECT count(*) AS n FROM ({SPLIT_RANDOM_SQL}) WHERE side = 'train')
SELECT v.term_index, v.doc_freq AS df,
       CASE WHEN v.doc_freq >= 5 THEN ln((n.n + 1.0) / (v.doc_freq + 1.0)) ELSE 0.0 END AS weight
FROM v, n
"""


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF weight (cutoff 5) of every vocabulary term, on the train side."""
    fm, _ = _counted(spark, data_dir)
    return feat.idf_table(spark, fm)


FEATURES_COUNTED_SQL = f"""
WITH c AS ({COUNT_VECTORIZE_SQL}), w AS ({FIT_IDF_SQL}), s AS ({SPLIT_RANDOM_SQL})
SELECT c.post_id, s.side, s.class, c.term_index, c.count * w.weight AS value
FROM c JOIN w USING (term_index) JOIN s USING (post_id) WHERE w.weight <> 0
"""


def features_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TF-IDF entries of every labelled post; the fitted feature model is saved."""
    fm, rows = _counted(spark, data_dir)
    fm.model.write().overwrite().save(new_run_dir(spark, "features_counted") + "/model")
    return feat.explode_vector(rows, "features", ["post_id", "side", "class"], "term_index", "value")


VECTOR_EXPORT_SQL = f"""
WITH f AS ({FEATURES_COUNTED_SQL}), v AS (SELECT count(*) AS width FROM ({FIT_VOCABULARY_SQL})),
e AS (SELECT post_id, list(term_index ORDER BY term_index) AS indices, list(value ORDER BY term_index) AS vals
      FROM f GROUP BY post_id)
SELECT s.post_id, CAST(v.width AS INTEGER) AS width,
       coalesce(e.indices, []::INTEGER[]) AS indices, coalesce(e.vals, []::DOUBLE[]) AS vals
FROM ({SPLIT_RANDOM_SQL}) s CROSS JOIN v LEFT JOIN e USING (post_id)
"""


def features_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF entries (65,536 buckets, cutoff 5, weights from the train side)."""
    rows = split_posts(spark, data_dir).persist()
    fm = feat.fit_hashed_features(rows.where(F.col("side") == TRAIN))
    return feat.explode_vector(fm.transform(rows), "features", ["post_id", "side", "class"], "bucket", "value")


def length_features(spark: SparkSession, data_dir: str) -> tuple[feat.FeatureModel, DataFrame]:
    """Length-aware features of the exact split and the model that made them."""
    rows = exact_split_posts(spark, data_dir).persist()
    fm = feat.fit_length_features(rows.where(F.col("side") == TRAIN))
    return fm, fm.transform(rows)


def features_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word-free TF-IDF with no cutoff plus the text length at the last index."""
    fm, rows = length_features(spark, data_dir)
    out = feat.explode_vector(rows, "features", ["post_id", "side", "class"], "idx", "value")
    return out.select("post_id", "side", "class", F.lit(fm.width).alias("width"), "idx", "value")


def vector_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted TF-IDF vector of every labelled post as index and value arrays."""
    fm, rows = _counted(spark, data_dir)
    indices, vals = feat.vector_arrays(F.col("features"))
    return rows.select("post_id", F.lit(fm.width).alias("width"), indices.alias("indices"), vals.alias("vals"))


def nb_sufficient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class feature sums and document counts of the length-aware train features."""
    _, rows = length_features(spark, data_dir)
    train = rows.where(F.col("side") == TRAIN)
    entries = feat.explode_vector(train, "features", ["post_id", "class"], "idx", "value")
    return sufficient_stats(entries, train.select("class"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label strings ranked by falling frequency, ties by string."""
    from moodflow.operators.labels import index_labels as index

    counts = clean_posts(spark, data_dir).where(F.col("sentiment").isNotNull()).groupBy(
        F.col("sentiment").alias("label")
    ).agg(F.count(F.lit(1)).alias("n"))
    return index(counts, [])


INDEX_LABELS_SQL = f"""
WITH c AS (SELECT sentiment AS label, count(*) AS n FROM ({CLEAN_POSTS_SQL}) WHERE sentiment IS NOT NULL GROUP BY 1)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label ASC) - 1 AS DOUBLE) AS label_index FROM c
"""


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes on each side of the split with their post counts."""
    return split_posts(spark, data_dir).groupBy("side", "class").agg(F.count(F.lit(1)).alias("n"))


DISTINCT_CLASSES_SQL = f"SELECT side, class, count(*) AS n FROM ({SPLIT_RANDOM_SQL}) GROUP BY side, class"


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of always predicting the training majority class."""
    s = split_posts(spark, data_dir)
    train = F.col("side") == TRAIN
    test = F.col("side") == TEST
    c = s.agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(train & (F.col("class") == 1.0)).alias("pos_train"),
        F.count_if(train & (F.col("class") == 0.0)).alias("neg_train"),
        F.count_if(test & (F.col("class") == 1.0)).alias("pos_test"),
        F.count_if(test & (F.col("class") == 0.0)).alias("neg_test"),
    )
    majority = F.when(F.col("pos_train") > F.col("neg_train"), F.lit(1.0)).otherwise(F.lit(0.0))
    hits = F.when(majority == 1.0, F.col("pos_test")).otherwise(F.col("neg_test"))
    return c.select(
        "n_train",
        "n_test",
        majority.alias("majority_class"),
        hits.alias("n_test_majority"),
        F.try_divide(hits, F.col("n_test")).cast("double").alias("majority_rate"),
        F.try_divide(F.col("pos_train"), F.col("n_train")).cast("double").alias("pos_rate_train"),
    )


MAJORITY_BASELINE_SQL = f"""
WITH s AS ({SPLIT_RANDOM_SQL}),
c AS (SELECT count(*) FILTER (WHERE side = 'train') AS n_train, count(*) FILTER (WHERE side = 'test') AS n_test,
             count(*) FILTER (WHERE side = 'train' AND class = 1) AS p1, count(*) FILTER (WHERE side = 'train' AND class = 0) AS p0,
             count(*) FILTER (WHERE side = 'test' AND class = 1) AS t1, count(*) FILTER (WHERE side = 'test' AND class = 0) AS t0
      FROM s)
SELECT n_train, n_test, CASE WHEN p1 > p0 THEN 1.0 ELSE 0.0 END AS majority_class,
       CASE WHEN p1 > p0 THEN t1 ELSE t0 END AS n_test_majority,
       CASE WHEN n_test = 0 THEN NULL ELSE (CASE WHEN p1 > p0 THEN t1 ELSE t0 END)::DOUBLE / n_test END AS majority_rate,
       CASE WHEN n_train = 0 THEN NULL ELSE p1::DOUBLE / n_train END AS pos_rate_train
FROM c
"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by posts on both sides of the split, with the post counts per side.

    The aggregation by text combines map-side, so a template repeated by a bot
    account on a large share of posts stays cheap.
    """
    s = split_posts(spark, data_dir)
    agg = s.groupBy("text").agg(
        F.count_if(F.col("side") == TRAIN).alias("n_train"), F.count_if(F.col("side") == TEST).alias("n_test")
    )
    return agg.where((F.col("n_train") > 0) & (F.col("n_test") > 0))


SPLIT_LEAKAGE_SQL = f"""
WITH s AS (SELECT r.side, c.text FROM ({SPLIT_RANDOM_SQL}) r JOIN ({CLEAN_POSTS_SQL}) c USING (post_id))
SELECT text, count(*) FILTER (WHERE side = 'train') AS n_train, count(*) FILTER (WHERE side = 'test') AS n_test
FROM s GROUP BY text HAVING n_train > 0 AND n_test > 0
"""


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per language (HyperLogLog++, 1% standard error)."""
    posts = clean_posts(spark, data_dir).select("lang", tokenize_expr("text").alias("tokens"))
    per_lang = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n_posts"))
    terms = (
        posts.select("lang", F.explode("tokens").alias("term"))
        .groupBy("lang")
        .agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))
    )
    joined = per_lang.join(terms, per_lang["lang"].eqNullSafe(terms["lang"]), "left").select(
        per_lang["lang"], "n_posts", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms")
    )
    return joined


def approx_vocabulary_topk(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Estimated 1,000 most frequent tokens with counts (frequent-items sketch)."""
    toks = clean_posts(spark, data_dir).select(F.explode(tokenize_expr("text")).alias("term"))
    top = toks.agg(F.expr(f"approx_top_k(term, {k}, {max(10000, 20 * k)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("est_count")
    )


def post_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late posts reach the crawler, per collection day: the input for a stream watermark.

    Per UTC day of ``collected_at``: posts, posts collected more than an hour
    after they were written, and the median and 99th-percentile lag in seconds
    (approximate percentiles, off by a ten-thousandth of the ranks at most), so that a watermark for
    the post stream can be chosen from data rather than guessed.
    """
    posts_ = clean_posts(spark, data_dir)
    lag = (F.unix_micros("collected_at") - F.unix_micros("posted_at")) / F.lit(1_000_000.0)
    return (
        posts_.withColumn("lag_s", lag)
        .groupBy(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("collected_at") / F.lit(86_400_000_000)).cast("int")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("lag_s") > 3600).alias("n_late"),
            F.percentile_approx("lag_s", 0.5, 10_000).alias("p50_lag_s"),
            F.percentile_approx("lag_s", 0.99, 10_000).alias("p99_lag_s"),
        )
    )


def term_class_association(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """How strongly each word marks a post as positive or negative: chi-squared statistic and log odds ratio."""
    rows = labelled(clean_posts(spark, data_dir))
    positive, negative = F.count_if(F.col("class") == 1.0), F.count_if(F.col("class") == 0.0)
    total = rows.agg(positive.alias("p"), negative.alias("n")).first()
    terms = (
        rows.select("class", F.explode(F.array_distinct(tokenize_expr("text"))).alias("term"))
        .groupBy("term")
        .agg(positive.alias("n_pos"), negative.alias("n_neg"))
        .where(F.col("n_pos") + F.col("n_neg") >= min_posts)
    )
    a, b = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    c, d = F.lit(float(total["p"])) - a, F.lit(float(total["n"])) - b
    chi2 = F.try_divide((a + b + c + d) * (a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d))
    odds = F.log((a + 0.5) / (c + 0.5)) - F.log((b + 0.5) / (d + 0.5))
    return terms.select("term", "n_pos", "n_neg", chi2.alias("chi2"), odds.alias("log_odds"))


TERM_CLASS_ASSOCIATION_SQL = f"""
WITH l AS (SELECT post_id, class FROM ({CLEAN_POSTS_SQL}) WHERE class IS NOT NULL),
s AS (SELECT (count(*) FILTER (WHERE class = 1))::DOUBLE AS p, (count(*) FILTER (WHERE class = 0))::DOUBLE AS n FROM l),
t AS (SELECT class, unnest(list_distinct(tokens)) AS term FROM ({TOKENIZE_SQL}) JOIN l USING (post_id)),
c AS (SELECT term, count(*) FILTER (WHERE class = 1) AS n_pos, count(*) FILTER (WHERE class = 0) AS n_neg
      FROM t GROUP BY term HAVING count(*) >= 5)
SELECT term, n_pos, n_neg,
       (p + n) * (n_pos * (n - n_neg) - n_neg * (p - n_pos)) ^ 2
         / nullif((n_pos + n_neg) * (p + n - n_pos - n_neg) * p * n, 0) AS chi2,
       ln((n_pos + 0.5) / (p - n_pos + 0.5)) - ln((n_neg + 0.5) / (n - n_neg + 0.5)) AS log_odds
FROM c, s
"""

# '#' and the letters, digits and underscores after it, unless such a character or '&' stands right before.
HASHTAG = r"(?<![\p{L}\p{N}_&])#([\p{L}\p{N}_]+)"


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive posts per hashtag and UTC day, plain and with every author weighing the same.

    Posts are first counted per author, so that a busy account is reduced before the shares are taken.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))
    authors = (
        clean_posts(spark, data_dir)
        .select(F.explode(tags).alias("tag"), day.alias("day"), "user_id", "class")
        .groupBy("tag", "day", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("class") == 1.0).alias("pos"),
            F.count_if(F.col("class") == 0.0).alias("neg"),
        )
    )
    return authors.groupBy("tag", "day").agg(
        F.sum("n").alias("n_posts"),
        F.count("user_id").alias("n_authors"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.try_divide(F.sum("pos"), F.sum("pos") + F.sum("neg")).alias("positive_share"),
        F.avg(F.try_divide("pos", F.col("pos") + F.col("neg"))).alias("author_share"),
    )


HASHTAG_SENTIMENT_SQL = f"""
WITH t AS (SELECT CAST(posted_at AS DATE) AS day, user_id, class,
                  unnest(list_distinct(list_transform(regexp_extract_all(text, '(^|[^\\p{{L}}\\p{{N}}_&])#([\\p{{L}}\\p{{N}}_]+)', 2), lambda x: lower(x)))) AS tag
           FROM ({CLEAN_POSTS_SQL})),
a AS (SELECT tag, day, user_id, count(*) AS n, count(*) FILTER (WHERE class = 1) AS pos, count(*) FILTER (WHERE class = 0) AS neg
      FROM t GROUP BY ALL)
SELECT tag, day, CAST(sum(n) AS BIGINT) AS n_posts, count(user_id) AS n_authors, CAST(sum(pos) AS BIGINT) AS n_pos,
       CAST(sum(neg) AS BIGINT) AS n_neg, sum(pos) / nullif(sum(pos) + sum(neg), 0) AS positive_share,
       avg(pos / nullif(pos + neg, 0)) AS author_share
FROM a GROUP BY tag, day
"""
