"""Term features: vocabulary fits, count and hashed TF-IDF, and sparse-vector export.

Feature models are ordinary Spark ML ``PipelineModel`` objects, so they apply to
any DataFrame with one pass and no shuffle, and they save and load as a unit:

* tokens    -- ``SQLTransformer`` running the tokenizer expression
* counts    -- ``CountVectorizerModel`` built from our own vocabulary, or
               ``HashingTF`` (MurmurHash3 x86-32, seed 42) for hashed counts
* weights   -- ``IDFModel`` fitted on the training side only

The vocabulary is not fitted by ``CountVectorizer`` because its ties depend on
partitioning. It is ranked here by ``(total DESC, term ASC)``: terms are counted over all rows, sorted across the cluster, and the first k are read off in
order. Only the k kept terms reach the driver; they are the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodflow.functions.text import tokenize_sql

VOCAB_SIZE = 1 << 16
LENGTH_VOCAB_SIZE = 1 << 18
HASH_WIDTH = 1 << 16
MIN_DOC_FREQ = 5
#: Stands for the vocabulary where no training text has a token; tokens hold no blanks, so it never occurs.
NO_TOKEN = " "


def token_stage(text_col: str = "text", tokens_col: str = "tokens") -> SQLTransformer:
    """Pipeline stage adding the token array of ``text_col``."""
    return SQLTransformer(statement=f"SELECT *, {tokenize_sql(text_col)} AS `{tokens_col}` FROM __THIS__")


def stopword_stage(tokens_col: str = "tokens", out_col: str = "kept_tokens") -> StopWordsRemover:
    """Pipeline stage dropping the standard English stop words, ignoring case."""
    return StopWordsRemover(inputCol=tokens_col, outputCol=out_col, caseSensitive=False)


def term_stats(df: DataFrame, tokens_col: str, *keys: str) -> DataFrame:
    """``keys..., term, total, doc_freq`` over all rows of ``df``, or those of each key: how often each token occurs, and in how many rows.

    Each row gives its tokens and, marked, its distinct tokens, so one aggregation by term counts both. It combines
    before the shuffle, and no task holds more than the distinct terms it meets.
    """
    marked = lambda tokens, first: F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(first).alias("first")))
    rows = df.select(*keys, F.explode(F.array(tokens_col)).alias("tokens"))  # texts are split once, not for each use of their tokens
    terms = rows.select(*keys, F.inline(F.concat(marked(F.col("tokens"), False), marked(F.array_distinct("tokens"), True))))
    return terms.groupBy(*keys, "term").agg(F.count_if(~F.col("first")).alias("total"), F.count_if("first").alias("doc_freq"))


@dataclass
class Vocabulary:
    """Fitted vocabulary: terms in index order and the table behind them."""

    terms: list[str]
    table: DataFrame

    @property
    def size(self) -> int:
        return len(self.terms)


def fit_vocabulary(df: DataFrame, tokens_col: str = "tokens", k: int = VOCAB_SIZE) -> Vocabulary:
    """The ``k`` most frequent terms, ties broken by term in code-point order.

    Returns the terms and a table ``term, term_index, total, doc_freq``.
    """
    # Cached, the sorted table is read partition by partition until k rows are found; a sort
    # with a limit would send k rows of every partition to the driver.
    ranked = term_stats(df, tokens_col).orderBy(F.col("total").desc(), F.col("term").asc()).persist()
    rows = ranked.take(k)
    ranked.unpersist()
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(r["term"], i, r["total"], r["doc_freq"]) for i, r in enumerate(rows)],
        "term string, term_index int, total bigint, doc_freq bigint",
    )
    return Vocabulary([r["term"] for r in rows], table)


@dataclass
class FeatureModel:
    """A fitted feature pipeline and the vocabulary it was built from (if any)."""

    model: PipelineModel
    vocabulary: Vocabulary | None
    width: int
    features_col: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def fit_counted_features(
    train: DataFrame,
    text_col: str = "text",
    vocab_size: int = VOCAB_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
    features_col: str = "features",
) -> FeatureModel:
    """Count TF-IDF fitted on ``train``: tokens, vocabulary counts, IDF with a rarity cutoff."""
    tokens = token_stage(text_col, "tokens")
    tok = tokens.transform(train)
    vocab = fit_vocabulary(tok, "tokens", vocab_size)
    terms = vocab.terms or [NO_TOKEN]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf")
    idf = IDF(minDocFreq=min_doc_freq, inputCol="tf", outputCol=features_col).fit(cv.transform(tok))
    return FeatureModel(PipelineModel(stages=[tokens, cv, idf]), vocab, len(terms), features_col)


@dataclass
class SharedCounts:
    """Count TF-IDF for several training sides that overlap: ``counts`` serves all of them, each side has its own weights."""

    counts: PipelineModel
    weights: dict[int, np.ndarray]

    def weigh(self, side: int, counted: DataFrame) -> DataFrame:
        """Add ``features``, the counts times the weights of ``side``."""
        return ElementwiseProduct(scalingVec=Vectors.dense(self.weights[side]), inputCol="tf", outputCol="features").transform(counted)


def fit_shared_counts(rows: DataFrame, part: str, sides: dict[int, list[int]], vocab_size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> SharedCounts:
    """The features of :func:`fit_counted_features` for each of ``sides``, which names the parts of ``rows`` to learn from.

    Texts are read once: terms are counted for each part, and a side adds up the counts of its parts. A term that is out of a side's
    vocabulary, or in too few of its rows, has the weight 0 there; terms without a weight anywhere are left out.
    """
    spark, tokens = rows.sparkSession, token_stage()
    sizes = {r[part]: r["count"] for r in rows.groupBy(part).count().collect()}
    members = [(side, p, sum(sizes.get(x, 0) for x in parts)) for side, parts in sides.items() for p in parts]
    of_side = spark.createDataFrame(members, f"side long, {part} {rows.schema[part].dataType.simpleString()}, n long")
    sums = term_stats(tokens.transform(rows), "tokens", part).join(F.broadcast(of_side), part).groupBy("side", "n", "term").agg(
        F.sum("total").alias("total"), F.sum("doc_freq").alias("df")).where(F.col("total") >= min_doc_freq)  # rarer ones rank below all these
    rank = F.row_number().over(Window.partitionBy("side").orderBy(F.desc("total"), "term"))
    kept = sums.withColumn("rank", rank).where((F.col("rank") <= vocab_size) & (F.col("df") >= min_doc_freq))
    weight = F.struct("side", F.log((F.col("n") + 1) / (F.col("df") + 1)).alias("idf"))
    found = kept.groupBy("term").agg(F.collect_list(weight).alias("weights")).orderBy("term").collect()
    weights = {side: np.zeros(max(len(found), 1)) for side in sides}
    for i, r in enumerate(found):
        for side, idf in r["weights"]:
            weights[side][i] = idf
    cv = CountVectorizerModel.from_vocabulary([r["term"] for r in found] or [NO_TOKEN], inputCol="tokens", outputCol="tf")
    return SharedCounts(PipelineModel(stages=[tokens, cv]), weights)


def fit_hashed_features(
    train: DataFrame,
    text_col: str = "text",
    width: int = HASH_WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
    features_col: str = "features",
) -> FeatureModel:
    """Hashed TF-IDF fitted on ``train``: tokens, bucket counts, IDF with a rarity cutoff."""
    pipe = Pipeline(
        stages=[
            token_stage(text_col, "tokens"),
            HashingTF(numFeatures=width, inputCol="tokens", outputCol="tf"),
            IDF(minDocFreq=min_doc_freq, inputCol="tf", outputCol=features_col),
        ]
    )
    return FeatureModel(pipe.fit(train), None, width, features_col)


def fit_length_features(
    train: DataFrame,
    text_col: str = "text",
    vocab_size: int = LENGTH_VOCAB_SIZE,
    features_col: str = "features",
) -> FeatureModel:
    """Stop-word-free count TF-IDF with no rarity cutoff, then the text length as one more index."""
    tokens = token_stage(text_col, "tokens")
    stops = stopword_stage("tokens", "kept_tokens")
    length = SQLTransformer(
        statement=f"SELECT *, CAST(char_length(`{text_col}`) AS double) AS n_chars FROM __THIS__"
    )
    kept = stops.transform(tokens.transform(train))
    vocab = fit_vocabulary(kept, "kept_tokens", vocab_size)
    terms = vocab.terms or [NO_TOKEN]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="kept_tokens", outputCol="tf")
    idf = IDF(minDocFreq=0, inputCol="tf", outputCol="tfidf").fit(cv.transform(kept))
    assemble = VectorAssembler(inputCols=["tfidf", "n_chars"], outputCol=features_col)
    model = PipelineModel(stages=[tokens, stops, cv, idf, length, assemble])
    return FeatureModel(model, vocab, len(terms) + 1, features_col)


def idf_table(spark: SparkSession, features: FeatureModel) -> DataFrame:
    """``term_index, df, weight`` of the fitted IDF stage (one row per vocabulary index).

    Spark's IDF model reports a document frequency of 0 for terms under its
    rarity cutoff, so ``df`` comes from the vocabulary fit, which counted the
    same training rows.
    """
    idf = next(s for s in features.model.stages if hasattr(s, "idf") and hasattr(s, "docFreq"))
    weights = idf.idf.toArray().tolist()
    table = spark.createDataFrame(list(enumerate(weights)), "term_index int, weight double")
    if features.vocabulary is None:
        dfs = spark.createDataFrame(list(enumerate(idf.docFreq)), "term_index int, df bigint")
    else:
        dfs = features.vocabulary.table.select("term_index", F.col("doc_freq").alias("df"))
    return table.join(dfs, "term_index").select("term_index", "df", "weight")


def _vector_parts(vec: Column) -> tuple[Column, Column, Column]:
    """``(indices, values, width)`` of a sparse or dense ML vector column."""
    u = F.unwrap_udt(vec)
    dense = u["type"] == F.lit(1)
    n_vals = F.size(u["values"])
    idx = F.when(
        dense,
        F.when(n_vals > 0, F.sequence(F.lit(0), n_vals - 1)).otherwise(F.array().cast("array<int>")),
    ).otherwise(u["indices"])
    width = F.when(dense, n_vals).otherwise(u["size"])
    return idx, u["values"], width


def nonzero_entries(vec: Column) -> Column:
    """``array<struct<idx int, value double>>`` of the non-zero entries, ascending by index."""
    idx, vals, _ = _vector_parts(vec)
    pairs = F.zip_with(idx, vals, lambda i, v: F.struct(i.alias("idx"), v.alias("value")))
    return F.filter(pairs, lambda e: e["value"] != F.lit(0.0))


def explode_vector(df: DataFrame, vec_col: str, keep: list[str], idx_name: str, value_name: str) -> DataFrame:
    """One row per non-zero entry: ``keep..., idx_name, value_name``."""
    return df.select(*keep, F.explode(nonzero_entries(F.col(vec_col))).alias("_e")).select(
        *keep, F.col("_e.idx").alias(idx_name), F.col("_e.value").alias(value_name)
    )


def vector_arrays(vec: Column) -> tuple[Column, Column]:
    """``(indices, vals)`` arrays of the non-zero entries of a vector column."""
    e = nonzero_entries(vec)
    return F.transform(e, lambda x: x["idx"]), F.transform(e, lambda x: x["value"])


def term_counts(df: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    """``keep..., term, count``: how often each distinct token occurs in its row.

    Tokens are counted within their row, a batch of rows at a time, so that nothing is shuffled and a task never holds the tokens of all its rows.
    """
    tokenized = df.select(*keep, tokens.alias("_tokens"))

    def count(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            found = batch.column("_tokens")
            terms = pc.list_flatten(found).dictionary_encode()
            row = pc.list_parent_indices(found).to_numpy(zero_copy_only=False).astype(np.int64)
            width = max(len(terms.dictionary), 1)
            place, n = np.unique(row * width + terms.indices.to_numpy(zero_copy_only=False), return_counts=True)
            entries = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(place % width)), pa.array(n.astype(np.float64))], ["term", "count"])
            ends = np.searchsorted(place // width, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.ListArray.from_arrays(ends, entries)], [*keep, "terms"])

    fields = ", ".join(f"`{c}` {tokenized.schema[c].dataType.simpleString()}" for c in keep)
    return tokenized.mapInArrow(count, f"{fields}, terms array<struct<term:string,count:double>>").select(*keep, F.inline("terms"))


def signed_word_vectors(df: DataFrame, text_col: str, keep: list[str], width: int = 1 << 18) -> DataFrame:
    """``keep..., features``: signed, L2-normalised hashed word counts as (bucket, value), ascending by bucket.

    Words are hashed with an MD5 prefix: the bucket is the prefix modulo
    ``width`` and the sign its top bit; a row's raw value in a bucket is the sum
    of its words' signs there, and values are divided by the row's Euclidean
    norm. The feature space is fixed, so nothing is fitted. Words are summed up
    within their row, a batch of rows at a time, so that a task never holds the words of all its rows; a word
    that occurs several times in a batch is hashed once.
    """
    from moodflow.functions.hashing import TWO_POW_31
    from moodflow.functions.text import words

    found = df.select(*keep, words(text_col).alias("_words"))

    def sum_up(batches):
        from hashlib import md5

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            column = batch.column("_words")
            terms = pc.list_flatten(column).dictionary_encode()
            prefixes = b"".join(md5(w.encode(), usedforsecurity=False).digest()[:4] for w in terms.dictionary.to_pylist())
            h = np.frombuffer(prefixes, ">u4").astype(np.int64)[terms.indices.to_numpy(zero_copy_only=False)]
            row = pc.list_parent_indices(column).to_numpy(zero_copy_only=False).astype(np.int64)
            place, inverse = np.unique(row * width + h % width, return_inverse=True)
            raw = np.bincount(inverse, np.where(h < TWO_POW_31, 1.0, -1.0), len(place))
            place, raw = place[raw != 0], raw[raw != 0]
            row = place // width
            value = raw / np.sqrt(np.bincount(row, raw * raw, batch.num_rows))[row]
            entries = pa.StructArray.from_arrays([pa.array((place % width).astype(np.int32)), pa.array(value)], ["bucket", "value"])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.ListArray.from_arrays(ends, entries)], [*keep, "features"])

    fields = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in keep)
    return found.mapInArrow(sum_up, f"{fields}, features array<struct<bucket:int,value:double>>")


def signed_word_features(df: DataFrame, text_col: str, key: str, width: int = 1 << 18) -> DataFrame:
    """``key, bucket, value``: the entries of :func:`signed_word_vectors`, one a row."""
    return signed_word_vectors(df, text_col, [key], width).select(key, F.inline("features"))
