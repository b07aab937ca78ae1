"""Rule-based text quality: fixed limits, then robust multivariate outliers per language and source.

Every text gets a few statistics. After two fixed rules (too short, mostly
repeated), texts are compared with their peers: for each language and source the
minimum-covariance-determinant estimate (mean and covariance of the most compact
three quarters of the texts) describes what is usual there, and texts at a large
Mahalanobis distance are rejected. The estimate ignores up to a quarter of bad
texts, so junk cannot widen the limits that should catch it.

Everything runs in built-in expressions; only the statistics, never the texts, are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored

SPACE = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
#: Share of texts that the covariance is fitted on.
CORE = 0.75
#: Variance among the three quarters of normal points with five features that are nearest to the mean, as a share of all points' variance.
CORE_SPREAD = 0.70818
#: Refitting steps; each can only shrink the determinant, and few are needed from a robust start.
STEPS = 4
#: Languages or sources with fewer texts are judged together.
MIN_GROUP = 200
#: Squared distance above which a text is an outlier: the 99.5 % point of chi-square with five degrees of freedom.
MAX_DISTANCE = 16.75
#: Transformed statistics with the spread below which differences are taken for noise.
FEATURES = {"word_length": 0.15, "symbols": 0.05, "capitals": 0.1, "repeated_lines": 0.3, "repeated_words": 0.3}


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Windows of one text are compared by 64-bit hashes.
    """
    windows = _let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))

    def count(g: Column) -> Column:
        ranked = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("g"), i.alias("at"))))
        again = _let(ranked, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.when(i > 0, F.get(s, i - 1)["g"]) == x["g"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["g"] == x["g"], F.lit(False)))))
        starts = F.sort_array(F.transform(again, lambda x: x["at"]))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    return _let(windows, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(count(g))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text", id_col: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts per text. A null text counts as empty; a null language or source as one of its own."""
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \\t\\x0B\\f\\r]"))
    count = lambda chars: (F.length(t) - F.length(F.regexp_replace(t, chars, ""))).cast("long")
    return docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{lang}`"), F.lit("")).alias("lang"), F.coalesce(F.col(f"`{source}`"), F.lit("")).alias("source"),
        _let(F.filter(F.split(t, SPACE), lambda x: x != ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        count(SYMBOLS).alias("n_symbols"), count("[A-Z]+").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("doc_id", "lang", "source", "w.*", "n_symbols", "n_capitals", "l.*")


def _features() -> dict[str, Column]:
    share = lambda a, b: F.sqrt(F.least(F.lit(1.0), F.col(a) / F.greatest(F.col(b), F.lit(1))))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)), F.lit(1.0))),
        "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
    }


def _peers(stats: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``peers``, the group to judge by; small groups are merged, first within the language."""
    sizes = stats.groupBy("lang", "source").count().withColumn("small", F.col("count") < MIN_GROUP)
    rest = sizes.where("small").groupBy("lang").agg(F.sum("count").alias("rest"))
    return sizes.join(rest, "lang", "left").select("lang", "source", F.when(~F.col("small"), F.to_json(F.array("lang", "source"))).when(
        F.col("rest") >= MIN_GROUP, F.to_json(F.array("lang"))).otherwise("[]").alias("peers"))


def _estimate(points: DataFrame) -> DataFrame:
    """Mean ``m_i`` and Cholesky factor ``l_i_j`` of the covariance per group, from its core; noise variance is added."""
    names, noise = list(FEATURES), list(FEATURES.values())
    p = range(len(names))
    out = points.groupBy("peers").agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) / CORE_SPREAD).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)])
    for i in p:
        for j in range(i + 1):
            known = reduce(lambda a, b: a + b, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            left = F.col(f"c_{i}_{j}") - known
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(left, F.lit(0.0)) + noise[i] ** 2) if i == j else left / F.col(f"l_{j}_{j}"))
    return out.select("peers", *[f"m_{i}" for i in p], *[f"l_{i}_{j}" for i in p for j in range(i + 1)])


def _distances(points: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the group's mean."""
    out = points.join(estimate, "peers")
    for i, n in enumerate(FEATURES):
        known = reduce(lambda a, b: a + b, [F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)], F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(n) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", sum(F.col(f"z_{i}") ** 2 for i in range(len(FEATURES)))).select(*points.columns, "distance")


def _core(points: DataFrame) -> DataFrame:
    limit = points.groupBy("peers").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(1000)).alias("limit"))
    return points.join(limit, "peers").where("distance <= limit").drop("distance", "limit")


def robust_estimate(points: DataFrame) -> DataFrame:
    """The mean and covariance with the smallest determinant found per group, as :func:`_estimate` returns them.

    The search starts twice, from the points nearest to the medians: measured once by the noise of each statistic, once by
    its spread within the group. Both searches run side by side, as groups of their own.
    """
    tenth, half, most = 0.1, 0.5, 0.9
    shares = F.array(*map(F.lit, (tenth, half, most)))
    middle = points.groupBy("peers").agg(*[F.percentile_approx(n, shares, F.lit(1000)).alias(f"m_{n}") for n in FEATURES])
    near = lambda spread: sum(((F.col(n) - F.col(f"m_{n}")[1]) / spread(n, noise)) ** 2 for n, noise in FEATURES.items())
    starts = F.array(near(lambda n, noise: F.lit(noise)), near(lambda n, noise: F.col(f"m_{n}")[2] - F.col(f"m_{n}")[0] + noise / 10))
    begun = points.join(middle, "peers").select("peers", *FEATURES, F.posexplode(starts).alias("start", "distance"))
    begun = stored(begun.withColumn("peers", F.concat("start", "peers")).drop("start"), "quality")
    estimate, points = stored(_estimate(_core(begun)), "quality"), begun.drop("distance")
    for _ in range(STEPS):
        estimate = stored(_estimate(_core(_distances(points, estimate))), "quality")
    size = reduce(lambda a, b: a * b, [F.col(f"l_{i}_{i}") for i in range(len(FEATURES))])  # the determinant's root
    every = F.struct(*estimate.columns[1:])
    return estimate.groupBy(F.substr("peers", F.lit(2)).alias("peers")).agg(F.min_by(every, F.struct(size, F.col("peers"))).alias("best")).select("peers", "best.*")


def quality_verdicts(docs: DataFrame, text: str = "text", id_col: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics of every row with ``base_failed``, ``distance`` and ``kept``.

    Null, empty and very short texts fail the base rules. Repeated rows get equal
    verdicts; no rows give no rows. Texts that fail the base rules take no part in the estimates
    and have no distance.
    """
    stats = stored(text_statistics(docs, text, id_col, lang, source), "quality")
    stats = stats.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words"))
    points = stats.where("not base_failed").select("lang", "source", *[c.alias(n) for n, c in _features().items()])
    points = stored(points.join(_peers(points), ["lang", "source"]).select("peers", *FEATURES), "quality")
    estimate = stored(robust_estimate(points), "quality")
    groups = _peers(stats.where("not base_failed"))
    judged = stats.join(groups, ["lang", "source"], "left").withColumns(_features())
    final = judged.join(estimate, "peers", "left")
    for i, n in enumerate(FEATURES):
        known = reduce(lambda a, b: a + b, [F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)], F.lit(0.0))
        final = final.withColumn(f"z_{i}", (F.col(n) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    distance = F.when(~F.col("base_failed"), sum(F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))))
    return final.withColumn("distance", distance).select(
        *stats.columns, "distance", (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))
