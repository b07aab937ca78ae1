"""Evaluation metrics as grouped aggregations.

Every metric is computed per group (a run, model and batch, say) with
aggregations that combine map-side, so a group holding a large share of the
rows costs no more than many small ones. Where an order is needed (ROC area,
medians, iteration numbers) the window runs over pre-aggregated rows -- one per
distinct score or per block of rows -- never over a whole raw group at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodflow.operators.ranges import running_totals


def accuracy_counts(pred: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``keys..., n_rows, n_scored, n_correct, accuracy`` (NULL accuracy without labelled rows)."""
    return pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(label).alias("n_scored"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_scored")).cast("double"))


def confusion(pred: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``keys..., tp, fp, fn, tn, precision, recall, f1`` for class 1.0 over labelled rows."""
    lab = pred.where(F.col(label).isNotNull())
    pos_l, pos_p = F.col(label) == 1.0, F.col(prediction) == 1.0
    c = lab.groupBy(*keys).agg(
        F.count_if(pos_l & pos_p).alias("tp"),
        F.count_if(~pos_l & pos_p).alias("fp"),
        F.count_if(pos_l & ~pos_p).alias("fn"),
        F.count_if(~pos_l & ~pos_p).alias("tn"),
    )
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double"), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double"), F.lit(0.0))
    c = c.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return c.withColumn("f1", f1)


def _negatives_below(levels: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``levels`` with ``neg_below`` by a window over each group, for groups of few levels."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return levels.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))


def _auc_from_levels(below: DataFrame, keys: list[str]) -> DataFrame:
    """Tie-aware AUC from ``keys..., pos, neg, neg_below`` rows, one per score level."""
    agg = below.groupBy(*keys).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def _score_levels(pred: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    lab = pred.where(F.col(label).isNotNull())
    return lab.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )


def roc_auc_exact(pred: DataFrame, keys: list[str], label: str = "label", score: str = "raw_score", small: bool = False) -> DataFrame:
    """Exact tie-aware ROC area per group: ``keys..., n_pos, n_neg, auc`` (NULL on one class).

    Rows are first counted per distinct score. The levels of a large group are summed up by several tasks; ``small`` says that
    every group fits in one, as the holdout of a feed slice does, and saves storing the levels.
    """
    levels = _score_levels(pred, keys, label, score)
    if small:
        return _auc_from_levels(_negatives_below(levels, keys, score), keys)
    return _auc_from_levels(running_totals(levels, keys, [F.col(score).asc()], {"neg_below": F.col("neg")}, "roc_auc"), keys)


def roc_auc_binned(
    pred: DataFrame, keys: list[str], bins: int = 1000, label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """ROC area per group with scores grouped into at most ``bins`` consecutive bins.

    Bin edges are approximate quantiles of the rows, so every bin between two edges holds few of them.
    A score that is itself an edge, as every frequent one is, has a bin of its own. Each bin then
    acts as one tied threshold, which costs at most half the largest share of rows between two edges.
    """
    lab = pred.where(F.col(label).isNotNull())
    steps = (bins - 1) // 2
    shares = F.array(*[F.lit(i / (steps - 1)) for i in range(steps)])
    edges = lab.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(score, shares, 10_000)).alias("_edges"))
    placed = _score_levels(pred, keys, label, score).join(edges, keys).withColumn(
        "_bin", 2 * F.size(F.filter("_edges", lambda e: e < F.col(score))) + F.array_contains("_edges", F.col(score)).cast("int")
    )
    per_bin = placed.groupBy(*keys, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_levels(_negatives_below(per_bin, keys, "_bin"), keys)


def sequence_numbers(df: DataFrame, keys: list[str], order_col: str, out: str, block: int = 4096) -> DataFrame:
    """Add ``out``: 1, 2, ... within each ``keys`` group in ``order_col`` order (an integer, unique per group).

    A hot group is split into blocks of ``order_col // block``: rows are numbered
    within their block, and each block's offset is a running sum over per-block
    counts. No window ever holds more than one block of raw rows.
    """
    b = F.floor(F.col(order_col) / F.lit(block))
    with_block = df.withColumn("_blk", b)
    counts = with_block.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    wo = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(wo), F.lit(0))).drop("_cnt")
    wi = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    numbered = with_block.withColumn("_in", F.row_number().over(wi))
    return (
        numbered.join(offsets, [*keys, "_blk"])
        .withColumn(out, (F.col("_off") + F.col("_in")).cast("int"))
        .drop("_blk", "_in", "_off")
    )


def exact_median(values: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10000) -> DataFrame:
    """``keys..., median``: the exact median (mean of the two middle values when n is even).

    A sort of a whole group would put a hot group in one task. Instead an
    approximate percentile pair (rank error at most n / ``accuracy``) brackets
    the middle ranks; rows below the bracket are only counted, and just the
    rows inside it -- about 4n / ``accuracy`` -- are ranked. Groups the bracket
    does not provably cover (possible only for tiny groups) are ranked whole.
    """
    eps = 2.0 / accuracy
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps))), accuracy).alias("_q"),
    )
    stats = stats.select(
        *keys,
        "_n",
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        F.floor((F.col("_n") + 1) / 2).alias("_k1"),
        F.ceil((F.col("_n") + 1) / 2).alias("_k2"),
    )
    tagged = values.select(*keys, value).join(stats, keys)
    cover = tagged.groupBy(*keys).agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))).alias("_band"),
    )
    stats = stats.join(cover, keys).withColumn(
        "_ok", (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_band") >= F.col("_k2"))
    )
    rows = values.select(*keys, value).join(stats, keys)
    inside = rows.where(
        ~F.col("_ok") | ((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    ).withColumn("_base", F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)))
    ranked = inside.withColumn(
        "_r", F.col("_base") + F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(value).asc()))
    )
    mid = (F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2"))
    return ranked.groupBy(*keys).agg(F.avg(F.when(mid, F.col(value))).alias("median"))


def series_summary(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys..., n, mean, median, min, max``; the median is exact (mean of the middle two when n is even)."""
    values = values.select(*keys, value).persist()
    basic = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    return basic.join(exact_median(values, keys, value), keys).select(*keys, "n", "mean", "median", "min", "max")


def silhouette(points: DataFrame, group: list[str], point: str = "point_id", cluster: str = "cluster", part_size: int = 100_000) -> DataFrame:
    """Mean squared-Euclidean silhouette per group from sparse rows (``feat_idx``, ``feat_val``).

    Uses the identity sum_{y in C} |x - y|^2 = n_C |x|^2 - 2 x . S_C + Q_C, with
    S_C the sum vector and Q_C the summed squared norms of cluster C, so no pair
    of points is ever formed. x . S_C is a join of the point's entries with the
    per-cluster sums on the feature index. The points of a large group are divided into parts of about ``part_size``, and each part gets a copy of
    the sums, so that no task has to take in a whole group or all entries of a frequent feature.
    Returns ``group..., n_points, n_clusters, silhouette``.
    """
    sq = F.aggregate("feat_val", F.lit(0.0), lambda a, v: a + v * v)
    rows = points.select(*group, point, cluster, sq.alias("_sq"), F.arrays_zip("feat_idx", "feat_val").alias("_entries"))
    clusters = rows.groupBy(*group, cluster).agg(F.count(F.lit(1)).alias("n_c"), F.sum("_sq").alias("q_c"))
    groups = clusters.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_clusters"), F.ceil(F.sum("n_c") / part_size).alias("_parts"),
        F.collect_list(F.struct(F.col(cluster).alias("_other"), "n_c", "q_c")).alias("_clusters"))
    # The few numbers of a group are copied, so that its points can meet them in several tasks.
    copies = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(15))))
    place = F.xxhash64(point)
    pts = rows.withColumn("_copy", F.pmod(place, F.lit(16)).cast("int")).join(copies, [*group, "_copy"]).persist()
    entries = pts.select(*group, point, cluster, "_parts", F.pmod(place, F.col("_parts")).alias("_part"), F.explode("_entries").alias("_e")).select(
        *group, point, cluster, "_parts", "_part", F.col("_e.feat_idx").alias("idx"), F.col("_e.feat_val").alias("val")).where(F.col("val") != 0)
    sums = entries.groupBy(*group, F.col(cluster).alias("_other"), "idx").agg(F.sum("val").alias("s"), F.max("_parts").alias("_parts"))
    sums = sums.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    dots = (
        entries.drop(cluster, "_parts").join(sums, [*group, "_part", "idx"])
        .groupBy(*group, point, "_other")
        .agg(F.sum(F.col("val") * F.col("s")).alias("_dot"))
    )
    pairs = pts.select(*group, point, cluster, "_sq", "n_clusters", F.explode("_clusters").alias("_c")).select(*group, point, cluster, "_sq", "n_clusters", "_c.*")
    d = pairs.join(dots, [*group, point, "_other"], "left").withColumn("_dot", F.coalesce("_dot", F.lit(0.0)))
    total = F.col("n_c") * F.col("_sq") - 2 * F.col("_dot") + F.col("q_c")
    scale = F.col("n_c") * F.col("_sq") + F.col("q_c")
    total = F.when(F.abs(total) <= F.lit(1e-9) * scale, F.lit(0.0)).otherwise(total)
    own = F.col(cluster) == F.col("_other")
    per_point = d.groupBy(*group, point).agg(
        F.max("n_clusters").alias("n_clusters"),
        F.max(F.when(own, F.col("n_c"))).alias("_n_own"),
        F.max(F.when(own, total / F.greatest(F.col("n_c") - 1, F.lit(1)))).alias("_a"),
        F.min(F.when(~own, total / F.col("n_c"))).alias("_b"),
    )
    a, b = F.col("_a"), F.col("_b")
    s = (
        F.when(F.col("_n_own") <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return per_point.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("n_clusters").alias("n_clusters"), F.when(F.max("n_clusters") > 1, F.avg(s)).alias("silhouette"))


def previous_in_order(df: DataFrame, keys: list[str], order_col: str, out: str, block: int = 4096) -> DataFrame:
    """Add ``out``: the nearest smaller ``order_col`` value in the same ``keys`` group (NULL for the first).

    ``order_col`` is an integer. Values are split into blocks of
    ``order_col // block``: a lag window runs inside each block, and the first
    row of a block takes the largest value of the earlier blocks from a running
    maximum over per-block summaries. No window holds more than one block of
    rows, even when ``keys`` is empty.
    """
    with_blk = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    inner = with_blk.withColumn(
        "_lag", F.lag(order_col).over(Window.partitionBy(*keys, "_blk").orderBy(order_col))
    )
    summary = with_blk.groupBy(*keys, "_blk").agg(F.max(order_col).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_pmax", F.max("_bmax").over(earlier)).drop("_bmax")
    return (
        inner.join(carried, [*keys, "_blk"])
        .withColumn(out, F.coalesce(F.col("_lag"), F.col("_pmax")))
        .drop("_blk", "_lag", "_pmax")
    )


def sign_test(a: Column, b: Column) -> Column:
    """Exact two-sided sign test of ``a`` against ``b`` wins: how likely a split at least as uneven is by chance.

    The binomial terms are summed by their logarithms, so that large counts do not overflow.
    """
    n, fewer = (a + b).cast("double"), F.least(a, b)
    start = F.struct((-n * F.log(F.lit(2.0))).alias("term"), F.exp(-n * F.log(F.lit(2.0))).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i)
        return F.struct(term.alias("term"), (acc["total"] + F.exp(term)).alias("total"))

    terms = F.when(fewer > 0, F.sequence(F.lit(1).cast("long"), fewer)).otherwise(F.array().cast("array<bigint>"))
    return F.least(F.lit(1.0), 2 * F.aggregate(terms, start, add, lambda acc: acc["total"]))
