"""Jobs over what model runs leave behind: scored holdouts, metric logs, cluster assignments.

Each job has, where the result is exactly defined, an SQL statement of it
over the same tables (registered as views under their table names). The tests
run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.operators import metrics as M
from moodflow.operators.calibration import calibrate
from moodflow.session import new_run_dir, table_path
from moodflow.sources.runs import read_cluster_points, read_metric_lines, read_predictions

GROUP = ["run", "model", "batch_id"]
NB_MODELS = ["naive_bayes_multinomial", "naive_bayes_bernoulli"]
COMPARED_MODELS = ["logistic_regression", "linear_svm"]

# A metric line after trimming: a plain decimal number, or 'Accuracy:' then white space and one.
NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
METRIC_LINE = r"\A(Accuracy:\s+)?(" + NUMBER + r")\z"


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, table_path(data_dir, "predictions"))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy with row and correct counts per run, model and batch."""
    return M.accuracy_counts(_predictions(spark, data_dir), GROUP)


PREDICTION_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT ON (run, model, batch_id, row_no) * FROM predictions)
SELECT run, model, batch_id, count(*) AS n_rows, count(label) AS n_scored,
       count(*) FILTER (WHERE label = prediction) AS n_correct,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(label) END AS accuracy
FROM p GROUP BY run, model, batch_id
"""


def filter_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows each model classified correctly."""
    p = _predictions(spark, data_dir)
    return p.where(F.col("label") == F.col("prediction")).select(*GROUP, "row_no", "label")


FILTER_CORRECT_SQL = """
SELECT DISTINCT run, model, batch_id, row_no, label FROM predictions WHERE label = prediction
"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC area of each model's scores per batch."""
    return M.roc_auc_exact(_predictions(spark, data_dir), GROUP)


ROC_AUC_EXACT_SQL = """
WITH p AS (SELECT DISTINCT ON (run, model, batch_id, row_no) * FROM predictions WHERE label IS NOT NULL),
c AS (SELECT run, model, batch_id, count(*) FILTER (WHERE label = 1.0) AS n_pos,
             count(*) FILTER (WHERE label = 0.0) AS n_neg FROM p GROUP BY ALL),
w AS (SELECT a.run, a.model, a.batch_id,
             sum(CASE WHEN a.raw_score > b.raw_score THEN 1.0 WHEN a.raw_score = b.raw_score THEN 0.5 ELSE 0 END) AS wins
      FROM p a JOIN p b USING (run, model, batch_id)
      WHERE a.label = 1.0 AND b.label = 0.0 GROUP BY ALL)
SELECT c.run, c.model, c.batch_id, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN w USING (run, model, batch_id)
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class 1 for each score of a run's model, learned over all its batches."""
    return calibrate(_predictions(spark, data_dir), ["run", "model"])


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per run and model over all its batches, scores in at most 1,000 bins."""
    return M.roc_auc_binned(_predictions(spark, data_dir), ["run", "model"], bins=1000)


def binary_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 for class 1 per run, model and batch."""
    return M.confusion(_predictions(spark, data_dir), GROUP)


BINARY_PRECISION_SQL = """
WITH p AS (SELECT DISTINCT ON (run, model, batch_id, row_no) * FROM predictions WHERE label IS NOT NULL),
c AS (SELECT run, model, batch_id,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
        count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
      FROM p GROUP BY ALL),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r
"""


def _cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cluster_points(spark, table_path(data_dir, "cluster_points"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of each clustering batch."""
    return M.silhouette(_cluster_points(spark, data_dir), ["run", "batch_id"])


SILHOUETTE_SQL = """
WITH e AS (SELECT point_id, run, batch_id, cluster, unnest(feat_idx) AS idx, unnest(feat_val) AS val
           FROM cluster_points),
pts AS (SELECT point_id, run, batch_id, cluster FROM cluster_points),
pairs AS (SELECT a.point_id AS p, b.point_id AS q, a.run, a.batch_id, b.cluster AS qc FROM pts a
          JOIN pts b ON a.run = b.run AND a.batch_id = b.batch_id AND a.point_id <> b.point_id),
ea AS (SELECT pairs.p, pairs.q, e.idx, e.val FROM pairs JOIN e ON e.point_id = pairs.p),
eb AS (SELECT pairs.p, pairs.q, e.idx, e.val FROM pairs JOIN e ON e.point_id = pairs.q),
dd AS (SELECT coalesce(ea.p, eb.p) AS p, coalesce(ea.q, eb.q) AS q,
              sum((coalesce(ea.val, 0) - coalesce(eb.val, 0)) ^ 2) AS d
       FROM ea FULL JOIN eb ON ea.p = eb.p AND ea.q = eb.q AND ea.idx = eb.idx GROUP BY ALL),
dist AS (SELECT pairs.p, pairs.run, pairs.batch_id, pairs.qc, coalesce(dd.d, 0) AS d
         FROM pairs LEFT JOIN dd ON dd.p = pairs.p AND dd.q = pairs.q),
m AS (SELECT p, run, batch_id, qc, avg(d) AS md FROM dist GROUP BY ALL),
own AS (SELECT pts.point_id AS p, pts.run, pts.batch_id, pts.cluster,
               (SELECT md FROM m WHERE m.p = pts.point_id AND m.qc = pts.cluster) AS a,
               (SELECT min(md) FROM m WHERE m.p = pts.point_id AND m.qc <> pts.cluster) AS b
        FROM pts),
s AS (SELECT run, batch_id, CASE WHEN a IS NULL OR b IS NULL THEN 0.0
                                 WHEN a = 0 AND b = 0 THEN 0.0
                                 ELSE (b - a) / greatest(a, b) END AS s FROM own),
g AS (SELECT run, batch_id, count(*) AS n_points, count(DISTINCT cluster) AS n_clusters
      FROM cluster_points GROUP BY ALL)
SELECT g.run, g.batch_id, g.n_points, g.n_clusters,
       CASE WHEN g.n_clusters > 1 THEN avg(s.s) END AS silhouette
FROM g JOIN s USING (run, batch_id) GROUP BY g.run, g.batch_id, g.n_points, g.n_clusters
"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes, all-zero rows and share per clustering batch."""
    pts = _cluster_points(spark, data_dir)
    zero = ~F.exists("feat_val", lambda v: v != 0)
    sizes = pts.groupBy("run", "batch_id", "cluster").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if(zero).alias("n_zero")
    )
    from pyspark.sql import Window

    total = F.sum("n_points").over(Window.partitionBy("run", "batch_id"))
    return sizes.withColumn("share", F.col("n_points") / total)


CLUSTER_SIZES_SQL = """
SELECT run, batch_id, cluster, count(*) AS n_points,
       count(*) FILTER (WHERE NOT list_bool_or(list_transform(feat_val, lambda v: v <> 0)) OR len(feat_val) = 0) AS n_zero,
       count(*) / sum(count(*)) OVER (PARTITION BY run, batch_id) AS share
FROM cluster_points GROUP BY run, batch_id, cluster
"""


def _metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_metric_lines(spark, table_path(data_dir, "metric_lines"))
    t = F.regexp_replace(F.col("line"), r"\A\s+|\s+\z", "")
    metric = lines.withColumn("_t", t).where(F.col("_t").rlike(METRIC_LINE))
    return metric.select(
        "run", "model", "line_no", F.regexp_extract("_t", METRIC_LINE, 2).cast("double").alias("value")
    )


def metric_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric logs as numeric series: one value per iteration, noise lines skipped."""
    vals = _metric_values(spark, data_dir)
    return M.sequence_numbers(vals, ["run", "model"], "line_no", "iteration").select(
        "run", "model", "iteration", "line_no", "value"
    )


METRIC_LOG_SCAN_SQL = """
WITH t AS (SELECT DISTINCT run, model, line_no,
                  regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM metric_lines),
m AS (SELECT run, model, line_no,
             regexp_extract(s, '^(Accuracy:\\s+)?([+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?)$', 2) AS num
      FROM t WHERE regexp_full_match(s, '(Accuracy:\\s+)?[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?'))
SELECT run, model, CAST(row_number() OVER (PARTITION BY run, model ORDER BY line_no) AS INTEGER) AS iteration,
       line_no, CAST(num AS DOUBLE) AS value FROM m
"""


def metric_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, minimum and maximum of each run's metric series per model."""
    return M.series_summary(_metric_values(spark, data_dir), ["run", "model"])


METRIC_SERIES_SUMMARY_SQL = f"""
WITH s AS ({METRIC_LOG_SCAN_SQL})
SELECT run, model, count(*) AS n, avg(value) AS mean, median(value) AS median,
       min(value) AS min, max(value) AS max FROM s GROUP BY run, model
"""


def model_accuracy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten accuracies of logistic regression and linear SVM, aligned by iteration."""
    s = metric_log_scan(spark, data_dir).where(
        F.col("model").isin(COMPARED_MODELS) & (F.col("iteration") <= 10)
    )
    return s.groupBy("run", "iteration").pivot("model", COMPARED_MODELS).agg(F.first("value"))


MODEL_ACCURACY_COMPARISON_SQL = f"""
WITH s AS ({METRIC_LOG_SCAN_SQL})
SELECT run, iteration,
       max(value) FILTER (WHERE model = 'logistic_regression') AS logistic_regression,
       max(value) FILTER (WHERE model = 'linear_svm') AS linear_svm
FROM s WHERE model IN ('logistic_regression', 'linear_svm') AND iteration <= 10
GROUP BY run, iteration
"""


def metric_log_lines(accuracy: DataFrame) -> DataFrame:
    """``run, model, batch_id, line_no, line``: accuracy printed with two decimals, in batch order."""
    acc = accuracy.where(F.col("accuracy").isNotNull())
    numbered = M.sequence_numbers(acc, ["run", "model"], "batch_id", "line_no")
    return numbered.select(
        "run", "model", "batch_id", "line_no", F.format_number("accuracy", 2).alias("line")
    )


def metric_log_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch holdout accuracy printed as two-decimal log lines; one text log per run and model."""
    lines = metric_log_lines(prediction_accuracy(spark, data_dir)).persist()
    out = new_run_dir(spark, "metric_log_format")
    (
        lines.repartition("run", "model")
        .sortWithinPartitions("run", "model", "line_no")
        .select("run", "model", "line")
        .write.partitionBy("run", "model")
        .mode("overwrite")
        .text(out)
    )
    return lines


METRIC_LOG_FORMAT_SQL = f"""
WITH a AS ({PREDICTION_ACCURACY_SQL})
SELECT run, model, batch_id,
       CAST(row_number() OVER (PARTITION BY run, model ORDER BY batch_id) AS INTEGER) AS line_no,
       printf('%.2f', accuracy) AS line
FROM a WHERE accuracy IS NOT NULL
"""


def naive_bayes_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the two naive Bayes models side by side per batch; one CSV with header per run."""
    prec = M.confusion(_predictions(spark, data_dir).where(F.col("model").isin(NB_MODELS)), GROUP)
    table = prec.groupBy("run", "batch_id").pivot("model", NB_MODELS).agg(F.first("precision")).persist()
    out = new_run_dir(spark, "naive_bayes_metrics_csv")
    (
        table.select(
            "run",
            "batch_id",
            F.col("naive_bayes_multinomial").alias("NaiveBayesM"),
            F.col("naive_bayes_bernoulli").alias("NaiveBayesB"),
        )
        .repartition("run")
        .sortWithinPartitions("run", "batch_id")
        .write.partitionBy("run")
        .option("header", True)
        .mode("overwrite")
        .csv(out)
    )
    return table


NAIVE_BAYES_METRICS_CSV_SQL = f"""
WITH b AS ({BINARY_PRECISION_SQL})
SELECT run, batch_id,
       max(precision) FILTER (WHERE model = 'naive_bayes_multinomial') AS naive_bayes_multinomial,
       max(precision) FILTER (WHERE model = 'naive_bayes_bernoulli') AS naive_bayes_bernoulli
FROM b WHERE model IN ('naive_bayes_multinomial', 'naive_bayes_bernoulli') GROUP BY run, batch_id
"""


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether two models of a run truly differ, judged by the holdout rows that only one of them gets right."""
    right = _predictions(spark, data_dir).where(F.col("label").isNotNull()).select(
        "run", "batch_id", "row_no", "model", (F.col("label") == F.col("prediction")).alias("right")
    )
    a = right.withColumnsRenamed({"model": "model_a", "right": "right_a"})
    b = right.withColumnsRenamed({"model": "model_b", "right": "right_b"})
    counts = (
        a.join(b, ["run", "batch_id", "row_no"])
        .where(F.col("model_a") < F.col("model_b"))
        .groupBy("run", "model_a", "model_b")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("right_a") & ~F.col("right_b")).alias("a_only"),
            F.count_if(F.col("right_b") & ~F.col("right_a")).alias("b_only"),
        )
    )
    return counts.withColumn("p_value", M.sign_test(F.col("a_only"), F.col("b_only")))


PAIRED_MODEL_TEST_SQL = """
WITH p AS (SELECT DISTINCT ON (run, model, batch_id, row_no) *, label = prediction AS ok FROM predictions WHERE label IS NOT NULL),
c AS (SELECT a.run, a.model AS model_a, b.model AS model_b, count(*) AS n_rows,
             count(*) FILTER (WHERE a.ok AND NOT b.ok) AS a_only, count(*) FILTER (WHERE b.ok AND NOT a.ok) AS b_only
      FROM p a JOIN p b USING (run, batch_id, row_no) WHERE a.model < b.model GROUP BY ALL)
SELECT *, least(1.0, 2 * list_sum(list_transform(range(least(a_only, b_only) + 1), lambda i:
         exp(lgamma(a_only + b_only + 1) - lgamma(i + 1) - lgamma(a_only + b_only - i + 1) - (a_only + b_only) * ln(2))))) AS p_value
FROM c
"""
