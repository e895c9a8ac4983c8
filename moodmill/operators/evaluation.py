"""Classifier evaluation kept distributed: ROC curves, AUC, confusion matrices.

ROC and AUC need running sums over scores in descending order.  A window with
no partition key would put every distinct score in one task, so scores are
first cut into ``buckets`` ranges at approximate quantiles (a scalar
aggregate), running sums are taken within each range, and each range adds the
totals of the ranges above it (a table of ``buckets`` rows).  AUC is the
trapezoid area of the exact curve, which equals the share of (positive,
negative) pairs ranked correctly with ties counting one half.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.session import work_dir

DEFAULT_BUCKETS = 256


def roc_points(df: DataFrame, score: str, positive: str, group_cols: list[str] | None = None,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and distinct score (descending): ``point`` (from 1), ``threshold``,
    ``pos``/``neg`` at the score, ``tp``/``fp`` at or above it, and group totals
    ``P``/``N``."""
    g = list(group_cols or [])
    counts = (df.where(F.col(score).isNotNull()).groupBy(*g, F.col(score).alias("threshold"))
              .agg(F.count_if(F.col(positive)).alias("pos"), F.count_if(~F.col(positive)).alias("neg")))
    # Stored, so that finding the split points does not score all rows a second time.
    path = work_dir(df.sparkSession, "score_counts") + "/counts"
    counts.write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    probs = [i / buckets for i in range(1, buckets)]
    # buckets - 1 split points: a fixed-size list, whatever the data size.
    found = counts.agg(F.percentile_approx("threshold", probs, 10_000)).first()[0] or []
    splits = [float("-inf")] + sorted(set(float(x) for x in found)) + [float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
    # Binary search per distinct score; bucket 0 holds the highest scores.
    ascending = Bucketizer(splits=splits, inputCol="threshold", outputCol="_asc",
                           handleInvalid="keep").transform(counts)
    bucketed = ascending.withColumn("bucket", (F.lit(len(splits) - 2) - F.col("_asc")).cast("int")).drop("_asc")
    per_bucket = bucketed.groupBy(*g, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count("*").alias("b_n"))
    above = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_n").over(above), F.lit(0)).alias("o_n"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"))
    # offsets has at most groups x buckets rows.
    joined = bucketed.join(F.broadcast(offsets), [*g, "bucket"])
    w = Window.partitionBy(*g, "bucket").orderBy(F.desc("threshold"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *g,
        (F.col("o_n") + F.row_number().over(w)).cast("int").alias("point"),
        "threshold", "pos", "neg",
        (F.col("o_pos") + F.sum("pos").over(upto)).alias("tp"),
        (F.col("o_neg") + F.sum("neg").over(upto)).alias("fp"),
        "P", "N")


def roc_curve(df: DataFrame, score: str, positive: str) -> DataFrame:
    """``point, threshold, fpr, tpr``: point 0 at threshold 1.0, then one point
    per distinct score in descending order; no threshold is dropped."""
    pts = roc_points(df, score, positive)
    curve = pts.select("point", "threshold",
                       F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("fpr"),
                       F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("tpr"))
    origin = df.sparkSession.range(1).select(F.lit(0).alias("point"), F.lit(1.0).alias("threshold"),
                                             F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def auc(df: DataFrame, score: str, positive: str, group_cols: list[str] | None = None) -> DataFrame:
    """``positives, negatives, auc`` (per group); auc NULL when either count is 0."""
    g = list(group_cols or [])
    pts = roc_points(df, score, positive, g)
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0)))
    out = pts.groupBy(*g).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                              area.alias("_area"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("_area") / (F.col("positives") * F.col("negatives")))
    none = F.lit(0).cast("bigint")
    return out.select(*g, F.coalesce(F.col("positives").cast("bigint"), none).alias("positives"),
                      F.coalesce(F.col("negatives").cast("bigint"), none).alias("negatives"),
                      value.cast("double").alias("auc"))


def auc_value(df: DataFrame, score: str, positive: str) -> float | None:
    """AUC as a Python number (one small aggregate row)."""
    return auc(df, score, positive).first()["auc"]


def class_pair_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """AUC of negative and of positive against neutral only ('pair') or against
    all other rows ('rest'); labels are polarity 0, 2, 4."""
    lab, value = F.col(label), F.col(score)
    sides = [(c, mode, target, ranked) for c, target, ranked in (("negative", 0, 1.0 - value), ("positive", 4, value))
             for mode in ("pair", "rest")]
    row = F.array(*[F.struct(F.lit(c).alias("comparison"), F.lit(mode).alias("mode"), ranked.alias("_score"),
                             (lab == target).alias("_target"),
                             ((lab == target) | (lab == 2) | F.lit(mode == "rest")).alias("_keep"))
                    for c, mode, target, ranked in sides])
    ranked = df.where(lab.isin(0, 2, 4)).select(F.explode(row).alias("r")).select("r.*").where("_keep")
    out = auc(ranked, "_score", "_target", ["comparison", "mode"])
    every = df.sparkSession.createDataFrame([side[:2] for side in sides], "comparison string, mode string")
    none = F.lit(0).cast("bigint")
    return every.join(out, ["comparison", "mode"], "left").select(
        "comparison", "mode", F.coalesce("positives", none).alias("target_rows"),
        F.coalesce("negatives", none).alias("other_rows"), "auc")


def _class_grid(spark, true_col: str, pred_col: str, classes=(0, 1, 2)) -> DataFrame:
    values = F.array(*[F.lit(c) for c in classes])
    return (spark.range(1).select(F.explode(values).alias(true_col))
            .select(true_col, F.explode(values).alias(pred_col)))


def confusion_matrix(df: DataFrame, true_col: str, pred_col: str, classes=(0, 1, 2)) -> DataFrame:
    """Counts per (true, predicted) class over the full class grid, 0 for empty cells."""
    counts = df.groupBy(true_col, pred_col).agg(F.count("*").alias("count"))
    grid = _class_grid(df.sparkSession, true_col, pred_col, classes)
    return (grid.join(counts, [true_col, pred_col], "left")
            .select(F.col(true_col).cast("int"), F.col(pred_col).cast("int"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def normalize_confusion(matrix: DataFrame) -> DataFrame:
    """Add ``share`` = count / all counts (NULL when there are none); the
    matrix has a fixed handful of rows."""
    total = F.sum("count").over(Window.partitionBy())
    return matrix.withColumn("share", F.try_divide(F.col("count").cast("double"), total))


def class_metrics(matrix: DataFrame, true_col: str = "true_class", pred_col: str = "predicted_class") -> DataFrame:
    """One-against-rest precision, recall and F1 per class; NULL on a zero denominator."""
    t = F.col(true_col)
    p = F.col(pred_col)
    truly = matrix.groupBy(t.alias("class")).agg(F.sum("count").alias("support"))
    predicted = matrix.groupBy(p.alias("class")).agg(F.sum("count").alias("predicted"))
    tp = matrix.where(t == p).select(t.alias("class"), F.col("count").alias("tp"))
    joined = truly.join(predicted, "class").join(tp, "class")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("support"))
    out = joined.select(F.col("class").cast("int"), F.col("support").cast("bigint"),
                        precision.alias("precision"), recall.alias("recall"))
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def threshold_pairs(df: DataFrame, true_col: str, score: str) -> DataFrame:
    """One-against-rest F1 of classes 0, 1 and 2 for every pair of thresholds ``neg_pct < pos_pct`` from 1 to 99.

    A score of at most ``neg_pct`` percent predicts 0, one of at least
    ``pos_pct`` percent predicts 2, anything between 1.  ``is_best`` marks the
    highest mean F1, ties to the smaller thresholds.

    The rows are read once: each falls between two whole percentages, and
    running sums over these hundred steps give the counts under any threshold.
    """
    p, near = F.col(score), F.ceil(F.col(score) * 100)
    # The least threshold that makes the row negative and the greatest that makes it positive, as compared in floating point.
    low = F.when(p <= (near - 1) / 100, near - 1).when(p <= near / 100, near).otherwise(near + 1)
    high = F.when(p >= near / 100, near).when(p >= (near - 1) / 100, near - 1).otherwise(near - 2)
    counts = (df.groupBy(F.greatest(low, F.lit(1)).cast("int").alias("low"), F.least(high, F.lit(99)).cast("int").alias("high"))
              .agg(*[F.count_if(F.col(true_col) == c).alias(f"n{c}") for c in range(3)]))
    steps = df.sparkSession.range(1, 100).select(F.col("id").cast("int").alias("pct"))
    classes = [f"n{c}" for c in range(3)]

    def running(side: str, order, prefix: str) -> DataFrame:
        """Rows of each class on the threshold's side; at most 99 rows reach the window."""
        at = counts.groupBy(F.col(side).alias("pct")).agg(*[F.sum(c).alias(c) for c in classes])
        upto = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return steps.join(at, "pct", "left").select(
            F.col("pct").alias(f"{prefix}_pct"),
            *[F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(f"{prefix}_{c}") for c in classes])

    negative, positive = running("low", F.asc("pct"), "neg"), running("high", F.desc("pct"), "pos")
    total = counts.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in classes])).scalar()
    pairs = (negative.withColumn("pos_pct", F.explode(F.when(F.col("neg_pct") < 99, F.sequence(F.col("neg_pct") + 1, F.lit(99)))))
             .join(positive, "pos_pct").withColumn("total", total))

    def f1(c: int, hit: F.Column, predicted: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(2.0 * hit, predicted + F.col(f"total.n{c}")), F.lit(0.0))

    below, above = ([F.col(f"{side}_{c}") for c in classes] for side in ("neg", "pos"))
    between = [F.col(f"total.{c}") - b - a for c, b, a in zip(classes, below, above)]
    scored = pairs.select("neg_pct", "pos_pct", f1(0, below[0], sum(below)).alias("f1_negative"),
                          f1(1, between[1], sum(between)).alias("f1_neutral"), f1(2, above[2], sum(above)).alias("f1_positive"))
    scored = scored.withColumn("mean_f1", (F.col("f1_negative") + F.col("f1_neutral") + F.col("f1_positive")) / 3)
    # 4,851 rows.
    rank = F.row_number().over(Window.orderBy(F.desc("mean_f1"), "neg_pct", "pos_pct"))
    return scored.withColumn("is_best", rank == 1)


def correct_shares(daily: DataFrame, matrix: DataFrame, counts: list[str], shares: list[str]) -> DataFrame:
    """Add ``shares``: what the class ``counts`` of each row would be, in percent, without the classifier's errors.

    ``matrix`` has the counts of ``confusion_matrix``.  The shares are those,
    none negative and summing to 1, whose expected labels are nearest to the
    observed ones.  With some classes at zero the nearest shares are a linear
    function of the observed ones, so every choice of classes gives a
    candidate, and the nearest valid one is taken.  The shares are NULL if the
    errors cannot be told apart: a class has no rows, or the matrix is singular.
    """
    k = len(counts)
    table = [[0] * k for _ in range(k)]
    for row in matrix.collect():  # one row for each pair of classes
        table[row[0]][row[1]] = row[2]
    rates = np.array([[Fraction(n, sum(row)) if sum(row) else Fraction(0) for n in row] for row in table])
    if _determinant(rates) == 0:
        return daily.withColumns({name: F.lit(None).cast("double") for name in shares})
    rates = rates.astype(float).T
    total = sum((F.col(c) for c in counts), F.lit(0))
    observed = [F.col(c) / total for c in counts]

    def weighted(weights, start=0.0):
        return sum((o * float(w) for o, w in zip(observed, weights)), F.lit(float(start)))

    candidates = []
    for size in range(1, k + 1):
        for used in map(list, combinations(range(k), size)):
            part = rates[:, used]
            inverse = np.linalg.inv(np.block([[part.T @ part, np.ones((size, 1))], [np.ones((1, size)), 0.0]]))
            solution = np.zeros((k, k + 1))  # factors of the observed shares, then a constant
            solution[used] = np.hstack([inverse[:size, :size] @ part.T, inverse[:size, size:]])
            error = rates @ solution - np.eye(k, k + 1)
            distance = sum((F.pow(weighted(e[:-1], e[-1]), 2) for e in error), F.lit(0.0))
            found = F.array(*[weighted(s[:-1], s[-1]) if s.any() else F.lit(0.0) for s in solution])
            candidates.append(F.when(F.array_min(found) >= 0, F.struct(distance.alias("distance"), found.alias("shares"))))
    best = F.array_min(F.array_compact(F.array(*candidates)))["shares"]
    return daily.withColumns({name: F.round(best[i] * 100, 4) for i, name in enumerate(shares)})


def _determinant(rows: np.ndarray):
    """Exact, by the first row; for small matrices."""
    if len(rows) == 1:
        return rows[0, 0]
    return sum((-1) ** j * rows[0, j] * _determinant(np.delete(rows[1:], j, 1)) for j in range(len(rows)))
