"""Classifier quality from a table of labels, predictions and scores.

Every metric is one aggregate over the scored rows (four confusion cells,
or per-score class counts), so evaluating a whole customer base never moves
rows to the driver.  Inputs use ``label`` (0/1), ``prediction`` (0/1) and,
for curve metrics, ``score`` (probability of class 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.operators.ordering import running_sums


def _cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                  F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"),
                  F.count_if((y == 0) & (p == 0)).alias("tn"),
                  F.count(F.lit(1)).alias("n"))


def _ratio0(a, b):
    """a / b, with 0 for a zero denominator."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    c = df.agg(F.count(F.lit(1)).alias("n"),
               F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
    return c.select(F.col("n").cast("long"), F.col("correct").cast("long"),
                    F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n), empty cells included."""
    return _cells(df, label, prediction).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long"))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means."""
    c = _cells(df, label, prediction)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    m = c.select(p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                 (tp + fn).alias("s1"), (tn + fp).alias("s0"), n.alias("n"))
    f1 = _ratio0(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    f0 = _ratio0(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    m = m.select("*", f1.alias("f1"), f0.alias("f0"))
    w0, w1 = _ratio0(F.col("s0"), F.col("n")), _ratio0(F.col("s1"), F.col("n"))
    def row(name, precision, recall, f1_score, support):
        return F.struct(F.lit(name).alias("class_name"), precision.alias("precision"),
                        recall.alias("recall"), f1_score.alias("f1"), support.alias("support"))

    p0_, p1_, r0_, r1_, f0_, f1_ = (F.col(x) for x in ("p0", "p1", "r0", "r1", "f0", "f1"))
    rows = m.select(F.array(
        row("0", p0_, r0_, f0_, F.col("s0")),
        row("1", p1_, r1_, f1_, F.col("s1")),
        row("macro avg", (p0_ + p1_) / 2, (r0_ + r1_) / 2, (f0_ + f1_) / 2, F.col("n")),
        row("weighted avg", w0 * p0_ + w1 * p1_, w0 * r0_ + w1 * r1_, w0 * f0_ + w1 * f1_, F.col("n")),
    ).alias("r"))
    return rows.select(F.inline("r")).select(
        "class_name", "precision", "recall", "f1", F.col("support").cast("long"))


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(TPR + TNR) / 2 from 0/1 predictions; null when a class is absent."""
    c = _cells(df, label, prediction)
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp"))
    return c.select(((tpr + tnr) / 2).alias("hard_auc"))


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positive and negative rows per distinct non-null score."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score",
              drop_intermediate: bool = False) -> DataFrame:
    """ROC points: the origin (step 0), then one point per distinct score
    in descending order with rates of rows scoring at or above it."""
    counts = score_counts(df, label, score).withColumn("__one", F.lit(1))
    ranked = running_sums(counts, "score", ["pos", "neg", "__one"], descending=True)
    totals = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = int(totals["P"] or 0), int(totals["N"] or 0)
    pts = ranked.select(
        F.col("cum___one").cast("int").alias("step"),
        F.col("score").alias("threshold"),
        (F.try_divide(F.col("cum_neg").cast("double"), F.lit(N)) if N else F.lit(None).cast("double"))
        .alias("fpr"),
        (F.try_divide(F.col("cum_pos").cast("double"), F.lit(P)) if P else F.lit(None).cast("double"))
        .alias("tpr"))
    origin = df.sparkSession.createDataFrame(
        [(0, None, 0.0, 0.0)], "step int, threshold double, fpr double, tpr double")
    curve = origin.unionByName(pts)
    if drop_intermediate:
        curve = _drop_collinear(curve)
    return curve


def _drop_collinear(curve: DataFrame) -> DataFrame:
    # Steps are consecutive integers, so neighbours are found by a self-join
    # on step +/- 1 instead of a global window.
    prev = curve.select((F.col("step") + 1).alias("step"), F.col("fpr").alias("pf"), F.col("tpr").alias("pt"))
    nxt = curve.select((F.col("step") - 1).alias("step"), F.col("fpr").alias("nf"), F.col("tpr").alias("nt"))
    j = curve.join(prev, "step", "left").join(nxt, "step", "left")
    second_diff_zero = ((F.col("fpr") - F.col("pf")) * (F.col("nt") - F.col("tpr"))
                        == (F.col("tpr") - F.col("pt")) * (F.col("nf") - F.col("fpr")))
    keep = F.col("pf").isNull() | F.col("nf").isNull() | ~second_diff_zero
    return j.where(keep).select("step", "threshold", "fpr", "tpr")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half.

    Sum over distinct scores of neg * (positives scoring higher + pos / 2),
    divided by P * N.
    """
    counts = score_counts(df, label, score)
    cum = running_sums(counts, "score", ["pos"], descending=True, inclusive=False)
    agg = cum.agg(F.sum(F.col("neg").cast("double") * (F.col("cum_pos") + F.col("pos") / 2.0)).alias("s"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.try_divide(F.col("s"), F.col("P").cast("double") * F.col("N")).alias("auc"))


def prediction_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts between the minimum and maximum; the maximum is in
    the last bin and empty bins are listed with n = 0."""
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull())
    r = vals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    lo, hi = float(r["lo"]), float(r["hi"])
    w = (hi - lo) / bins
    x = F.col(col)
    b = F.lit(1)
    if w > 0:
        for i in range(1, bins):
            b = b + F.when(x >= F.lit(lo + i * w), 1).otherwise(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.createDataFrame([(i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins + 1)],
                                  "bin int, lower double, upper double")
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))
