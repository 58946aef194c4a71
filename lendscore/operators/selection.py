"""Feature selection and inference.

* ``pearson_filter``: one aggregate computes every feature's sample
  covariance with the label and both deviations; r, t and p are derived on
  the d-row result.
* ``rfe``: recursive elimination with L2 logistic regression; each step is a
  distributed MLlib fit over the cached prepared rows, and only the d
  coefficients return to the driver.
* ``logit_summary``: unpenalised binomial GLM without intercept (IRLS in
  MLlib) with Wald standard errors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.operators.models import assemble
from lendscore.operators.stats import normal_two_sided_p, t_two_sided_p
from lendscore.sources.tables import materialize

Z_975 = 1.959964


def pearson_filter(df: DataFrame, features: Sequence[str], label: str = "label",
                   alpha: float = 0.05) -> DataFrame:
    """(feature, r, t, p_value, kept) for every feature."""
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.stddev_samp(y).alias("sy")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.covar_samp(x, y).alias(f"cov{i}"), F.stddev_samp(x).alias(f"sx{i}")]
    row = df.agg(*aggs).collect()[0]
    n, sy = int(row["n"]), row["sy"]
    out = []
    for i, c in enumerate(features):
        cov, sx = row[f"cov{i}"], row[f"sx{i}"]
        if not sx or not sy or cov is None or n < 3:
            out.append((c, None, None, None, False))
            continue
        r = max(-1.0, min(1.0, cov / (sx * sy)))
        if abs(r) >= 1.0:
            out.append((c, r, math.copysign(math.inf, r), 0.0, True))
            continue
        t = r * math.sqrt((n - 2) / (1.0 - r * r))
        p = t_two_sided_p(t, n - 2)
        out.append((c, r, t, p, p <= alpha))
    return df.sparkSession.createDataFrame(out, "feature string, r double, t double, p_value double, kept boolean")


def _fit_logistic(df: DataFrame, features: Sequence[str], label: str, c: float, n: int):
    from pyspark.ml.classification import LogisticRegression
    data = assemble(df, features).withColumn(label, F.col(label).cast("double"))
    est = LogisticRegression(regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False,
                             fitIntercept=True, maxIter=100, tol=1e-8, labelCol=label)
    return est.fit(data)


def few_partitions(df: DataFrame) -> DataFrame:
    """``df`` in at most one partition per core.

    Elimination passes over the rows thousands of times, and each task of a
    pass reports to the driver.  With a fixed number of tasks these reports
    don't grow with the rows.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def elimination_path(df: DataFrame, features: Sequence[str], label: str = "label", n_keep: int = 1,
                     c: float = 1.0, on_step=None) -> list[str]:
    """Remove the feature with the smallest |coefficient| until ``n_keep``
    remain.  Returns the removed features, first removed first.

    ``on_step(model, remaining)`` is called after each fit (including the
    fit at ``n_keep`` features), so callers can score every subset size
    along the path without refitting.
    """
    data = few_partitions(materialize(df.select(label, *features), "elimination-rows")).cache()
    n = data.count()
    remaining = list(features)
    removed = []
    while True:
        model = _fit_logistic(data, remaining, label, c, n)
        if on_step:
            on_step(model, list(remaining))
        if len(remaining) <= n_keep:
            break
        coefs = [abs(v) for v in model.coefficients.toArray()]
        weakest = min(range(len(remaining)), key=lambda i: (coefs[i], -i))
        removed.append(remaining.pop(weakest))
    data.unpersist()
    return removed


def rfe(df: DataFrame, features: Sequence[str], label: str = "label", n_keep: int = 20,
        c: float = 1.0) -> DataFrame:
    """(feature, support, ranking): kept features rank 1, the last removed 2,
    up to the first removed."""
    n_keep = min(n_keep, len(features))
    removed = elimination_path(df, features, label, n_keep, c)
    ranks = {f: 1 for f in features if f not in removed}
    for pos, f in enumerate(reversed(removed)):
        ranks[f] = pos + 2
    rows = [(f, ranks[f] == 1, ranks[f]) for f in features]
    return df.sparkSession.createDataFrame(rows, "feature string, support boolean, ranking int")


def rfe_size_sweep(train: DataFrame, test: DataFrame, features: Sequence[str], label: str = "label",
                   c: float = 1.0) -> DataFrame:
    """Test accuracy for every subset size along one elimination path.

    The fit at size s on the path uses exactly the s best-ranked features,
    so each size is scored with the path's own model.
    """
    from lendscore.operators.evaluation import accuracy
    scores = {}
    test_c = few_partitions(materialize(test.select(label, *features), "test-rows")).cache()

    def score(model, remaining):
        pred = model.transform(assemble(test_c, remaining)).select(
            F.col(label).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        scores[len(remaining)] = accuracy(pred).collect()[0]["accuracy"]

    elimination_path(train, features, label, 1, c, on_step=score)
    test_c.unpersist()
    sizes = sorted(scores)
    best_value = max(v for v in scores.values() if v is not None)
    best_size = min(s for s in sizes if scores[s] == best_value)
    rows = [(s, float(scores[s]), s == best_size) for s in sizes]
    return train.sparkSession.createDataFrame(rows, "n_features int, test_accuracy double, best boolean")


def logit_summary(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Unpenalised logit without intercept: coefficient, Wald standard error,
    z, two-sided normal p, 95% interval, rows used and log-likelihood."""
    from pyspark.ml.regression import GeneralizedLinearRegression
    data = assemble(df, features).withColumn(label, F.col(label).cast("double"))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", fitIntercept=False, regParam=0.0,
                                      maxIter=100, tol=1e-12, labelCol=label)
    model = glm.fit(data)
    s = model.summary
    coefs = list(model.coefficients.toArray())
    errs = list(s.coefficientStandardErrors)
    p = F.col("prediction")
    y = F.col(label)
    ll_row = model.transform(data).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)).alias("ll")).collect()[0]
    rows = []
    for name, b, se in zip(features, coefs, errs):
        b, se = float(b), float(se)
        z = b / se if se else None
        rows.append((name, float(b), float(se), z, normal_two_sided_p(z) if z is not None else None,
                     float(b - Z_975 * se), float(b + Z_975 * se), int(ll_row["n"]), float(ll_row["ll"])))
    return df.sparkSession.createDataFrame(
        rows, "predictor string, coef double, std_err double, z double, p_value double, ci_low double, "
              "ci_high double, n_obs long, log_likelihood double")
