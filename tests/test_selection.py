"""Pearson filter, elimination and the logit summary against NumPy."""

from __future__ import annotations

import math

import numpy as np

from lendscore.operators import selection as S
from lendscore.operators.stats import normal_two_sided_p, t_two_sided_p


def _planted(spark, n=800, seed=0):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    noise = rng.normal(size=n)
    logits = 1.5 * x1 - 1.0 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(int(a), float(b), float(c), float(d), 3.0) for a, b, c, d in zip(y, x1, x2, noise)]
    return spark.createDataFrame(rows, "label int, x1 double, x2 double, noise double, flat double"), (y, x1, x2, noise)


def test_t_tail_values():
    assert abs(t_two_sided_p(2.0, 10) - 0.07338803477) < 1e-9
    assert abs(t_two_sided_p(-3.0, 673) - 0.0027994) < 1e-6
    assert abs(normal_two_sided_p(1.959964) - 0.05) < 1e-6


def test_pearson_matches_numpy(spark):
    df, (y, x1, x2, noise) = _planted(spark)
    rows = {r["feature"]: r for r in S.pearson_filter(df, ["x1", "x2", "noise", "flat"]).collect()}
    for name, x in (("x1", x1), ("x2", x2), ("noise", noise)):
        r = np.corrcoef(x, y)[0, 1]
        assert abs(rows[name]["r"] - r) < 1e-9
        t = r * math.sqrt((len(y) - 2) / (1 - r * r))
        assert abs(rows[name]["t"] - t) < 1e-6
    assert rows["x1"]["kept"] and rows["x2"]["kept"]
    assert rows["flat"]["r"] is None and rows["flat"]["kept"] is False


def test_pearson_scale_invariant(spark):
    df, _ = _planted(spark)
    a = S.pearson_filter(df, ["x1"]).collect()[0]
    b = S.pearson_filter(df.selectExpr("label", "x1 * 1000 + 7 as x1"), ["x1"]).collect()[0]
    assert abs(a["r"] - b["r"]) < 1e-9 and a["kept"] == b["kept"]


def _newton_logit(X, y, iters=50):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        hess = X.T @ (X * w[:, None])
        beta = beta + np.linalg.solve(hess, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ beta))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(cov)), ll


def test_logit_summary_matches_newton(spark):
    df, (y, x1, x2, noise) = _planted(spark)
    rows = {r["predictor"]: r for r in S.logit_summary(df, ["x1", "x2", "noise"]).collect()}
    beta, se, ll = _newton_logit(np.column_stack([x1, x2, noise]), y)
    for i, name in enumerate(["x1", "x2", "noise"]):
        r = rows[name]
        assert abs(r["coef"] - beta[i]) < 1e-6
        assert abs(r["std_err"] - se[i]) < 1e-6
        assert abs(r["ci_low"] - (beta[i] - 1.959964 * se[i])) < 1e-5
        assert abs(r["z"] - beta[i] / se[i]) < 1e-4
        assert r["n_obs"] == 800 and abs(r["log_likelihood"] - ll) < 1e-6


def test_rfe_laws_and_planted_order(spark):
    df, _ = _planted(spark)
    out = {r["feature"]: r for r in S.rfe(df, ["x1", "x2", "noise", "flat"], n_keep=2).collect()}
    kept = {f for f, r in out.items() if r["support"]}
    assert kept == {"x1", "x2"}
    assert sorted(r["ranking"] for r in out.values() if not r["support"]) == [2, 3]
    assert all(r["ranking"] == 1 for r in out.values() if r["support"])


def test_elimination_passes_have_a_task_per_core_at_most(spark, monkeypatch):
    df, _ = _planted(spark)
    parts, fit = [], S._fit_logistic
    monkeypatch.setattr(S, "_fit_logistic", lambda data, *rest: parts.append(data.rdd.getNumPartitions()) or fit(data, *rest))
    S.rfe(df.repartition(24), ["x1", "x2"], n_keep=1)
    assert len(parts) == 2 and max(parts) <= spark.sparkContext.defaultParallelism


def test_size_sweep_one_best(spark):
    df, _ = _planted(spark)
    train, test = df.limit(600), df.subtract(df.limit(600))
    out = S.rfe_size_sweep(train, test, ["x1", "x2", "noise"]).collect()
    assert [r["n_features"] for r in sorted(out, key=lambda r: r["n_features"])] == [1, 2, 3]
    assert sum(1 for r in out if r["best"]) == 1
