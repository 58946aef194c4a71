"""Laws of the modelling jobs on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendscore import config
from lendscore.plans import exploration, modeling, selection


@pytest.fixture(scope="module")
def split(spark, small):
    rows = modeling.examples(spark, small).select("ACCOUNT_NUM", "ID_NUMBER", "label", "split").collect()
    return rows


def test_kmeans_smote_job_balances_training_split(spark, small, split):
    out = modeling.kmeans_smote_oversample(spark, small)
    assert out.columns[:2] == ["ACCOUNT_NUM", "ID_NUMBER"] and out.columns[-3:] == ["label", "synthetic", "cluster"]
    counts = Counter((r["label"], r["synthetic"]) for r in out.select("label", "synthetic").collect())
    train = [r for r in split if r["split"] == "train"]
    assert counts[(0, False)] + counts[(1, False)] == len(train)
    assert counts[(1, False)] + counts[(1, True)] == counts[(0, False)]
    assert out.where("synthetic and (ACCOUNT_NUM is not null or ID_NUMBER is not null)").count() == 0
    assert out.where("cluster is null").count() == 0


def test_candidate_predictions_cover_test_rows_only(spark, small, split):
    pred = modeling.train_logistic(spark, small).collect()
    test = [r for r in split if r["split"] == "test"]
    assert len(pred) == len(test)
    assert Counter(r["ACCOUNT_NUM"] for r in pred) == Counter(r["ACCOUNT_NUM"] for r in test)
    labels = {(r["ACCOUNT_NUM"], r["ID_NUMBER"]): r["label"] for r in test}
    for r in pred:
        assert labels[(r["ACCOUNT_NUM"], r["ID_NUMBER"])] == r["label"]
        assert 0.0 <= r["default_prob"] <= 1.0
        assert r["predicted_status"] == (1 if r["default_prob"] > 0.5 else 0)


def test_hard_vote_follows_votes(spark, small, split):
    out = modeling.hard_vote_ensemble(spark, small).collect()
    assert len(out) == sum(1 for r in split if r["split"] == "test")
    for r in out:
        assert 0 <= r["votes"] <= 3 and r["predicted_status"] == (1 if r["votes"] >= 2 else 0)


def test_folds_and_split_jobs(spark, small):
    folds = modeling.stratified_folds(spark, small).collect()
    for cls in ("Yes", "No"):
        sizes = Counter(r["fold"] for r in folds if r["defaulter"] == cls)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    sides = {}
    for r in modeling.train_test_split(spark, small).collect():
        sides.setdefault(r["ID_NUMBER"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())


def test_class_weights_job(spark, small):
    w = modeling.class_weights(spark, small).collect()
    n = sum(r["n_class"] for r in w)
    assert abs(sum(r["n_class"] * r["weight"] for r in w) - n) < 1e-9


def test_rfe_ranking_job_laws(spark, small):
    out = selection.rfe_ranking(spark, small).collect()
    assert len(out) == 39 and sum(r["support"] for r in out) == 20
    assert all((r["ranking"] == 1) == r["support"] for r in out)
    assert sorted(r["ranking"] for r in out if not r["support"]) == list(range(2, 21))


def test_pearson_job_is_consistent(spark, small):
    out = selection.pearson_feature_filter(spark, small).collect()
    assert len(out) == 39
    names = [r["feature"] for r in out]
    assert names[:28] == config.NUMERIC_PREDICTORS
    for r in out:
        if r["r"] is None:
            assert r["t"] is None and r["p_value"] is None and r["kept"] is False
        else:
            assert r["kept"] == (r["p_value"] <= 0.05)


def test_logit_summary_intervals(spark, small):
    out = exploration.logit_summary(spark, small).collect()
    assert [r["predictor"] for r in out] == config.EXTRACT_PREDICTORS
    for r in out:
        assert r["ci_low"] < r["coef"] < r["ci_high"]
        assert abs((r["ci_high"] - r["ci_low"]) / 2 - 1.959964 * r["std_err"]) < 1e-9
    assert len({r["n_obs"] for r in out}) == 1


def test_smote_job_balances_extract(spark, small):
    out = exploration.smote_oversample(spark, small)
    counts = Counter(r["Defaulter"] for r in out.select("Defaulter").collect())
    assert counts["Yes"] == counts["No"]
    clean = exploration.clean_exploration_extract(spark, small)
    assert out.where(~F.col("synthetic")).count() == clean.count()


def test_fit_workers_bounded(spark):
    n = modeling.fit_workers(spark, 10)
    assert 1 <= n <= 10
    assert modeling.fit_workers(spark, 1) == 1
