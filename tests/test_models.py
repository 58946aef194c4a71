"""Candidate models on a planted-signal table; saving and reloading."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from lendscore import config
from lendscore.operators import evaluation as EV
from lendscore.operators.models import ModelSettings, ScoringModel, assemble, fit_model, predict
from lendscore.operators.prepare import fit_feature_state
from lendscore.session import scratch_path

# Few trees and iterations: these tests check the wiring of each learner,
# not the quality of the production settings.
QUICK = ModelSettings(forest_trees=20, forest_depth=8, boosting_trees=10, mlp_max_iter=50)


def _accounts(spark, n=600, seed=1):
    """Customer-extract shaped rows whose default depends on two columns."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        nums = rng.normal(size=len(config.NUMERIC_PREDICTORS))
        logit = 2.0 * nums[0] - 1.5 * nums[3]
        label = int(rng.random() < 1 / (1 + np.exp(-logit)))
        cats = [("Conventional", "IBG")[i % 2], ("C", "S", "R")[i % 3], "OFFICE", ("M", "F")[i % 2]]
        rows.append((f"{i:014d}", f"{i:013d}", *cats, *[float(v) for v in nums], label))
    schema = ", ".join(["ACCOUNT_NUM string", "ID_NUMBER string"]
                       + [f"{c} string" for c in config.CATEGORICAL_PREDICTORS]
                       + [f"{c} double" for c in config.NUMERIC_PREDICTORS] + ["label int"])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def prepared(spark):
    df = _accounts(spark)
    state = fit_feature_state(df)
    data = state.transform(df, keep=["ACCOUNT_NUM", "ID_NUMBER", "label"]).cache()
    return state, data


@pytest.mark.parametrize("kind", ["logistic", "logistic_balanced", "random_forest", "gradient_boosting",
                                  "subsampled_boosting", "mlp"])
def test_candidates_learn_planted_signal(prepared, kind):
    state, data = prepared
    model = fit_model(kind, data, state.columns, QUICK)
    pred = predict(kind, model, data, state.columns, ["label"])
    probs = [r["default_prob"] for r in pred.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = EV.roc_auc(pred.withColumnRenamed("default_prob", "score")).collect()[0]["auc"]
    assert auc > 0.75


def test_boosted_trees_see_only_their_own_columns(spark, prepared):
    state, data = prepared
    model = fit_model("subsampled_boosting", data, state.columns, QUICK)
    slicers, trees = model.stages[0:-1:2], model.stages[1:-1:2]
    assert len(trees) == QUICK.small_boosting_trees
    share = int(0.3 * len(state.columns))
    assert all(len(set(s.getIndices())) == share and t.numFeatures == share for s, t in zip(slicers, trees))
    assert len({tuple(s.getIndices()) for s in slicers}) > 1
    path = scratch_path(spark, "boosting-test")
    ScoringModel("subsampled_boosting", state, model).save(path)
    again = ScoringModel.load(spark, path).model
    before, after = (predict("subsampled_boosting", m, data, state.columns, ["ACCOUNT_NUM"]) for m in (model, again))
    assert sorted(before.collect()) == sorted(after.collect())


def test_forest_grows_in_groves_and_averages_all_trees(spark, prepared):
    state, data = prepared
    model = fit_model("random_forest", data, state.columns, ModelSettings(forest_trees=205, forest_depth=2))
    assert [grove.getNumTrees for grove in model.stages] == [100, 100, 5]
    rows = assemble(data.limit(2), state.columns).select("ACCOUNT_NUM", "features").collect()
    shares = {r["ACCOUNT_NUM"]: [tree.predictProbability(r["features"])[1] for grove in model.stages for tree in grove.trees]
              for r in rows}
    path = scratch_path(spark, "forest-test")
    ScoringModel("random_forest", state, model).save(path)
    again = ScoringModel.load(spark, path).model
    before, after = ({r[0]: r[1] for r in predict("random_forest", m, data, state.columns, ["ACCOUNT_NUM"]).collect()}
                     for m in (model, again))
    assert before == after
    assert all(before[a] == pytest.approx(np.mean(s)) for a, s in shares.items())


def test_forest_sums_up_its_nodes_in_few_partitions(spark, monkeypatch):
    partitions = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, data: partitions.append(data.rdd.getNumPartitions()) or fit(self, data))
    data = spark.range(0, 50_000, 1, 3).selectExpr("cast(id % 7 as double) x", "cast(id % 2 as int) label")
    fit_model("random_forest", data, ["x"], ModelSettings(forest_trees=2, forest_depth=2))
    assert partitions == [1]


def test_linear_svm_gives_labels_only(prepared):
    state, data = prepared
    model = fit_model("linear_svm", data, state.columns, QUICK)
    pred = predict("linear_svm", model, data, state.columns, ["label"]).collect()
    assert all(r["default_prob"] is None and r["predicted_status"] in (0, 1) for r in pred)
    acc = sum(r["predicted_status"] == r["label"] for r in pred) / len(pred)
    assert acc > 0.7


def test_reloaded_model_scores_identically(spark, prepared):
    state, data = prepared
    model = ScoringModel("mlp", state, fit_model("mlp", data, state.columns, QUICK))
    path = scratch_path(spark, "model-test")
    model.save(path)
    again = ScoringModel.load(spark.newSession(), path)
    accounts = _accounts(spark, n=50, seed=9)
    a = {r["ACCOUNT_NUM"]: r["default_prob"] for r in model.score(accounts).collect()}
    b = {r["ACCOUNT_NUM"]: r["default_prob"] for r in again.score(accounts).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-12 * max(1.0, abs(a[k])) for k in a)


def test_scoring_has_no_python_udf(spark, prepared):
    state, data = prepared
    model = ScoringModel("logistic", state, fit_model("logistic", data, state.columns, QUICK))
    plan = model.score(_accounts(spark, n=10))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_score_of_row_independent_of_batch(spark, prepared):
    state, data = prepared
    model = ScoringModel("logistic", state, fit_model("logistic", data, state.columns, QUICK))
    accounts = _accounts(spark, n=40, seed=3)
    whole = {r["ACCOUNT_NUM"]: r["default_prob"] for r in model.score(accounts).collect()}
    one = model.score(accounts.limit(1)).collect()[0]
    assert whole[one["ACCOUNT_NUM"]] == one["default_prob"]
