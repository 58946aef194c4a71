"""Laws of the monthly comparisons, policies as data, and permutation importance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators import monitoring as M
from lendscore.operators.importance import permutation_importance, random_ring
from lendscore.operators.limits import determine_limits
from lendscore.operators.models import ModelSettings, ScoringModel, fit_model
from lendscore.operators.policy import CURRENT_POLICY, LimitPolicy
from lendscore.operators.prepare import fit_feature_state
from lendscore.plans import monitoring
from lendscore.plans.modeling import examples, load_default_model, train_default_model

PREVIOUS, CURRENT = dt.date(2019, 1, 15), dt.date(2019, 2, 15)
SWAPPED = {"new": "withdrawn", "withdrawn": "new", "increased": "decreased", "decreased": "increased", "unchanged": "unchanged"}


def test_policy_equals_the_limit_table(spark):
    """Every pair of bands, their edges and missing values."""
    incomes = [None, -5.0, 0.0, *(e + d for e in range(10_000, 120_000, 10_000) for d in (0.0, 0.5))]
    probs = [None, float("nan"), 0.0, 0.3, 0.6, 0.61, 0.8, 0.95, 1.0]
    rows = [(f"{i}-{j}", "p", p, s) for i, s in enumerate(incomes) for j, p in enumerate(probs)]
    df = spark.createDataFrame(rows, "ACCOUNT_NUM string, ID_NUMBER string, default_prob double, est_salary double")
    want = determine_limits(df.drop("est_salary"), df.select("ACCOUNT_NUM", "est_salary")).select("ACCOUNT_NUM", "credit_limit")
    got = df.select("ACCOUNT_NUM", CURRENT_POLICY.credit_limit("est_salary", "default_prob").alias("credit_limit"))
    assert dict(got.collect()) == dict(want.collect())


def test_policy_is_kept_as_json_and_checked():
    stricter = replace(CURRENT_POLICY, risk_edges=(0.0, 0.5, 0.75, 1.0))
    assert LimitPolicy.from_json(stricter.to_json()) == stricter
    with pytest.raises(ValueError):
        replace(CURRENT_POLICY, risk_labels=("Low", "High"))


def test_limit_changes_by_hand(spark):
    schema = "ACCOUNT_NUM string, credit_limit double"
    before = spark.createDataFrame([("same", 5.0), ("up", 5.0), ("down", 9.0), ("lost", 3.0), ("none", None), ("close", 7.0),
                                    ("gone", 4.0), ("idle", 0.0)], schema)
    now = spark.createDataFrame([("same", 5.0), ("up", 8.0), ("down", 2.0), ("lost", None), ("none", 0.0), ("close", 7.009),
                                 ("joined", 6.0), ("idle", 1.0)], schema)
    got = {r["ACCOUNT_NUM"]: (r["limit_change"], r["change"]) for r in M.limit_changes(before, now).collect()}
    assert got == {"same": (0, "unchanged"), "up": (3, "increased"), "down": (-7, "decreased"), "lost": (-3, "withdrawn"),
                   "none": (0, "unchanged"), "close": (0, "unchanged"), "gone": (-4, "withdrawn"), "joined": (6, "new"),
                   "idle": (1, "new")}


def test_exchanging_runs_negates_changes(spark, tiny):
    there = {r["ACCOUNT_NUM"]: r for r in monitoring.limit_changes(spark, tiny, PREVIOUS, CURRENT).collect()}
    back = {r["ACCOUNT_NUM"]: r for r in monitoring.limit_changes(spark, tiny, CURRENT, PREVIOUS).collect()}
    assert there.keys() == back.keys() and len(set(r["change"] for r in there.values())) > 2
    for account, r in there.items():
        other = back[account]
        assert (r["limit_change"], r["change"]) == (-other["limit_change"], SWAPPED[other["change"]])
        assert (r["previous_limit"], r["current_limit"]) == (other["current_limit"], other["previous_limit"])


def test_stability_laws(spark, tiny):
    def psi(*runs):
        rows = monitoring.score_stability(spark, tiny, *runs).collect()
        assert Counter(r["measure"] for r in rows) == {"tier": 5, "score": 10}
        return {r["measure"]: r["psi"] for r in rows}

    there, back = psi(PREVIOUS, CURRENT), psi(CURRENT, PREVIOUS)
    assert there["score"] > 0 and all(math.isclose(there[m], back[m]) for m in there)
    assert psi(CURRENT, CURRENT) == {"tier": 0, "score": 0}
    assert psi(dt.date(2001, 1, 1), CURRENT) == {"tier": None, "score": None}


def test_stability_edges_and_empty_bins(spark):
    rows = [(True, p) for p in (0.0, 0.1, 0.1000001, 1.0, None, float("nan"))] + [(False, p) for p in (0.2, 0.9, 0.95)]
    df = spark.createDataFrame(rows, "base boolean, default_prob double")
    out = {(r["measure"], r["bin"]): r for r in M.score_stability(df, F.col("base"), ~F.col("base")).collect()}
    assert [out["score", b]["base_count"] for b in M.SCORE_BINS] == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [out["score", b]["current_count"] for b in M.SCORE_BINS] == [0, 1, 0, 0, 0, 0, 0, 0, 1, 1]
    assert out["score", "0.1"]["contribution"] == pytest.approx((0.0001 - 0.5) * math.log(0.0001 / 0.5))
    assert out["score", "0.5"]["contribution"] == 0


def test_equal_policies_change_nothing(spark, tiny):
    same = monitoring.compare_limit_policies(spark, tiny, proposed=CURRENT_POLICY).collect()
    for r in same:
        assert (r["current_offers"], r["current_total"], 0, 0) == (r["proposed_offers"], r["proposed_total"], r["raised"], r["lowered"])
    stricter = monitoring.compare_limit_policies(spark, tiny).collect()
    assert sum(r["accounts"] for r in stricter) == sum(r["accounts"] for r in same)
    assert sum(r["raised"] for r in stricter) == 0 < sum(r["lowered"] for r in stricter)


def test_backtest_lists_all_cells(spark, tiny):
    rows = monitoring.backtest_limit_policy(spark, tiny).collect()
    assert len({(r["salary_band"], r["risk_band"]) for r in rows}) == len(rows) == 27
    assert all(r["loss_share"] is None or 0 <= r["loss_share"] <= 1 for r in rows)
    doubled = replace(CURRENT_POLICY, multipliers=tuple((b, tuple(2 * m for m in row)) for b, row in CURRENT_POLICY.multipliers))
    twice = {(r["salary_band"], r["risk_band"]): r for r in monitoring.backtest_limit_policy(spark, tiny, policy=doubled).collect()}
    assert all(twice[r["salary_band"], r["risk_band"]]["total_limit"] == pytest.approx(2 * r["total_limit"]) for r in rows)


@pytest.fixture(scope="module")
def quick_model(spark, small):
    """A logistic model of a few steps; the laws hold for any model."""
    rows = examples(spark, small)
    state = fit_feature_state(rows)
    prepared = state.transform(rows, keep=["label"])
    return ScoringModel("logistic", state, fit_model("logistic", prepared, state.columns, ModelSettings(max_iter=10)))


@pytest.mark.parametrize("n,block_rows", [(1, 50), (3, 50), (40, 7), (501, 50)])
def test_ring_uses_every_value_once(spark, n, block_rows):
    reach = 5
    rows = spark.createDataFrame([([float(i // 2)],) for i in range(n)], "values array<double>")
    ring, counted = random_ring(rows, reach, seed=3, block_rows=block_rows)
    found = ring.collect()
    assert counted == n and sum(r["own"] for r in found) == n
    at = {r["place"]: r["values"] for r in found if r["own"]}
    assert sorted(at) == list(range(n)) and sorted(at.values()) == sorted([float(i // 2)] for i in range(n))
    for block in {r["block"] for r in found}:
        places = {r["place"]: r["values"] for r in found if r["block"] == block}
        own = max(r["place"] for r in found if r["block"] == block and r["own"])
        for step in range(1, min(reach, n - 1) + 1):
            assert places[own + step] == at[(own + step) % n]


def test_importance_laws(spark, small, quick_model):
    customers = spark.read.parquet(f"{small}/customer_features.parquet").withColumn("NO_OF_LOANS", F.lit(2))
    got = permutation_importance(quick_model, customers, seed=1, block_rows=300).collect()
    assert sorted(r["importance_rank"] for r in got) == list(range(1, 33))
    assert {r["predictor"] for r in got} == {*config.CATEGORICAL_PREDICTORS, *config.NUMERIC_PREDICTORS}
    assert [(-r["importance"], r["predictor"]) for r in sorted(got, key=lambda r: r["importance_rank"])] == sorted(
        (-r["importance"], r["predictor"]) for r in got)
    by_name = {r["predictor"]: r["importance"] for r in got}
    assert by_name["NO_OF_LOANS"] == 0 < max(by_name.values()) <= 1
    again = permutation_importance(quick_model, customers.repartition(7), seed=1, block_rows=300).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    other = permutation_importance(quick_model, customers, seed=2).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, got))


def test_importance_is_close_to_a_plain_shuffle(spark, small, quick_model):
    """One predictor's values dealt out anew in pandas."""
    customers = spark.read.parquet(f"{small}/customer_features.parquet")
    got = {r["predictor"]: r["importance"] for r in permutation_importance(quick_model, customers).collect()}
    table = customers.toPandas()
    before = quick_model.score(customers, keep=["ACCOUNT_NUM"]).toPandas()["default_prob"]
    for name in sorted(got, key=got.get)[-2:] + ["gender"]:
        shuffled = table.copy()
        shuffled[name] = table[name].sample(frac=1, random_state=5).to_numpy()
        after = quick_model.score(spark.createDataFrame(shuffled, customers.schema), keep=["ACCOUNT_NUM"]).toPandas()["default_prob"]
        assert got[name] == pytest.approx((after - before).abs().mean(), rel=0.2, abs=1e-4)


def test_calibration_covers_the_test_rows(spark, small, tmp_path):
    model_dir = str(tmp_path / "model")
    metrics = dict(train_default_model(spark, small, model_dir=model_dir, output_root=str(tmp_path / "out"),
                                       settings=ModelSettings(mlp_max_iter=20)).collect())
    rows = monitoring.tier_calibration(spark, small, model_dir).collect()
    assert [r["tier_order"] for r in sorted(rows, key=lambda r: r["tier_order"])] == [1, 2, 3, 4, 5]
    assert sum(r["accounts"] for r in rows) == metrics["n_test"]
    test = examples(spark, small).where("split = 'test'")
    assert sum(r["defaulters"] for r in rows) == test.where("label = 1").count()
    edges = dict(zip(config.RISK_TIER_LABELS, zip([-1, 0.2, 0.4, 0.6, 0.8], [0.2, 0.4, 0.6, 0.8, 1.0])))
    for r in rows:
        if r["accounts"]:
            low, high = edges[r["risk_category"]]
            assert low < r["mean_default_prob"] <= high + 1e-12
            assert r["gap"] == pytest.approx(r["mean_default_prob"] - r["defaulters"] / r["accounts"])
        else:
            assert r["gap"] is r["observed_default_rate"] is None
    assert load_default_model(spark, small, model_dir).kind == "mlp"
