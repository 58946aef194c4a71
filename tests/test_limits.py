"""Bands, policy multipliers, limits and summaries on hand-built rows."""

from __future__ import annotations

import math

import pytest

from lendscore.functions import risk_band, risk_tier, salary_band, salary_bracket
from lendscore.operators import limits as LM

# probability, income, tier, salary band, risk band, multiplier, limit, decision
GOLDEN = [
    (0.1, 80000.0, "Very Low Risk", ">70>80", "Low-Medium", 3.0, 240000.0, "accept"),
    (0.2, 80001.0, "Very Low Risk", ">80>90", "Low-Medium", 4.0, 320004.0, "accept"),
    (0.6, 50000.0, "Medium Risk", ">40>50", "Low-Medium", 2.0, 100000.0, "accept"),
    (0.8, 30000.0, "High Risk", ">20>30", "High", 0.5, 15000.0, "accept"),
    (0.81, 40000.0, "Very High Risk", ">30>40", "Very High", 0.0, 0.0, "reject"),
    (1.0, 100001.0, "Very High Risk", ">100", "Very High", 0.5, 50000.5, "accept"),
    (0.4, 100000.0, "Low Risk", ">90>100", "Low-Medium", 4.0, 400000.0, "accept"),
    (0.0, 90000.0, "Very Low Risk", ">80>90", None, None, None, "reject"),
    (0.3, 20000.0, "Low Risk", "<=20", "Low-Medium", None, None, "reject"),
    (0.3, -1.0, "Low Risk", None, "Low-Medium", None, None, "reject"),
    (0.3, None, "Low Risk", None, "Low-Medium", None, None, "reject"),
]


@pytest.fixture()
def golden_limits(spark):
    scored = spark.createDataFrame(
        [(f"A{i:013d}", f"{i:013d}", p) for i, (p, *_rest) in enumerate(GOLDEN)],
        "ACCOUNT_NUM string, ID_NUMBER string, default_prob double")
    income = spark.createDataFrame(
        [(f"A{i:013d}", inc) for i, (_, inc, *_rest) in enumerate(GOLDEN) if inc is not None],
        "ACCOUNT_NUM string, est_salary double")
    return LM.determine_limits(scored, income)


def test_golden_limits(golden_limits):
    rows = {r["ACCOUNT_NUM"]: r for r in golden_limits.collect()}
    assert len(rows) == len(GOLDEN)
    for i, (p, inc, tier, sb, rb, mult, limit, decision) in enumerate(GOLDEN):
        r = rows[f"A{i:013d}"]
        assert r["risk_category"] == tier
        assert r["salary_band"] == sb
        assert r["risk_band"] == rb
        assert r["multiplier"] == mult
        if limit is None:
            assert r["credit_limit"] is None
        else:
            assert math.isclose(r["credit_limit"], limit)
        assert r["decision"] == decision


def test_decision_summary_law(golden_limits):
    s = LM.decision_summary(golden_limits).collect()[0]
    assert s["accepted"] == 6 and s["rejected"] == 5 and s["total"] == 11
    assert s["accepted"] + s["rejected"] == s["total"]
    assert s["acceptance_rate_pct"] == 54.5


def test_every_row_kept_with_duplicate_accounts(spark):
    # Copies of one scored account each keep their own row.
    scored = spark.createDataFrame([("A1", "1", 0.3)] * 3 + [("A2", "2", 0.9)],
                                   "ACCOUNT_NUM string, ID_NUMBER string, default_prob double")
    income = spark.createDataFrame([("A1", 55000.0)], "ACCOUNT_NUM string, est_salary double")
    out = LM.determine_limits(scored, income).collect()
    assert len(out) == 4
    assert sorted(r["credit_limit"] for r in out if r["ACCOUNT_NUM"] == "A1") == [110000.0] * 3


def test_replaceable_policy(spark):
    scored = spark.createDataFrame([("A1", "1", 0.3)], "ACCOUNT_NUM string, ID_NUMBER string, default_prob double")
    income = spark.createDataFrame([("A1", 55000.0)], "ACCOUNT_NUM string, est_salary double")
    policy = spark.createDataFrame([(">50>60", "Low-Medium", 7.0)], LM.POLICY_SCHEMA)
    r = LM.determine_limits(scored, income, policy).collect()[0]
    assert r["multiplier"] == 7.0 and r["credit_limit"] == 385000.0


def test_policy_matrix_shape(spark):
    pol = LM.policy_matrix(spark)
    assert pol.count() == 27
    assert pol.select("salary_band", "risk_band").distinct().count() == 27


def test_risk_summary_lists_empty_tiers(spark):
    scored = spark.createDataFrame([(0.1,), (0.15,), (0.9,)], "default_prob double")
    rows = {r["risk_category"]: r for r in LM.risk_summary(scored).collect()}
    assert len(rows) == 5
    assert rows["Very Low Risk"]["total_customers"] == 2
    assert rows["Very Low Risk"]["pct_of_total"] == "66.67%"
    assert rows["Very High Risk"]["pct_of_total"] == "33.33%"
    assert rows["Medium Risk"]["total_customers"] == 0
    assert rows["Medium Risk"]["avg_default_prob"] is None
    assert rows["Medium Risk"]["pct_of_total"] == "0.00%"


def test_band_edges_right_closed(spark):
    df = spark.createDataFrame([(0.2,), (0.2000001,), (-1.0,), (None,), (50000.0,), (50001.0,), (0.0,)], "v double")
    rows = df.select("v", risk_tier("v").alias("t"), risk_band("v").alias("b"),
                     salary_band("v").alias("s"), salary_bracket("v").alias("k")).collect()
    got = {r["v"]: r for r in rows}
    assert got[0.2]["t"] == "Very Low Risk" and got[0.2000001]["t"] == "Low Risk"
    assert got[-1.0]["t"] is None and got[None]["t"] is None
    assert got[0.0]["b"] is None and got[0.0]["k"] == "<=20"
    assert got[50000.0]["k"] == "46-50" and got[50001.0]["k"] == ">=50"
    assert got[-1.0]["s"] is None


def test_limits_plan_has_broadcast_policy(golden_limits):
    plan = golden_limits._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_nan_is_not_a_band(spark):
    df = spark.createDataFrame([(float("nan"),)], "v double")
    row = df.select(risk_tier("v"), risk_band("v"), salary_band("v")).collect()[0]
    assert tuple(row) == (None, None, None)


def test_exposure_by_band_adds_up(golden_limits):
    rows = LM.exposure_by_band(golden_limits).collect()
    assert sum(r["accounts"] for r in rows) == 11
    assert sum(r["accepted"] for r in rows) == 6
    total = sum(r["total_limit"] for r in rows)
    assert math.isclose(total, 240000 + 320004 + 100000 + 15000 + 50000.5 + 400000)
    nulls = [r for r in rows if r["salary_band"] is None]
    assert nulls and all(r["accepted"] == 0 for r in nulls)
