"""The whole flow on the smallest tables: laws of the limit run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscore.operators import limits as LM
from lendscore.operators.income import proxy_income
from lendscore.plans import modeling, pipeline
from lendscore.session import scratch_path
from lendscore.sources import read_table
from lendscore.sources.tables import read_run_table


@pytest.fixture(scope="module")
def run(spark, tiny):
    out = scratch_path(spark, "run")
    model_dir = scratch_path(spark, "model")
    limits = pipeline.train_and_decide(spark, tiny, model_dir=model_dir, output_root=out)
    return out, model_dir, limits


def test_train_and_decide_laws(spark, tiny, run):
    out, _, limits = run
    customers = read_table(spark, tiny, "customer_features")
    rows = limits.collect()
    assert len(rows) == customers.count()
    assert all(r["predicted_status"] == (1 if r["default_prob"] > 0.5 else 0) for r in rows)
    s = read_run_table(spark, out, "decision_summary", "2019-02-15").collect()[0]
    assert s["accepted"] + s["rejected"] == s["total"] == len(rows)
    tiers = read_run_table(spark, out, "risk_distribution", "2019-02-15").collect()
    assert len(tiers) == 5 and sum(t["total_customers"] for t in tiers) == len(rows)


def test_limits_follow_policy_given_probability(spark, tiny, run):
    _, _, limits = run
    income = proxy_income(read_table(spark, tiny, "deposit_balances"), "2019-02-15")
    again = LM.determine_limits(limits.select("ACCOUNT_NUM", "ID_NUMBER", "default_prob"), income)
    cols = ["ACCOUNT_NUM", "default_prob", "risk_category", "est_salary", "salary_band", "risk_band",
            "multiplier", "credit_limit", "decision"]
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == \
        sorted(map(tuple, limits.select(*cols).collect()), key=str)


def test_monthly_run_reuses_saved_model_and_replaces_outputs(spark, tiny, run):
    out, model_dir, limits = run
    first = sorted(map(tuple, limits.collect()), key=str)
    again = pipeline.monthly_limit_run(spark, tiny, model_dir=model_dir, output_root=out)
    assert sorted(map(tuple, again.collect()), key=str) == first
    written = read_run_table(spark, out, "limits", "2019-02-15")
    assert written.count() == len(first)


def test_score_customer_base_loads_saved_model(spark, tiny, run):
    out, model_dir, _ = run
    scores = modeling.score_customer_base(spark, tiny, model_dir=model_dir, output_root=out)
    assert scores.count() == read_table(spark, tiny, "customer_features").count()
    assert scores.where((F.col("default_prob") < 0) | (F.col("default_prob") > 1)).count() == 0
