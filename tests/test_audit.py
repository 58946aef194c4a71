"""Laws of the audits that need a saved model, and quarantined rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators.models import ModelSettings, ScoringModel, fit_model
from lendscore.operators.prepare import fit_feature_state
from lendscore.plans import audit, pipeline
from lendscore.plans.modeling import examples
from lendscore.sources.tables import read_run_table


@pytest.fixture(scope="module")
def model_dir(spark, small, tmp_path_factory):
    """A logistic model of a few steps; the laws hold for any model."""
    rows = examples(spark, small).where("split = 'train'")
    state = fit_feature_state(rows)
    prepared = state.transform(rows, keep=["label"])
    folder = str(tmp_path_factory.mktemp("model"))
    ScoringModel("logistic", state, fit_model("logistic_balanced", prepared, state.columns, ModelSettings(max_iter=10))).save(folder)
    return folder


def test_explained_decisions(spark, small, model_dir, tmp_path):
    run = pipeline.monthly_limit_run(spark, small, model_dir=model_dir, output_root=str(tmp_path)).collect()
    decided = {r["ACCOUNT_NUM"]: r for r in run}
    rows = audit.explain_decisions(spark, small, model_dir=model_dir).collect()
    assert len(rows) == len(decided)
    for r in rows:
        limit = decided[r["ACCOUNT_NUM"]]
        assert r["decision"] == limit["decision"] and (r["reason"] is None) == (r["decision"] == "accept")
        if r["decision"] == "reject":
            want = ("no income" if limit["est_salary"] is None else "low income" if limit["salary_band"] in (None, "<=20")
                    else "no risk band" if limit["risk_band"] is None else "high risk")
            assert r["reason"] == want
        effects = r["main_effects"]
        assert len(effects) == len(r["main_predictors"]) <= 3 and effects == sorted(effects, reverse=True)
        assert all(0 < e <= 1 for e in effects)

    # One account by hand: each listed predictor set to its typical value.
    customers = spark.read.parquet(f"{small}/customer_features.parquet").dropDuplicates(["ACCOUNT_NUM"])
    row = next(r for r in rows if len(r["main_predictors"]) == 3)
    model = ScoringModel.load(spark, model_dir)
    one = customers.where(F.col("ACCOUNT_NUM") == row["ACCOUNT_NUM"])
    for name, effect in zip(row["main_predictors"], row["main_effects"]):
        if name in config.CATEGORICAL_PREDICTORS:
            seen = Counter(r[0] for r in customers.select(name).collect() if r[0] is not None)
            usual = min(seen, key=lambda v: (-seen[v], v))
            assert one.first()[name] != usual
        else:
            usual = customers.agg(F.avg(F.coalesce(F.col(name), F.lit(0)))).first()[0]
        changed = model.score(one.withColumn(name, F.lit(usual))).first()["default_prob"]
        assert effect == pytest.approx(row["default_prob"] - changed, abs=1e-9)


def test_group_rates_add_up(spark, small, model_dir, tmp_path):
    run = pipeline.monthly_limit_run(spark, small, model_dir=model_dir, output_root=str(tmp_path))
    accounts, accepted = run.count(), run.where("decision = 'accept'").count()
    n_test = examples(spark, small).where("split = 'test'").count()
    groups = defaultdict(list)
    for r in audit.audit_fair_lending(spark, small, model_dir=model_dir).collect():
        groups[r["attribute"]].append(r)
    assert set(groups) == set(audit.AUDITED)
    for rows in groups.values():
        assert sum(r["accounts"] for r in rows) == accounts
        assert sum(r["accepted"] for r in rows) == accepted
        assert sum(r["test_accounts"] for r in rows) == n_test
        largest = min(rows, key=lambda r: (-r["accounts"], r["group_value"]))
        assert largest["acceptance_ratio"] == 1
        for r in rows:
            assert r["acceptance_ratio"] == pytest.approx(r["acceptance_rate"] / largest["acceptance_rate"])
    assert {r["group_value"] for r in groups["gender"]} <= {"M", "F", "unknown"}
    assert all(r["group_value"] == "unknown" or int(r["group_value"]) % 10 == 0 for r in groups["nowAge"])


def test_quarantine_holds_the_affected_rows(spark, odd, tmp_path):
    summary = audit.reconcile_run_inputs(spark, odd, output_root=str(tmp_path)).collect()
    assert len(summary) == 8
    for source in ("card_portfolio", "customer_features", "deposit_balances"):
        kept = read_run_table(spark, str(tmp_path), f"quarantine_{source}", config.DEFAULT_AS_OF)
        listed = Counter(i for r in kept.select("issues").collect() for i in r["issues"])
        assert {r["issue"]: r["affected"] for r in summary if r["source"] == source and r["affected"]} == listed
        given = spark.read.parquet(f"{odd}/{source}.parquet")
        assert kept.drop("issues").exceptAll(given).isEmpty()
