"""Monthly checks: what changed since the last run, whether scores still hold, and what a policy costs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions.dates import as_date, months_before
from lendscore.operators import labels as L
from lendscore.operators import monitoring as M
from lendscore.operators.importance import permutation_importance
from lendscore.operators.income import proxy_income
from lendscore.operators.policy import CURRENT_POLICY, LimitPolicy
from lendscore.plans.modeling import examples, load_default_model
from lendscore.sources import read_table

PREVIOUS_AS_OF = dt.date(2019, 1, 15)
BACKTEST_AS_OF = dt.date(2018, 10, 15)
#: The three risk bands with edges moved to 0.5 and 0.75.
STRICTER_POLICY = replace(CURRENT_POLICY, risk_edges=(0.0, 0.5, 0.75, 1.0))


def run_with_income(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The kept scores of one run, one row per account, with the income estimated at its date."""
    scores = read_table(spark, tables_dir, "score_runs").where(F.col("as_of") == F.lit(as_date(as_of)))
    income = proxy_income(read_table(spark, tables_dir, "deposit_balances"), as_of)
    return scores.select("ACCOUNT_NUM", "default_prob").dropDuplicates(["ACCOUNT_NUM"]).join(income, "ACCOUNT_NUM", "left")


def limit_changes(spark: SparkSession, tables_dir: str, previous=PREVIOUS_AS_OF, current=config.DEFAULT_AS_OF,
                  policy: LimitPolicy = CURRENT_POLICY) -> DataFrame:
    """Each account's credit limit in two monthly runs, and whether its offer is new, withdrawn or changed."""
    limit = policy.credit_limit("est_salary", "default_prob").alias("credit_limit")
    runs = (run_with_income(spark, tables_dir, d).select("ACCOUNT_NUM", limit) for d in (previous, current))
    return M.limit_changes(*runs)


def score_stability(spark: SparkSession, tables_dir: str, base=PREVIOUS_AS_OF, current=config.DEFAULT_AS_OF) -> DataFrame:
    """Population stability of the default score and of each risk tier between two runs."""
    base, current = as_date(base), as_date(current)
    scores = (read_table(spark, tables_dir, "score_runs").where(F.col("as_of").isin(base, current))
              .dropDuplicates(["as_of", "ACCOUNT_NUM"]))
    return M.score_stability(scores, F.col("as_of") == F.lit(base), F.col("as_of") == F.lit(current))


def compare_limit_policies(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                           current: LimitPolicy = CURRENT_POLICY, proposed: LimitPolicy = STRICTER_POLICY) -> DataFrame:
    """Offers and limits that a proposed policy would give a run's accounts, beside the current ones."""
    return M.compare_policies(run_with_income(spark, tables_dir, as_of), current, proposed)


def tier_calibration(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted beside observed default rates of the held-out persons, with the saved model."""
    test = examples(spark, tables_dir).where(F.col("split") == "test")
    return M.tier_calibration(load_default_model(spark, tables_dir, model_dir).score(test, keep=["label"]))


def feature_importance(spark: SparkSession, tables_dir: str, seed: int = 0, model_dir: str | None = None) -> DataFrame:
    """How much each predictor moves the saved model's default probabilities over the whole customer base."""
    return permutation_importance(load_default_model(spark, tables_dir, model_dir),
                                  read_table(spark, tables_dir, "customer_features"), seed)


def backtest_limit_policy(spark: SparkSession, tables_dir: str, as_of=BACKTEST_AS_OF,
                          policy: LimitPolicy = CURRENT_POLICY) -> DataFrame:
    """The limits of a past run beside the defaults that card holders showed in the months after it."""
    later = read_table(spark, tables_dir, "card_portfolio").where(F.col("portfolio_month") >= F.lit(months_before(as_of, -1)))
    outcomes = L.default_labels(later).select(F.col("cnic").alias("ID_NUMBER"), "defaulter")
    persons = read_table(spark, tables_dir, "customer_features").select("ACCOUNT_NUM", "ID_NUMBER").dropDuplicates(["ACCOUNT_NUM"])
    accounts = run_with_income(spark, tables_dir, as_of).join(persons, "ACCOUNT_NUM").join(outcomes, "ID_NUMBER")
    return M.backtest_policy(accounts, policy)
