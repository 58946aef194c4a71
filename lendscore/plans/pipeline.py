"""The monthly production run and the whole train-and-decide flow.

Monthly run for one ``as_of`` date, with a saved model:

    customer_features --score--> scores ---------+
    deposit_balances --proxy income--> income ---+--> limits --> summaries

Scores, income and limits are written as ``as_of`` run tables (a rerun
replaces that date only); the summaries are computed from the written
limits table, so the model is applied once per run.  The policy matrix is a
replaceable table (``policy_path``) and is broadcast only after its row
count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore import config
from lendscore.functions import risk_tier
from lendscore.operators import limits as LM
from lendscore.operators.income import proxy_income
from lendscore.plans.modeling import default_model_dir, load_default_model, train_default_model
from lendscore.session import default_output_root
from lendscore.sources import read_table
from lendscore.sources.tables import read_run_table, write_run_table

RUN_COLUMNS = ["ACCOUNT_NUM", "ID_NUMBER", "default_prob", "predicted_status", "risk_category", "est_salary",
               "salary_band", "risk_band", "multiplier", "credit_limit", "decision"]


def run_limits(spark: SparkSession, tables_dir: str, model, as_of, output_root: str,
               policy: DataFrame | None = None, customers: DataFrame | None = None) -> DataFrame:
    """Score, estimate income, set limits and write every run output."""
    customers = customers if customers is not None else read_table(spark, tables_dir, "customer_features")
    scores = model.score(customers).withColumn("risk_category", risk_tier("default_prob"))
    write_run_table(scores, output_root, "scores", as_of)
    scores = read_run_table(spark, output_root, "scores", as_of)

    income = proxy_income(read_table(spark, tables_dir, "deposit_balances"), as_of)
    write_run_table(income, output_root, "proxy_income", as_of)
    income = read_run_table(spark, output_root, "proxy_income", as_of)

    limits = LM.determine_limits(scores.drop("risk_category"), income, policy, extra=("predicted_status",))
    write_run_table(limits.select(*RUN_COLUMNS), output_root, "limits", as_of)
    limits = read_run_table(spark, output_root, "limits", as_of)

    write_run_table(LM.risk_summary(limits), output_root, "risk_distribution", as_of)
    write_run_table(LM.decision_summary(limits), output_root, "decision_summary", as_of)
    write_run_table(LM.exposure_by_band(limits), output_root, "exposure_by_band", as_of)
    return limits.select(*RUN_COLUMNS)


def _policy(spark: SparkSession, policy_path: str | None) -> DataFrame | None:
    return spark.read.parquet(policy_path) if policy_path else None


def monthly_limit_run(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                      model_dir: str | None = None, output_root: str | None = None,
                      policy_path: str | None = None) -> DataFrame:
    """Monthly run with the saved model (an error says so when none is saved)."""
    model = load_default_model(spark, tables_dir, model_dir)
    return run_limits(spark, tables_dir, model, as_of, output_root or default_output_root(spark, tables_dir),
                      _policy(spark, policy_path))


def train_and_decide(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                     model_dir: str | None = None, output_root: str | None = None,
                     policy_path: str | None = None) -> DataFrame:
    """Train and save the production model, then run the month with it."""
    from lendscore.operators.models import ScoringModel
    root = output_root or default_output_root(spark, tables_dir)
    path = model_dir or default_model_dir(spark, tables_dir)
    train_default_model(spark, tables_dir, model_dir=path, output_root=root, as_of=as_of)
    model = ScoringModel.load(spark, path)
    return run_limits(spark, tables_dir, model, as_of, root, _policy(spark, policy_path))
