"""Audits around the monthly run: its inputs, its decisions and their fairness, and how cards age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions import normalize_id
from lendscore.functions.dates import in_trailing_months
from lendscore.functions.ids import valid_national_id
from lendscore.operators import audit as A
from lendscore.operators.income import proxy_income
from lendscore.operators.limits import determine_limits
from lendscore.operators.policy import CURRENT_POLICY
from lendscore.plans.modeling import examples, load_default_model
from lendscore.session import default_output_root
from lendscore.sources import read_table
from lendscore.sources.tables import read_run_table, write_run_table

AUDITED = ("gender", "BankingGroup", "EB_CUS_NATIONALITY", "nowAge")


def aging_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How cards and balances move between aging buckets from month to month."""
    return A.aging_roll_rates(read_table(spark, tables_dir, "card_portfolio"))


def reconcile_run_inputs(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                         output_root: str | None = None) -> DataFrame:
    """Input rows that the monthly run would lose or count twice, counted by source and issue.

    The rows themselves are written to ``quarantine_<source>`` run tables with
    a list of their issues; the inputs stay as they are.
    """
    cards, customers = (read_table(spark, tables_dir, n) for n in ("card_portfolio", "customer_features"))
    deposits = read_table(spark, tables_dir, "deposit_balances")
    recent = deposits.where(in_trailing_months("Month_deposit", as_of, 6))
    holders = customers.select(F.col("ID_NUMBER").alias("__holder")).distinct()
    incomes = proxy_income(deposits, as_of).where("est_salary is not null").select(F.col("ACCOUNT_NUM").alias("__paid"))
    accounts = customers.select(F.col("ACCOUNT_NUM").alias("__account")).distinct()
    months = recent.groupBy(F.col("ACCOUNT_NUM").alias("__a"), F.trunc("Month_deposit", "month").alias("__m")).agg(
        F.count(F.lit(1)).alias("__rows"))
    id_number = F.col("ID_NUMBER")
    checks = {
        "card_portfolio": (cards, cards.join(holders, normalize_id("cnic") == F.col("__holder"), "left"), {
            "no id": F.col("cnic").isNull(),
            "unknown holder": F.col("cnic").isNotNull() & F.col("__holder").isNull()}),
        "customer_features": (customers, customers.join(incomes, F.col("ACCOUNT_NUM") == F.col("__paid"), "left"), {
            "malformed id": ~F.coalesce((F.length(id_number) == 13) & ~id_number.rlike("[^0-9]"), F.lit(False)),
            "no income": F.col("__paid").isNull()}),
        "deposit_balances": (recent, recent.join(accounts, F.col("ACCOUNT_NUM") == F.col("__account"), "left").join(
            months, F.col("ACCOUNT_NUM").eqNullSafe(F.col("__a")) & (F.trunc("Month_deposit", "month") == F.col("__m")), "left"), {
            "invalid id": ~valid_national_id("id_number"), "no balance": F.col("Avg_Bal").isNull(),
            "unknown account": F.col("__account").isNull(), "repeated month": F.col("__rows") > 1}),
    }
    root = output_root or default_output_root(spark, tables_dir)
    found = []
    for source, (rows, joined, issues) in checks.items():
        write_run_table(A.with_issues(joined, issues).select(*rows.columns, "issues"), root, f"quarantine_{source}", as_of)
        affected = dict(read_run_table(spark, root, f"quarantine_{source}", as_of)
                        .select(F.explode("issues").alias("issue")).groupBy("issue").count().collect())
        checked = rows.count()
        found += [(source, issue, checked, affected.get(issue, 0), affected.get(issue, 0) / checked if checked else None)
                  for issue in issues]
    return spark.createDataFrame(found, "source string, issue string, checked long, affected long, share double")


def explain_decisions(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                      model_dir: str | None = None) -> DataFrame:
    """Why each account was rejected, and the predictors that raise its default probability most."""
    model = load_default_model(spark, tables_dir, model_dir)
    accounts = read_table(spark, tables_dir, "customer_features").dropDuplicates(["ACCOUNT_NUM"])
    limits = determine_limits(model.score(accounts), proxy_income(read_table(spark, tables_dir, "deposit_balances"), as_of))
    nothing = (F.array().cast("array<string>"), F.array().cast("array<double>"))
    return limits.join(A.main_effects(model, accounts), "ACCOUNT_NUM", "left").select(
        "ACCOUNT_NUM", "ID_NUMBER", "default_prob", "est_salary", "decision", A.rejection_reason(CURRENT_POLICY).alias("reason"),
        F.coalesce("main_predictors", nothing[0]).alias("main_predictors"),
        F.coalesce("main_effects", nothing[1]).alias("main_effects"))


def audit_fair_lending(spark: SparkSession, tables_dir: str, attributes=AUDITED, as_of=config.DEFAULT_AS_OF,
                       model_dir: str | None = None) -> DataFrame:
    """Acceptance rates and model errors per gender, banking group, nationality and tens of years of age."""
    model = load_default_model(spark, tables_dir, model_dir)

    def as_text(df: DataFrame) -> DataFrame:
        ages = (F.floor(F.col("nowAge") / 10) * 10).cast("string")
        return df.select("*", *[(ages if a == "nowAge" else F.col(a).cast("string")).alias(f"__{a}") for a in attributes])

    carried = [f"__{a}" for a in attributes]
    back = {f"__{a}": a for a in attributes}
    scored = model.score(as_text(read_table(spark, tables_dir, "customer_features")), keep=["ACCOUNT_NUM", "ID_NUMBER", *carried])
    limits = determine_limits(scored, proxy_income(read_table(spark, tables_dir, "deposit_balances"), as_of),
                              extra=tuple(carried)).withColumnsRenamed(back)
    test = as_text(examples(spark, tables_dir, also=tuple(attributes)).where(F.col("split") == "test"))
    return A.group_rates(limits, model.score(test, keep=["label", *carried]).withColumnsRenamed(back), attributes)
