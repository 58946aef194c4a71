"""Credit limits from default probability and proxy income.

``determine_limits`` is two left joins and a projection: scores to income
on ``ACCOUNT_NUM`` (one income row per account, so rows are never
multiplied), then to the policy matrix on (salary band, risk band).  The
policy matrix is a small replaceable table; it is broadcast only when its
row count is within ``MAX_BROADCAST_POLICY_ROWS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore import config
from lendscore.functions import risk_band, risk_tier, salary_band

MAX_BROADCAST_POLICY_ROWS = 100_000

POLICY_SCHEMA = T.StructType([
    T.StructField("salary_band", T.StringType(), False),
    T.StructField("risk_band", T.StringType(), False),
    T.StructField("multiplier", T.DoubleType(), False),
])

LIMIT_COLUMNS = ["ACCOUNT_NUM", "ID_NUMBER", "default_prob", "risk_category", "est_salary",
                 "salary_band", "risk_band", "multiplier", "credit_limit", "decision"]


def policy_matrix(spark: SparkSession, multipliers: dict | None = None) -> DataFrame:
    """The policy table: one row per (salary band, risk band) with a multiplier."""
    table = multipliers or config.POLICY_MULTIPLIERS
    rows = [(sb, rb, float(m)) for sb, ms in table.items()
            for rb, m in zip(config.RISK_BAND_LABELS, ms)]
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def _policy_side(policy: DataFrame, bounded: bool) -> DataFrame:
    if bounded or policy.count() <= MAX_BROADCAST_POLICY_ROWS:
        return F.broadcast(policy)
    return policy


def lending_decision(limit) -> F.Column:
    c = F.col(limit) if isinstance(limit, str) else limit
    return F.when(c > 0, F.lit("accept")).otherwise(F.lit("reject"))


def determine_limits(scored: DataFrame, income: DataFrame, policy: DataFrame | None = None,
                     extra: tuple = ()) -> DataFrame:
    """Bands, multiplier, limit and decision per scored row; every row kept.

    ``scored`` needs ``ACCOUNT_NUM``, ``ID_NUMBER`` and ``default_prob``;
    ``income`` has one row per ``ACCOUNT_NUM`` with ``est_salary``.
    ``extra`` names further scored columns to carry (after default_prob).
    """
    spark = scored.sparkSession
    bounded = policy is None
    pol = policy if policy is not None else policy_matrix(spark)
    pol = pol.select(F.col("salary_band").alias("__sb"), F.col("risk_band").alias("__rb"),
                     F.col("multiplier").cast("double").alias("multiplier"))
    base = (scored
            .join(income.select("ACCOUNT_NUM", "est_salary"), "ACCOUNT_NUM", "left")
            .withColumn("risk_category", risk_tier("default_prob"))
            .withColumn("salary_band", salary_band("est_salary"))
            .withColumn("risk_band", risk_band("default_prob")))
    joined = base.join(_policy_side(pol, bounded),
                       (F.col("salary_band") == F.col("__sb")) & (F.col("risk_band") == F.col("__rb")),
                       "left")
    limit = F.col("est_salary") * F.col("multiplier")
    cols = ["ACCOUNT_NUM", "ID_NUMBER", "default_prob", *extra, "risk_category", "est_salary",
            "salary_band", "risk_band", "multiplier"]
    return joined.select(*cols, limit.alias("credit_limit"), lending_decision(limit).alias("decision"))


def decision_summary(limits: DataFrame) -> DataFrame:
    """Accepted, rejected, total and acceptance rate (one decimal)."""
    agg = limits.agg(F.count_if(F.col("credit_limit") > 0).alias("accepted"),
                     F.count_if(F.col("credit_limit").isNull() | (F.col("credit_limit") == 0))
                     .alias("rejected"),
                     F.count(F.lit(1)).alias("total"))
    rate = F.round(F.try_divide(F.lit(100.0) * F.col("accepted"), F.col("total")), 1)
    return agg.select(F.col("accepted").cast("long"), F.col("rejected").cast("long"),
                      F.col("total").cast("long"), rate.alias("acceptance_rate_pct"))


def risk_summary(scored: DataFrame) -> DataFrame:
    """Rows, share of all rows (as '12.34%') and mean probability per tier.

    All five tiers are listed, empty ones included.
    """
    spark = scored.sparkSession
    tiers = spark.createDataFrame(
        [(label, i + 1) for i, label in enumerate(config.RISK_TIER_LABELS)],
        "risk_category string, tier_order int")
    per_tier = (scored
                .groupBy(risk_tier("default_prob").alias("risk_category"))
                .agg(F.count(F.lit(1)).alias("n"), F.avg("default_prob").alias("avg_default_prob")))
    out = F.broadcast(tiers).join(per_tier, "risk_category", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    # The joined table has exactly five rows, so this window is tiny.
    total = F.sum(n).over(Window.partitionBy())
    pct = F.round(F.try_divide(F.lit(100.0) * n, total), 2)
    return out.select("risk_category", "tier_order", n.alias("total_customers"),
                      F.format_string("%.2f%%", pct).alias("pct_of_total"),
                      "avg_default_prob").orderBy("tier_order")


def exposure_by_band(limits: DataFrame) -> DataFrame:
    """Accounts, accepted accounts and total limit per (salary band, risk band).

    Bands that are null (no income, or a probability of 0) form their own
    rows, so the counts add up to all accounts of the run.
    """
    return (limits.groupBy("salary_band", "risk_band")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("credit_limit") > 0).alias("accepted"),
                 F.coalesce(F.sum(F.when(F.col("credit_limit") > 0, F.col("credit_limit"))), F.lit(0.0))
                 .alias("total_limit"))
            .select("salary_band", "risk_band", F.col("accounts").cast("long"), F.col("accepted").cast("long"),
                    "total_limit"))
