"""Comparisons between monthly runs, lending policies, and scores and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions import risk_tier
from lendscore.functions.bands import band
from lendscore.operators.policy import LimitPolicy

#: Limits that differ by less than this are equal.
LEAST_CHANGE = 0.01
#: Stands for an empty bin's share, whose logarithm has no value.
EMPTY_SHARE = 0.0001

SCORE_BINS = [f"{i / 10}" for i in range(1, 11)]
SCORE_EDGES = [float("-inf"), *(i / 10 for i in range(1, 10)), float("inf")]


def _offered(limit: str) -> Column:
    """The limit as an amount; none is 0."""
    return F.coalesce(F.nanvl(F.col(limit), F.lit(0.0)), F.lit(0.0))


def limit_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Limits of two runs side by side, and who gained, lost or changed an offer.

    Both have one ``credit_limit`` per ``ACCOUNT_NUM``; accounts of either run
    are listed.  An offer is a limit above 0.
    """
    runs = (previous.select("ACCOUNT_NUM", F.col("credit_limit").alias("previous_limit"))
            .join(current.select("ACCOUNT_NUM", F.col("credit_limit").alias("current_limit")), "ACCOUNT_NUM", "full"))
    before, now = _offered("previous_limit"), _offered("current_limit")
    moved = F.when(F.abs(now - before) < LEAST_CHANGE, 0.0).otherwise(now - before)
    change = (F.when((before <= 0) & (now > 0), "new").when((before > 0) & (now <= 0), "withdrawn")
              .when((before > 0) & (now > 0) & (moved > 0), "increased")
              .when((before > 0) & (now > 0) & (moved < 0), "decreased").otherwise("unchanged"))
    return runs.select("ACCOUNT_NUM", "previous_limit", "current_limit", moved.alias("limit_change"), change.alias("change"))


def score_stability(scores: DataFrame, is_base: Column, is_current: Column) -> DataFrame:
    """Population stability index of ``default_prob`` between two sets of rows, by risk tier and by tenth.

    One row per measure and bin, empty bins included.  A bin contributes the
    change of its share times the logarithm of the shares' ratio.  Rows without
    a score are left out; if either set has none, shares and index are null.
    """
    spark = scores.sparkSession
    bins = spark.createDataFrame(
        [("tier", b, i) for i, b in enumerate(config.RISK_TIER_LABELS, 1)]
        + [("score", b, i) for i, b in enumerate(SCORE_BINS, 1)], "measure string, bin string, bin_order int")
    placed = scores.where(F.col("default_prob").isNotNull() & ~F.isnan("default_prob")).select(
        is_base.alias("base"), is_current.alias("current"), F.explode(F.array(
            F.struct(F.lit("tier").alias("measure"), risk_tier("default_prob").alias("bin")),
            F.struct(F.lit("score").alias("measure"), band("default_prob", SCORE_EDGES, SCORE_BINS).alias("bin")))).alias("at"))
    counts = placed.groupBy("at.measure", "at.bin").agg(
        F.count_if("base").alias("base_count"), F.count_if("current").alias("current_count"))
    # From here on there is one row per bin.
    whole = Window.partitionBy("measure")
    out = bins.join(counts, ["measure", "bin"], "left")
    for run in ("base", "current"):
        n = F.coalesce(F.col(f"{run}_count"), F.lit(0)).cast("long")
        out = out.withColumn(f"{run}_count", n).withColumn(f"{run}_share", F.try_divide(n, F.sum(n).over(whole)))
    share = {run: F.when(F.col(f"{run}_share") == 0, EMPTY_SHARE).otherwise(F.col(f"{run}_share")) for run in ("base", "current")}
    out = out.withColumn("contribution", (share["current"] - share["base"]) * F.log(share["current"] / share["base"]))
    return out.select("measure", "bin", "bin_order", "base_count", "current_count", "base_share", "current_share",
                      "contribution", F.sum("contribution").over(whole).alias("psi"))


def compare_policies(accounts: DataFrame, current: LimitPolicy, proposed: LimitPolicy) -> DataFrame:
    """Offers and limits of two policies on the same accounts, per salary band of the current one.

    ``accounts`` has ``est_salary`` and ``default_prob``.  Accounts without a
    band are listed under 'none'.
    """
    limits = accounts.select(
        F.coalesce(current.salary_band("est_salary"), F.lit("none")).alias("salary_band"),
        current.credit_limit("est_salary", "default_prob").alias("current"),
        proposed.credit_limit("est_salary", "default_prob").alias("proposed"))
    now, then = _offered("current"), _offered("proposed")
    return limits.groupBy("salary_band").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(now > 0).alias("current_offers"),
        F.count_if(then > 0).alias("proposed_offers"), F.sum(now).alias("current_total"),
        F.sum(then).alias("proposed_total"), F.count_if(then > now).alias("raised"), F.count_if(then < now).alias("lowered"))


def tier_calibration(scored: DataFrame) -> DataFrame:
    """Mean predicted probability beside the observed default rate, per risk tier.

    ``scored`` has ``default_prob`` and ``label`` (1 for a defaulter).  All five
    tiers are listed; rates of an empty tier are null.
    """
    tiers = scored.sparkSession.createDataFrame(
        [(label, i) for i, label in enumerate(config.RISK_TIER_LABELS, 1)], "risk_category string, tier_order int")
    found = scored.groupBy(risk_tier("default_prob").alias("risk_category")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("label") == 1).alias("defaulters"),
        F.avg("default_prob").alias("mean_default_prob"))
    rate = F.col("defaulters") / F.col("accounts")
    return tiers.join(found, "risk_category", "left").select(
        "risk_category", "tier_order", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce("defaulters", F.lit(0)).cast("long").alias("defaulters"), "mean_default_prob",
        rate.alias("observed_default_rate"), (F.col("mean_default_prob") - rate).alias("gap"))


def backtest_policy(accounts: DataFrame, policy: LimitPolicy) -> DataFrame:
    """What the limits of a past run would have lost, per cell of the policy's table.

    ``accounts`` has ``est_salary``, ``default_prob`` and the ``defaulter`` flag
    seen afterwards.  Accounts without an outcome or a multiplier are left out;
    cells without accounts are listed.
    """
    cells = accounts.sparkSession.createDataFrame(policy.cells(), "salary_band string, risk_band string, multiplier double")
    limit = policy.credit_limit("est_salary", "default_prob")
    known = accounts.where(F.col("defaulter").isNotNull()).select(
        policy.salary_band("est_salary").alias("salary_band"), policy.risk_band("default_prob").alias("risk_band"),
        limit.alias("credit_limit"), (F.col("defaulter") == "Yes").alias("defaulted")).where("credit_limit is not null")
    found = known.groupBy("salary_band", "risk_band").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("defaulted").alias("defaulters"),
        F.sum("credit_limit").alias("total_limit"), F.sum(F.when(F.col("defaulted"), F.col("credit_limit"))).alias("defaulted_limit"))
    out = cells.join(found, ["salary_band", "risk_band"], "left").na.fill(
        0, ["accounts", "defaulters", "total_limit", "defaulted_limit"])
    return out.select("salary_band", "risk_band", "multiplier", "accounts", "defaulters",
                      F.try_divide("defaulters", "accounts").alias("default_rate"), "total_limit", "defaulted_limit",
                      F.try_divide("defaulted_limit", "total_limit").alias("loss_share"))
