"""Checks of inputs, decisions and card ageing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.models import ScoringModel, predict_vectors


def aging_roll_rates(cards: DataFrame) -> DataFrame:
    """Moves between aging buckets from one month to the next, per month and bucket.

    A card that has no row in the next month goes to 'absent'; a null bucket is
    'unknown'.  Months after which the table has no month start no comparison.
    """
    month = F.col("portfolio_month")
    following = F.add_months(month, 1)
    # One shuffle by card serves both the copies and the next month's row.
    rows = (cards.select("card_num", "portfolio_month", "ag", "outstanding_bal").repartition("card_num")
            .dropDuplicates(["card_num", "portfolio_month"]))
    ahead = F.lead(F.struct(month.alias("month"), F.coalesce(F.col("ag").cast("string"), F.lit("unknown")).alias("bucket")))
    rows = rows.withColumn("ahead", ahead.over(Window.partitionBy("card_num").orderBy("portfolio_month")))
    months = cards.select(month.alias("known")).distinct()
    moves = rows.join(months, following == F.col("known"), "left_semi").select(
        "portfolio_month", F.coalesce(F.col("ag").cast("string"), F.lit("unknown")).alias("from_bucket"),
        F.when(F.col("ahead.month") == following, F.col("ahead.bucket")).otherwise("absent").alias("to_bucket"),
        F.coalesce("outstanding_bal", F.lit(0.0)).alias("owed"))
    counts = moves.groupBy("portfolio_month", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("owed").alias("balance"))
    # A few rows per month from here on.
    whole = Window.partitionBy("portfolio_month", "from_bucket")
    return counts.select("portfolio_month", "from_bucket", "to_bucket", "cards",
                         (F.col("cards") / F.sum("cards").over(whole)).alias("card_share"), "balance",
                         F.try_divide("balance", F.sum("balance").over(whole)).alias("balance_share"))


def with_issues(rows: DataFrame, issues: dict[str, Column]) -> DataFrame:
    """Rows that have an issue, with the names of all of theirs in ``issues``."""
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in issues.items()]))
    return rows.withColumn("issues", found).where(F.size("issues") > 0)


def rejection_reason(policy) -> Column:
    """Why an account gets no offer: the first of four reasons that holds, null for an accepted one."""
    limited = [label for label, _ in policy.multipliers]
    return (F.when(F.col("decision") == "accept", F.lit(None).cast("string"))
            .when(F.col("est_salary").isNull(), "no income")
            .when(~F.coalesce(F.col("salary_band").isin(limited), F.lit(False)), "low income")
            .when(F.col("risk_band").isNull(), "no risk band").otherwise("high risk"))


def main_effects(model: ScoringModel, accounts: DataFrame, key: str = "ACCOUNT_NUM", top: int = 3) -> DataFrame:
    """(key, main_predictors, main_effects): what raises each account's default probability most.

    The effect of a predictor is how far the probability falls when only that
    predictor takes its typical value: the mean of a number, with nulls as 0,
    or the most frequent category.  Only effects above 0 are listed.
    """
    state, columns = model.state, model.state.columns
    typical = accounts.agg(*[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in state.numeric],
                           *[F.mode(c, True).alias(c) for c in state.levels.levels])
    usual = list(state.transform(typical, keep=[]).first())
    values = F.array(*[F.col(f"`{c}`") for c in columns]).alias("values")
    rows = state.transform(accounts, keep=[key]).select(key, values)
    before = predict_vectors(model.kind, model.model, rows.withColumn("features", array_to_vector("values")),
                             [key, "values"]).withColumnRenamed("default_prob", "before")
    changed = []
    for predictor, made in state.made_from.items():
        replaced = [F.lit(float(usual[i])) if c in made else F.get("values", F.lit(i)) for i, c in enumerate(columns)]
        changed.append(F.struct(F.lit(predictor).alias("predictor"), F.array(*replaced).alias("values")))
    each = before.select(key, "before", F.explode(F.array(*changed)).alias("e")).select(
        key, "before", "e.predictor", array_to_vector("e.values").alias("features"))
    effect = F.col("before") - F.col("default_prob")
    after = predict_vectors(model.kind, model.model, each, [key, "before", "predictor"]).where(effect > 0)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-effect).alias("less"), "predictor"))), 1, top)
    return after.groupBy(key).agg(best.alias("best")).select(
        key, F.col("best.predictor").alias("main_predictors"), F.transform("best.less", lambda x: -x).alias("main_effects"))


def group_rates(limits: DataFrame, tested: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Offers and model errors per value of each attribute.

    ``limits`` has ``credit_limit``, ``tested`` the ``label`` and
    ``predicted_status`` of held-out rows, and both have the attributes as
    text.  Null values are 'unknown'.  ``acceptance_ratio`` compares a group
    with the largest one of its attribute.
    """
    def per_value(df: DataFrame, *aggs: Column) -> DataFrame:
        values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit("unknown")).alias("group_value"))
                           for a in attributes])
        return df.withColumn("at", F.explode(values)).groupBy("at.attribute", "at.group_value").agg(*aggs)

    good, bad = F.col("label") == 0, F.col("label") == 1
    offers = per_value(limits, F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("credit_limit") > 0).alias("accepted"))
    errors = per_value(tested, F.count(F.lit(1)).alias("test_accounts"),
                       F.try_divide(F.count_if(good & (F.col("predicted_status") == 1)), F.count_if(good)).alias("false_alarm_rate"),
                       F.try_divide(F.count_if(bad & (F.col("predicted_status") == 0)), F.count_if(bad)).alias("miss_rate"))
    rate = F.col("accepted") / F.col("accounts")
    # One row per group; the largest comes first.
    largest = F.first("acceptance_rate").over(Window.partitionBy("attribute").orderBy(F.desc("accounts"), "group_value"))
    return offers.withColumn("acceptance_rate", rate).withColumn("largest", largest).join(
        errors, ["attribute", "group_value"], "left").select(
        "attribute", "group_value", "accounts", "accepted", "acceptance_rate",
        F.try_divide("acceptance_rate", "largest").alias("acceptance_ratio"),
        F.coalesce("test_accounts", F.lit(0)).cast("long").alias("test_accounts"), "false_alarm_rate", "miss_rate")
