"""Per-account channel features from the transaction feed.

For each account, channel and grain (day, Monday-start week, calendar
month) a period is active when it has a transaction of that channel.  A
feature is the amount (or count) per active period.

Plan, designed for a feed where one account holds a large share of rows:

1. ``dropDuplicates(txn_id)`` -- shuffles on the transaction id, which is
   spread evenly whatever the account skew.
2. channel lookup -- ``txn_codes`` is a fixed 14-row table, broadcast.
3. aggregate to (account, channel, day) -- map-side partial aggregation
   collapses a hot account to at most one row per day per task before the
   shuffle, so no task receives the hot account's raw rows.
4. aggregate days to (account, channel): active days, sets of active weeks
   and months (at most 184 day rows, 27 weeks and 6 months per group), sums.
5. pivot channels into columns with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions.dates import in_trailing_months


def daily_channel_activity(txns: DataFrame, codes: DataFrame, as_of, months: int = 6) -> DataFrame:
    """(account, channel, day) totals of unique in-window transactions."""
    lookup = codes.select("txn_code", "channel").where(F.col("channel").isin(config.FEATURE_CHANNELS))
    unique = (txns
              .where(in_trailing_months("value_date", as_of, months))
              .select("txn_id", "ACCOUNT_NUM", "txn_code", "value_date", "amount")
              .dropDuplicates(["txn_id"]))
    return (unique.join(lookup, "txn_code", "inner")
            .groupBy("ACCOUNT_NUM", "channel", F.col("value_date").alias("day"))
            .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amt"),
                 F.count(F.lit(1)).alias("cnt")))


def channel_features_from_daily(daily: DataFrame) -> DataFrame:
    """Turn (account, channel, day) totals into the 13 feature columns."""
    per_channel = (daily
                   .groupBy("ACCOUNT_NUM", "channel")
                   .agg(F.sum("amt").alias("amt"),
                        F.sum("cnt").alias("cnt"),
                        F.count(F.lit(1)).alias("n_day"),
                        # At most 27 weeks and 6 months per group: small sets,
                        # and no extra shuffle stages for distinct counts.
                        F.size(F.collect_set(F.date_trunc("week", "day"))).alias("n_week"),
                        F.size(F.collect_set(F.date_trunc("month", "day"))).alias("n_month")))
    aggs = []
    for name, channel, grain, measure in config.CHANNEL_FEATURES:
        value = F.col(measure).cast("double") / F.col(f"n_{grain}").cast("double")
        aggs.append(F.max(F.when(F.col("channel") == channel, value)).alias(name))
    return per_channel.groupBy("ACCOUNT_NUM").agg(*aggs)


def account_activity(txns: DataFrame) -> DataFrame:
    """One row per account: each channel's amount, transactions and active days.

    ``txns`` has ``ACCOUNT_NUM``, ``channel``, ``value_date`` and ``amount``.  The
    row stays small however busy the account is, since a window has at most 184
    days, and it can be kept up to date as transactions arrive.
    """
    aggs = []
    for channel in config.FEATURE_CHANNELS:
        here = F.col("channel") == channel
        aggs += [F.sum(F.when(here, F.coalesce("amount", F.lit(0.0)))).alias(f"{channel}_amt"),
                 F.count_if(here).alias(f"{channel}_cnt"),
                 F.collect_set(F.when(here, F.col("value_date"))).alias(f"{channel}_days")]
    return txns.groupBy("ACCOUNT_NUM").agg(*aggs)


def features_from_activity(activity: DataFrame) -> DataFrame:
    """The 13 feature columns of ``account_activity`` rows; a channel without activity gives nulls."""
    def periods(channel, grain):
        days = F.col(f"{channel}_days")
        return F.size(days if grain == "day" else F.array_distinct(F.transform(days, lambda d: F.date_trunc(grain, d))))

    return activity.select("ACCOUNT_NUM", *[
        F.try_divide(F.col(f"{channel}_{measure}").cast("double"), periods(channel, grain)).alias(name)
        for name, channel, grain, measure in config.CHANNEL_FEATURES])


def transaction_features(txns: DataFrame, codes: DataFrame, as_of, months: int = 6) -> DataFrame:
    return channel_features_from_daily(daily_channel_activity(txns, codes, as_of, months))


FEATURE_COLUMNS = [name for name, *_ in config.CHANNEL_FEATURES]
