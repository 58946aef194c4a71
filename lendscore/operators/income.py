"""Income estimated from monthly deposit balances, and balance features.

Both are a date-range filter on the bare ``Month_deposit`` column (pushed
to the scan, and to partition pruning when deposits are partitioned by
month) followed by one partial-aggregated ``groupBy`` per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.functions.dates import in_trailing_months, month_index
from lendscore.functions.ids import valid_national_id


def valid_deposit_ids(deposits: DataFrame, digits_only: bool = False) -> DataFrame:
    """Rows whose holder id has the 13-character national-id form."""
    return deposits.where(valid_national_id("id_number", digits_only))


def proxy_income(deposits: DataFrame, as_of, months: int = 6, digits_only: bool = False) -> DataFrame:
    """Mean balance per account over the ``months`` whole months before ``as_of``.

    Every qualifying row counts (re-deliveries and copies included); the
    divisor is the number of non-null balances, not ``months``.
    """
    return (deposits
            .where(in_trailing_months("Month_deposit", as_of, months))
            .where(valid_national_id("id_number", digits_only))
            .groupBy("ACCOUNT_NUM")
            .agg(F.avg("Avg_Bal").alias("est_salary")))


def balance_features(deposits: DataFrame, as_of, months: int = 5) -> DataFrame:
    """Mean balance per account in each of the last ``months`` months, and overall.

    Month ``months`` is the month before ``as_of``'s month.  A row belongs to
    the calendar month of its ``Month_deposit`` whatever the day.
    """
    idx = month_index("Month_deposit", as_of, months)
    aggs = [F.avg(F.when(F.col("__m") == k, F.col("Avg_Bal"))).alias(f"Avg_Bal_Month{k}")
            for k in range(1, months + 1)]
    aggs.append(F.avg("Avg_Bal").alias("avg_deposit_bal"))
    return (deposits
            .where(in_trailing_months("Month_deposit", as_of, months))
            .select("ACCOUNT_NUM", "Avg_Bal", idx.alias("__m"))
            .groupBy("ACCOUNT_NUM")
            .agg(*aggs))
