"""Default labels and card-holder profiles from the card portfolio.

A person is a defaulter when the worst aging bucket over all their cards
and months is above a threshold.  Cards are reduced to one row per person
before any join (partial aggregation keeps the shuffle at one row per person
per task), so a person's many cards never multiply training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions import normalize_id, salary_bracket
from lendscore.operators.columns import keep_columns


def flag_default(col, threshold: float = 0) -> F.Column:
    """'Yes' when the value is above ``threshold``; null or lower gives 'No'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > F.lit(threshold), F.lit("Yes")).otherwise(F.lit("No"))


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Project columns by zero-based position, keeping names and types."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`") for i in positions])


def default_labels(cards: DataFrame, threshold: float = 0, id_col: str = "cnic",
                   aging_col: str = "ag") -> DataFrame:
    """One row per normalized id: worst aging and the Yes/No defaulter flag."""
    return (cards
            .where(F.col(id_col).isNotNull())
            .groupBy(normalize_id(id_col).alias("cnic"))
            .agg(F.max(aging_col).alias("worst_aging"))
            .withColumn("defaulter", flag_default("worst_aging", threshold)))


def declared_salary_profile(cards: DataFrame, threshold: float = 0) -> DataFrame:
    """Per normalized id: worst aging, highest declared salary (taken
    independently), the salary bracket and the defaulter flag."""
    return (cards
            .where(F.col("cnic").isNotNull())
            .groupBy(normalize_id("cnic").alias("cnic"))
            .agg(F.max("ag").alias("max_ag"),
                 F.max("mth_basic_salary").alias("mth_basic_salary"))
            .withColumn("salary_bracket", salary_bracket("mth_basic_salary"))
            .withColumn("defaulter", flag_default("max_ag", threshold)))


def defaults_by_bracket(profile: DataFrame) -> DataFrame:
    """Holders, defaulters and the default rate per salary bracket."""
    return (profile
            .groupBy("salary_bracket")
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.count_if(F.col("defaulter") == "Yes").alias("defaulters"),
                 F.count_if(F.col("defaulter") == "No").alias("non_defaulters"))
            .withColumn("default_rate", F.col("defaulters") / F.col("persons")))


def training_rows(labels: DataFrame, customers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Inner join of person labels to the customer feature extract.

    ``ID_NUMBER`` is compared exactly with the normalized id; every matching
    account row (copies included) is one example.  Keeps the label, the ids,
    the four categoricals, the 28 numeric predictors and the columns of ``also``.
    """
    keep = (["ACCOUNT_NUM", "ID_NUMBER"] + config.CATEGORICAL_PREDICTORS
            + config.NUMERIC_PREDICTORS)
    keep += [c for c in also if c not in keep]
    lab = labels.select(F.col("cnic").alias("__cnic"), "defaulter")
    joined = keep_columns(customers, keep).join(lab, F.col("ID_NUMBER") == F.col("__cnic"), "inner")
    return joined.select("defaulter", *keep)


def with_label(df: DataFrame, source: str = "defaulter", name: str = "label") -> DataFrame:
    """Numeric label: 1 for 'Yes', 0 otherwise."""
    return df.withColumn(name, F.when(F.col(source) == "Yes", 1).otherwise(0).cast("int"))


def months_on_book(cards: DataFrame) -> DataFrame:
    """Snapshot rows with a month, per card account (copies count)."""
    return cards.groupBy("ACCOUNT_NUM").agg(F.count("portfolio_month").alias("months"))


def scores_with_declared_salary(scored: DataFrame, profile: DataFrame) -> DataFrame:
    """Scores beside the holder's declared salary, bracket and actual status."""
    prof = profile.select(F.col("cnic").alias("__cnic"), "mth_basic_salary", "salary_bracket",
                          F.col("defaulter").alias("actual_status"))
    return (scored.join(prof, F.col("ID_NUMBER") == F.col("__cnic"), "inner")
            .select("ACCOUNT_NUM", "ID_NUMBER", "default_prob", "predicted_status",
                    "mth_basic_salary", "salary_bracket", "actual_status"))


def declared_vs_proxy_income(accounts: DataFrame, profile: DataFrame, income: DataFrame) -> DataFrame:
    """Declared salary beside the deposit-based income estimate, per account."""
    prof = profile.select(F.col("cnic").alias("__cnic"), "mth_basic_salary", "defaulter")
    return (accounts.select("ACCOUNT_NUM", "ID_NUMBER")
            .join(prof, F.col("ID_NUMBER") == F.col("__cnic"), "inner")
            .join(income, "ACCOUNT_NUM", "inner")
            .select("ACCOUNT_NUM", "ID_NUMBER", "mth_basic_salary", "est_salary", "defaulter"))
