"""Jobs over the card portfolio: labels, salary profiles, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore import config
from lendscore.operators import labels as L
from lendscore.session import default_output_root
from lendscore.sources import read_delimited, read_table, write_delimited_run

PROFILE_SCHEMA = ("cnic string, max_ag int, mth_basic_salary long, salary_bracket string, "
                  "defaulter string")


def default_labels(spark: SparkSession, tables_dir: str, threshold: float = 0) -> DataFrame:
    """One row per card holder: worst aging over all cards and months, and
    the Yes/No defaulter flag."""
    return L.default_labels(read_table(spark, tables_dir, "card_portfolio"), threshold)


def declared_salary_profile(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                            as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per holder: worst aging, highest declared salary, bracket, flag.

    Written as delimited text with a header; the written rows are returned.
    """
    profile = L.declared_salary_profile(read_table(spark, tables_dir, "card_portfolio"))
    path = write_delimited_run(profile, output_root or default_output_root(spark, tables_dir), "declared_salary_profile",
                               as_of, sep=",")
    return read_delimited(spark, path, spark.createDataFrame([], PROFILE_SCHEMA).schema, sep=",")


def defaults_by_salary_bracket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders and defaulters per declared salary bracket."""
    profile = L.declared_salary_profile(read_table(spark, tables_dir, "card_portfolio"))
    return L.defaults_by_bracket(profile)


def select_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id, aging and salary columns taken by their fixed positions."""
    return L.select_positions(read_table(spark, tables_dir, "card_portfolio"),
                              config.PORTFOLIO_POSITIONS)


def months_on_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows per card account."""
    return L.months_on_book(read_table(spark, tables_dir, "card_portfolio"))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder labels joined to the customer feature extract (the examples)."""
    labels = L.default_labels(read_table(spark, tables_dir, "card_portfolio"))
    return L.training_rows(labels, read_table(spark, tables_dir, "customer_features"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each default class in the training rows."""
    from lendscore.operators.profiling import class_balance as balance
    return balance(training_rows(spark, tables_dir), "defaulter")


def declared_vs_proxy_income(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                             months: int = 6) -> DataFrame:
    """Declared salary beside deposit-based income, per card-holder account."""
    from lendscore.operators.income import proxy_income
    profile = L.declared_salary_profile(read_table(spark, tables_dir, "card_portfolio"))
    income = proxy_income(read_table(spark, tables_dir, "deposit_balances"), as_of, months)
    return L.declared_vs_proxy_income(read_table(spark, tables_dir, "customer_features"),
                                      profile, income)

