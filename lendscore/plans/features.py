"""Feature jobs: profiles of the extract, encoders, and engineered features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore import config
from lendscore.operators import encoding as E
from lendscore.operators import income as I
from lendscore.operators import profile as PF
from lendscore.operators import profiling as PR
from lendscore.operators import transactions as TX
from lendscore.operators.prepare import ID_COLUMNS, fit_feature_state
from lendscore.plans.portfolio import training_rows
from lendscore.session import default_output_root
from lendscore.sources import read_table
from lendscore.sources.tables import read_run_table, write_run_table


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every column of the customer extract."""
    return PR.profile_columns(read_table(spark, tables_dir, "customer_features"))


def value_counts(spark: SparkSession, tables_dir: str, column: str = "EB_CUS_NATIONALITY",
                 table: str = "customer_features") -> DataFrame:
    """Frequency of each value of one column, most frequent first."""
    return PR.value_counts(read_table(spark, tables_dir, table), column)


def ordinal_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed ordinal codes of banking group, product type and address type."""
    return E.ordinal_category_codes(read_table(spark, tables_dir, "customer_features"))


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators with levels learned on the training rows, for every account."""
    levels = E.fit_one_hot(training_rows(spark, tables_dir), config.CATEGORICAL_PREDICTORS)
    return E.apply_one_hot(read_table(spark, tables_dir, "customer_features"), levels, keep=ID_COLUMNS)


def scoring_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account prepared with the training rows' levels and scaling."""
    state = fit_feature_state(training_rows(spark, tables_dir))
    return state.transform(read_table(spark, tables_dir, "customer_features"))


def unit_norm_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring matrix with each row scaled to unit Euclidean length."""
    state = fit_feature_state(training_rows(spark, tables_dir))
    matrix = state.transform(read_table(spark, tables_dir, "customer_features"))
    return E.unit_norm_rows(matrix, state.columns, keep=ID_COLUMNS)


def balance_features(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Mean balance per account in each of the last five months and overall."""
    return I.balance_features(read_table(spark, tables_dir, "deposit_balances"), as_of)


def transaction_features(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Channel amounts and counts per active day, week and month, per account."""
    return TX.transaction_features(read_table(spark, tables_dir, "account_txns"),
                                   read_table(spark, tables_dir, "txn_codes"), as_of)


def profile_features(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per person: age, tenure, demographics and product counts."""
    return PF.profile_features(read_table(spark, tables_dir, "customer_master"),
                               read_table(spark, tables_dir, "product_holdings"), as_of)


def customer_360(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF,
                 output_root: str | None = None) -> DataFrame:
    """All feature sources combined into one row per deposit account.

    The combined table is written as the ``as_of`` run of ``customer_360``
    and returned from the written copy.
    """
    def t(name):
        return read_table(spark, tables_dir, name)

    combined = PF.customer_360(t("customer_features"), t("customer_master"), t("product_holdings"),
                               t("deposit_balances"), t("account_txns"), t("txn_codes"), as_of)
    root = output_root or default_output_root(spark, tables_dir)
    write_run_table(combined, root, "customer_360", as_of)
    return read_run_table(spark, root, "customer_360", as_of)
