"""Jobs over the exploration extract of open cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore import config
from lendscore.operators import encoding as E
from lendscore.sources import read_table

QUANTILE_BIN_COUNTS = {"mth_basic_salary": 3, "Avg_Bal": 2, "Total_Transaction_Amt": 2}


def clean_exploration_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract without ids and raw codes, amounts truncated, complete rows only."""
    return E.clean_exploration_extract(read_table(spark, tables_dir, "card_extract"))


def standard_scaled_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns of the cleaned extract at zero mean and unit population sd."""
    clean = clean_exploration_extract(spark, tables_dir)
    return E.standard_scale(clean, config.EXTRACT_PREDICTORS, keep=["Defaulter"])


def quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal quantile bins of salary, balance and transaction amount."""
    clean = clean_exploration_extract(spark, tables_dir)
    return E.quantile_bins(clean, QUANTILE_BIN_COUNTS, keep=["Defaulter"])


def logit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logit of default on the cleaned extract, no intercept."""
    from pyspark.sql import functions as F
    from lendscore.operators.selection import logit_summary as summary
    clean = clean_exploration_extract(spark, tables_dir)
    data = clean.select(F.when(F.col("Defaulter") == "Yes", 1).otherwise(0).alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in config.EXTRACT_PREDICTORS])
    return summary(data, config.EXTRACT_PREDICTORS, "label")


def smote_oversample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """The cleaned extract balanced with synthetic defaulters between each
    defaulter and its nearest defaulter neighbours."""
    from lendscore.operators.sampling import smote
    clean = clean_exploration_extract(spark, tables_dir)
    out = smote(clean, config.EXTRACT_PREDICTORS, "Defaulter", "Yes", k=k, seed=seed)
    return out.select("Defaulter", *config.EXTRACT_PREDICTORS, "synthetic")
