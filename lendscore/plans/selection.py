"""Feature selection jobs over the labelled accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators import labels as L
from lendscore.operators import selection as S
from lendscore.operators.encoding import fit_one_hot
from lendscore.operators.prepare import ID_COLUMNS, filled_predictors, fit_feature_state
from lendscore.plans.modeling import examples
from lendscore.plans.portfolio import training_rows


def pearson_feature_filter(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Correlation of each prepared predictor with the default label, kept at
    the 5% level."""
    rows = L.with_label(training_rows(spark, tables_dir))
    levels = fit_one_hot(rows, config.CATEGORICAL_PREDICTORS)
    filled = filled_predictors(rows, levels, keep=["label"])
    return S.pearson_filter(filled, list(config.NUMERIC_PREDICTORS) + levels.output_columns, "label", alpha)


def rfe_ranking(spark: SparkSession, tables_dir: str, n_keep: int = 20) -> DataFrame:
    """Recursive elimination ranking of the 39 prepared columns."""
    rows = L.with_label(training_rows(spark, tables_dir))
    state = fit_feature_state(rows)
    prepared = state.transform(rows, keep=["label"])
    return S.rfe(prepared, state.columns, "label", n_keep)


def rfe_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy for every subset size along one elimination path."""
    rows = examples(spark, tables_dir)
    train_raw = rows.where(F.col("split") == "train")
    state = fit_feature_state(train_raw)
    train = state.transform(train_raw, keep=ID_COLUMNS + ["label"])
    test = state.transform(rows.where(F.col("split") == "test"), keep=ID_COLUMNS + ["label"])
    return S.rfe_size_sweep(train, test, state.columns, "label")
