"""Whether the default model holds up: on later months, and with fewer predictors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.functions.dates import as_date, month_start, months_before
from lendscore.operators import labels as L
from lendscore.operators.models import ModelSettings, fit_model, predict
from lendscore.operators.partitioning import right_sized
from lendscore.operators.prepare import ID_COLUMNS, fit_feature_state
from lendscore.operators.profile import customer_360
from lendscore.operators.selection import elimination_path
from lendscore.operators.splitting import person_split
from lendscore.plans.modeling import PRODUCTION_MODEL, holdout_metrics, oversample, prepare_training
from lendscore.sources import read_table
from lendscore.sources.tables import materialize

TRAIN_AS_OF = dt.date(2018, 12, 15)
TEST_AS_OF = dt.date(2019, 1, 15)


def snapshot_examples(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Every card holder's accounts as known at ``as_of``: combined features, that month's label, and the person split."""
    names = ("customer_features", "customer_master", "product_holdings", "deposit_balances", "account_txns", "txn_codes")
    accounts = customer_360(*(read_table(spark, tables_dir, n) for n in names), as_of)
    month = F.col("portfolio_month")
    cards = read_table(spark, tables_dir, "card_portfolio").where(
        (month >= F.lit(month_start(as_of))) & (month < F.lit(months_before(as_of, -1))))
    labels = L.default_labels(cards).select(F.col("cnic").alias("__cnic"), "defaulter")
    rows = accounts.join(labels, F.col("ID_NUMBER") == F.col("__cnic")).drop("__cnic")
    return materialize(person_split(L.with_label(rows)), "snapshot-examples")


def out_of_time_validation(spark: SparkSession, tables_dir: str, train_as_of=TRAIN_AS_OF, test_as_of=TEST_AS_OF,
                           settings: ModelSettings | None = None) -> DataFrame:
    """Quality on held-out persons in the month a model was trained on, and a month later.

    Levels, scaling, oversampling and the network see only the training
    persons of the first snapshot.  Without a defaulter among them there is no
    model, and the metrics are null.
    """
    train_as_of, test_as_of = as_date(train_as_of), as_date(test_as_of)
    seen, later = (snapshot_examples(spark, tables_dir, d) for d in (train_as_of, test_as_of))
    train = seen.where(F.col("split") == "train")
    predictors = [f for f in seen.schema if f.name not in (*ID_COLUMNS, "defaulter", "label", "split")]
    texts = [f.name for f in predictors if isinstance(f.dataType, T.StringType)]
    state = fit_feature_state(train, texts, [f.name for f in predictors if f.name not in texts])
    keep = [*ID_COLUMNS, "label"]
    model = None
    if train.where("label = 1").limit(1).count():
        over, _ = oversample(materialize(state.transform(train, keep=keep), "training-rows"), state)
        model = fit_model(PRODUCTION_MODEL, right_sized(materialize(over, "oversampled-rows")), state.columns, settings)
    rows = []
    for period, as_of, examples in (("in_time", train_as_of, seen), ("out_of_time", test_as_of, later)):
        test = examples.where(F.col("split") == "test")
        n, defaulters = test.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        found = {} if model is None else holdout_metrics(
            predict(PRODUCTION_MODEL, model, state.transform(test, keep=["label"]), state.columns, ["label"]))
        rows.append((period, as_of, n, defaulters, *(found.get(m) for m in ("accuracy", "roc_auc", "precision_1", "recall_1"))))
    return spark.createDataFrame(rows, "period string, as_of date, n_test long, n_defaulters long, accuracy double, "
                                       "roc_auc double, precision_1 double, recall_1 double")


def rfe_selected_model(spark: SparkSession, tables_dir: str, n_keep: int = 20,
                       settings: ModelSettings | None = None) -> DataFrame:
    """The production network on all prepared columns and on those that recursive elimination keeps.

    Elimination and both fits see training rows only; both networks are judged
    on the same test rows.
    """
    data = prepare_training(spark, tables_dir)
    columns = data.state.columns
    removed = elimination_path(data.train, columns, "label", min(n_keep, len(columns)))
    rows = []
    for name, chosen in (("all", columns), ("selected", [c for c in columns if c not in removed])):
        model = fit_model(PRODUCTION_MODEL, data.oversampled, chosen, settings)
        found = holdout_metrics(predict(PRODUCTION_MODEL, model, data.test, chosen, ["label"]))
        rows.append((name, len(chosen), sorted(chosen), data.test.count(),
                     *(found[m] for m in ("accuracy", "roc_auc", "precision_1", "recall_1", "f1_1"))))
    return spark.createDataFrame(rows, "feature_set string, n_features int, features array<string>, n_test long, "
                                       "accuracy double, roc_auc double, precision_1 double, recall_1 double, f1_1 double")
