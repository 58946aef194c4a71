"""Laws of the time-based validation and of the network on selected predictors."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lendscore.operators.models import ModelSettings
from lendscore.plans import modeling, validation

QUICK = ModelSettings(mlp_max_iter=15)
TABLES = ("customer_features", "customer_master", "product_holdings", "deposit_balances", "account_txns", "txn_codes",
          "card_portfolio")


def copy_tables(spark, source, target, **changed):
    """The same tables in another folder, some of them changed."""
    for name in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        changed.get(name, lambda d: d)(df).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_later_months_are_judged_with_the_first_months_model(spark, small, tmp_path):
    rows = {r["period"]: r for r in validation.out_of_time_validation(spark, small, settings=QUICK).collect()}
    assert [(p, r["as_of"]) for p, r in sorted(rows.items())] == [
        ("in_time", dt.date(2018, 12, 15)), ("out_of_time", dt.date(2019, 1, 15))]
    for r in rows.values():
        assert 0 <= r["n_defaulters"] < r["n_test"] and 0 <= r["accuracy"] <= 1
        assert (r["roc_auc"] is None) == (r["n_defaulters"] == 0)
    test = validation.snapshot_examples(spark, small, dt.date(2019, 1, 15)).where("split = 'test'")
    assert test.count() == rows["out_of_time"]["n_test"]

    # Balances and transactions from January on are unknown in both snapshots.
    later = copy_tables(spark, small, tmp_path / "later",
                        deposit_balances=lambda d: d.withColumn("Avg_Bal", F.when(F.col("Month_deposit") >= "2019-01-01", -1e9)
                                                                .otherwise(F.col("Avg_Bal"))),
                        account_txns=lambda d: d.withColumn("amount", F.when(F.col("value_date") >= "2019-01-01", 1e9)
                                                            .otherwise(F.col("amount"))))
    for as_of in (dt.date(2018, 12, 15), dt.date(2019, 1, 15)):
        before, after = (validation.snapshot_examples(spark, t, as_of) for t in (small, later))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_without_defaulters_there_is_no_model(spark, tiny, tmp_path):
    good = copy_tables(spark, tiny, tmp_path / "good", card_portfolio=lambda d: d.withColumn("ag", F.lit(0)))
    for r in validation.out_of_time_validation(spark, good, settings=QUICK).collect():
        assert r["n_test"] > 0 == r["n_defaulters"]
        assert r["accuracy"] is r["roc_auc"] is r["precision_1"] is r["recall_1"] is None


def test_selected_predictors_share_the_test_rows(spark, small):
    rows = {r["feature_set"]: r for r in validation.rfe_selected_model(spark, small, n_keep=12, settings=QUICK).collect()}
    every, selected = rows["all"], rows["selected"]
    assert (every["n_features"], selected["n_features"]) == (39, 12) == (len(every["features"]), len(selected["features"]))
    assert set(selected["features"]) < set(every["features"]) and every["features"] == sorted(every["features"])
    assert every["n_test"] == selected["n_test"] == modeling.examples(spark, small).where("split = 'test'").count()
    for r in rows.values():
        assert all(r[m] is None or 0 <= r[m] <= 1 for m in ("accuracy", "roc_auc", "precision_1", "recall_1", "f1_1"))


def test_model_comparison_judges_all_models_alike(spark, small, monkeypatch):
    monkeypatch.setattr(modeling, "MODEL_KINDS", ["logistic", "linear_svm", "mlp"])
    rows = modeling.compare_models_holdout(spark, small, settings=QUICK).collect()
    found = {(r["model_name"], r["metric"]): r["value"] for r in rows}
    assert len(found) == len(rows) == 3 * 6 - 1 and ("linear_svm", "roc_auc") not in found
    assert all(v is None or 0 <= v <= 1 for v in found.values())
    predictions = modeling.train_candidate(spark, small, "logistic", settings=QUICK).toPandas()
    right = predictions["label"] == predictions["predicted_status"]
    recalls = right.groupby(predictions["label"]).mean()
    assert found["logistic", "accuracy"] == pytest.approx(right.mean())
    assert found["logistic", "hard_label_auc"] == pytest.approx(recalls.mean())


def test_exported_predictions_and_reloaded_model(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(modeling, "PRODUCTION_MODEL", "logistic")
    exported = modeling.export_test_predictions(spark, small, output_root=str(tmp_path)).toPandas()
    test = modeling.examples(spark, small).where("split = 'test'").select("ACCOUNT_NUM", "ID_NUMBER", "label").toPandas()
    columns = ["ACCOUNT_NUM", "ID_NUMBER", "label"]
    assert sorted(map(tuple, exported[columns].to_numpy())) == sorted(map(tuple, test.to_numpy()))
    both = modeling.save_and_reload_model(spark, small, model_dir=str(tmp_path / "model"))
    assert both.count() == spark.read.parquet(f"{small}/customer_features.parquet").count()
    assert both.where("prob_before = prob_after").count() == both.count()
