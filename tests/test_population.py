"""Scores of customers without cards."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendscore.operators.evaluation import roc_auc
from lendscore.plans import population


def test_accounts_are_scored_once_and_held_out_labels_do_not_matter(spark, small, tmp_path):
    rows = population.score_customers_without_cards(spark, small, model_dir=str(tmp_path / "m")).collect()
    customers = spark.read.parquet(f"{small}/customer_features.parquet")
    cards = spark.read.parquet(f"{small}/card_portfolio.parquet")
    holders = {r[0].replace("-", "").replace(" ", "") for r in cards.select("cnic").distinct().collect() if r[0]}
    person = {r["ACCOUNT_NUM"]: r["ID_NUMBER"].replace("-", "").replace(" ", "") for r in customers.collect()}
    got = {r["ACCOUNT_NUM"]: r for r in rows}
    assert len(got) == len(rows)
    for account, who in person.items():
        if who not in holders:
            assert (got[account]["population"], got[account]["label"]) == ("no_card", None)
        elif int(who[:12]) % 10 in (0, 1, 2):
            assert got[account]["population"] == "held_out" and got[account]["label"] in (0, 1)
        else:
            assert account not in got
    assert all(0 <= r["default_prob"] <= 1 and r["risk_category"] for r in rows)

    # Give every held-out holder the other label.
    held = F.translate("cnic", "- ", "").substr(1, 12).try_cast("long") % 10 < 3
    folder = str(tmp_path / "turned")
    customers.write.parquet(f"{folder}/customer_features.parquet")
    cards.withColumn("ag", F.when(held, F.when(F.col("ag") > 0, 0).otherwise(3)).otherwise(F.col("ag"))).write.parquet(
        f"{folder}/card_portfolio.parquet")
    turned = {r["ACCOUNT_NUM"]: r for r in population.score_customers_without_cards(spark, folder).collect()}
    assert all(abs(turned[a]["default_prob"] - r["default_prob"]) < 1e-6 for a, r in got.items())
    assert any(turned[a]["label"] != r["label"] for a, r in got.items())


def test_held_out_quality(spark, data_root):
    scored = population.score_customers_without_cards(spark, os.path.join(data_root, "sf0.1")).where("population = 'held_out'")
    assert roc_auc(scored.select("label", F.col("default_prob").alias("score"))).first()["auc"] >= 0.62


def test_without_defaulters_there_are_no_scores(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/customer_features.parquet").write.parquet(f"{tmp_path}/customer_features.parquet")
    spark.read.parquet(f"{tiny}/card_portfolio.parquet").withColumn("ag", F.lit(0)).write.parquet(f"{tmp_path}/card_portfolio.parquet")
    rows = population.score_customers_without_cards(spark, str(tmp_path)).collect()
    assert rows and all(r["default_prob"] is r["risk_category"] is None for r in rows)
