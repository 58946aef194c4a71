"""Default scores for customers whom the card book says nothing about.

Defaults are only seen on card holders, who differ from other customers.  A
first model learns that difference; card holders who resemble the others then
count more when the default model is fitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore import config
from lendscore.functions import risk_tier
from lendscore.operators.models import ModelSettings, ScoringModel, fit_model
from lendscore.operators.prepare import fit_feature_state
from lendscore.operators.splitting import person_split
from lendscore.session import default_output_root
from lendscore.sources import read_table
from lendscore.sources.tables import materialize

#: Predictors that only say whether and how a customer uses a card.
CARD_PREDICTORS = ("ACTIVE_CR_CARD", "INACTIVE_CR_CARD", "CR_CARD_CUST_LIMIT", "weeklyCCBLP_amt", "monthlyCCBLP")
#: Probabilities of having no card are kept this far from 0 and 1, so that no single account outweighs the rest.
MARGIN = 0.01


def _person(col: str) -> Column:
    return F.translate(col, "- ", "")


def labelled_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account once, with ``label`` (null without a card) and the person split."""
    cards = read_table(spark, tables_dir, "card_portfolio").where("cnic is not null")
    labels = cards.groupBy(_person("cnic").alias("person")).agg(
        F.coalesce(F.max(F.col("ag") > 0), F.lit(False)).cast("int").alias("label"))
    accounts = read_table(spark, tables_dir, "customer_features").dropDuplicates(["ACCOUNT_NUM"])
    return person_split(accounts.withColumn("person", _person("ID_NUMBER")).join(labels, "person", "left"), "person")


def score_customers_without_cards(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                                  settings: ModelSettings | None = None) -> DataFrame:
    """Default probabilities of accounts without a card, beside held-out card holders whose label is known.

    The fitted model is saved.  Without a defaulter to learn from, the
    probabilities are null.
    """
    rows = materialize(labelled_accounts(spark, tables_dir), "labelled-accounts")
    without, known = rows.where("label is null"), rows.where("label is not null")
    train = known.where("split = 'train'")
    numeric = [c for c in config.NUMERIC_PREDICTORS if c not in CARD_PREDICTORS]
    scored = without.withColumn("population", F.lit("no_card")).union(
        known.where("split = 'test'").withColumn("population", F.lit("held_out")))
    columns = ["ACCOUNT_NUM", "ID_NUMBER", "population", "label"]
    if train.where("label = 1").isEmpty():
        nothing = F.lit(None)
        return scored.select(*columns, nothing.cast("double").alias("default_prob"), nothing.cast("string").alias("risk_category"))

    both = train.union(without).withColumn("no_card", F.col("label").isNull().cast("int"))
    state = fit_feature_state(both, numeric=numeric)
    who = fit_model("logistic", state.transform(both, keep=["no_card"]), state.columns, settings, label="no_card")
    prob = F.least(F.greatest(F.col("default_prob"), F.lit(MARGIN)), F.lit(1 - MARGIN))
    odds = ScoringModel("logistic", state, who).score(train, keep=["ACCOUNT_NUM"]).select("ACCOUNT_NUM", (prob / (1 - prob)).alias("odds"))

    state = fit_feature_state(train, numeric=numeric)
    weighted = materialize(state.transform(train, keep=["ACCOUNT_NUM", "label"]).join(odds, "ACCOUNT_NUM"), "weighted-accounts")
    classes = weighted.groupBy("label").agg((F.lit(weighted.count() / 2) / F.sum("odds")).alias("scale"))
    weighted = weighted.join(classes, "label").withColumn("weight", F.col("odds") * F.col("scale"))
    model = ScoringModel("logistic", state, fit_model("logistic", weighted, state.columns, settings, weight="weight"))
    model.save(model_dir or f"{default_output_root(spark, tables_dir)}/models/no_card_model")
    return model.score(scored, keep=columns).select(*columns, "default_prob", risk_tier("default_prob").alias("risk_category"))
