"""Person splits, stratified folds and class weights."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lendscore.operators import splitting as SP


def test_person_split_rule(spark):
    df = spark.createDataFrame([("0000000000001", "a"), ("0000000000001", "b"), ("0000000000031", "c"),
                                ("1234567890123", "d"), ("12345678901X3", "e")], "ID_NUMBER string, ACCOUNT_NUM string")
    got = {r["ACCOUNT_NUM"]: r["split"] for r in SP.person_split(df).collect()}
    # Keys 0, 0, 3 and 123456789012 -> test, test, train, test; a key with a letter stays in train.
    assert got == {"a": "test", "b": "test", "c": "train", "d": "test", "e": "train"}


def test_seeded_split_keeps_persons_and_ignores_partitioning(spark):
    ids = [f"{i:013d}" for i in range(3000)]
    df = spark.createDataFrame([(p, f"{p}-{j}") for p in ids for j in range(2)], "ID_NUMBER string, ACCOUNT_NUM string")
    a = {r["ACCOUNT_NUM"]: r["split"] for r in SP.train_test_split(df, seed=0).collect()}
    b = {r["ACCOUNT_NUM"]: r["split"] for r in SP.train_test_split(df.repartition(7), seed=0).collect()}
    c = {r["ACCOUNT_NUM"]: r["split"] for r in SP.train_test_split(df, seed=1).collect()}
    assert a == b and a != c
    for p in ids:
        assert a[f"{p}-0"] == a[f"{p}-1"]
    share = sum(1 for p in ids if a[f"{p}-0"] == "test") / len(ids)
    assert abs(share - 0.3) < 0.03


def test_stratified_folds_balanced(spark):
    rows = [(f"{i:013d}", "Yes" if i % 13 == 0 else "No") for i in range(1000)]
    df = spark.createDataFrame(rows, "ID_NUMBER string, defaulter string")
    out = SP.stratified_folds(df, "defaulter", k=10, seed=0).collect()
    assert len(out) == 1000 and {r["fold"] for r in out} == set(range(10))
    for cls in ("Yes", "No"):
        sizes = Counter(r["fold"] for r in out if r["defaulter"] == cls)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    again = {r["ID_NUMBER"]: r["fold"] for r in SP.stratified_folds(df.repartition(3), "defaulter", 10, 0).collect()}
    assert again == {r["ID_NUMBER"]: r["fold"] for r in out}


def test_class_weights_law(spark):
    df = spark.createDataFrame([(0,)] * 30 + [(1,)] * 10, "label int")
    w = {r["label"]: r for r in SP.class_weights(df).collect()}
    assert w[0]["weight"] == 40 / 60 and w[1]["weight"] == 2.0
    assert sum(r["n_class"] * r["weight"] for r in w.values()) == 40
    joined = SP.with_class_weight(df, "label")
    assert joined.agg(F.sum("weight")).collect()[0][0] == 40
