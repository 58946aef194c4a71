"""Metrics, ROC and the bucketed running sums, against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lendscore.operators import evaluation as EV
from lendscore.operators.ordering import global_rank, running_sums


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame([(0, 0.1, 0), (0, 0.4, 0), (1, 0.4, 0), (1, 0.8, 1)],
                                 "label int, score double, prediction int")


def test_golden_metrics(golden):
    assert EV.accuracy(golden).collect()[0]["accuracy"] == 0.75
    rep = {r["class_name"]: r for r in EV.classification_report(golden).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert abs(rep["1"]["f1"] - 2 / 3) < 1e-12
    assert rep["macro avg"]["support"] == 4 and rep["0"]["support"] == 2
    assert EV.roc_auc(golden).collect()[0]["auc"] == 0.875
    assert EV.hard_label_auc(golden).collect()[0]["hard_auc"] == 0.75


def test_confusion_includes_empty_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in EV.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}
    rep = {r["class_name"]: r for r in EV.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0
    assert EV.hard_label_auc(df).collect()[0]["hard_auc"] is None


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    total = 0.0
    for p, n in itertools.product(pos, neg):
        total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_auc_and_curve_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.random() < 0.3 and 1 or 0, round(rnd.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "label int, score double")
    auc = EV.roc_auc(df).collect()[0]["auc"]
    assert abs(auc - _brute_auc(rows)) < 1e-12
    curve = EV.roc_curve(df).orderBy("step").collect()
    P = sum(1 for y, _ in rows if y == 1)
    N = len(rows) - P
    assert curve[0]["step"] == 0 and curve[0]["fpr"] == 0.0 and curve[0]["threshold"] is None
    assert len(curve) == len({s for _, s in rows}) + 1
    for prev, cur in zip(curve, curve[1:]):
        assert cur["fpr"] >= prev["fpr"] and cur["tpr"] >= prev["tpr"]
        t = cur["threshold"]
        assert abs(cur["tpr"] - sum(1 for y, s in rows if y == 1 and s >= t) / P) < 1e-12
        assert abs(cur["fpr"] - sum(1 for y, s in rows if y == 0 and s >= t) / N) < 1e-12
    assert curve[-1]["fpr"] == 1.0 and curve[-1]["tpr"] == 1.0
    trapezoid = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert abs(trapezoid - auc) < 1e-12


def test_drop_intermediate_keeps_ends(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.2)]
    df = spark.createDataFrame(rows, "label int, score double")
    full = EV.roc_curve(df).count()
    thin = EV.roc_curve(df, drop_intermediate=True).orderBy("step").collect()
    assert len(thin) < full
    assert thin[0]["step"] == 0 and thin[-1]["fpr"] == 1.0


def test_running_sums_equal_sequential(spark):
    rnd = random.Random(3)
    rows = [(i, float(rnd.randint(0, 40)), rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, key double, v long").repartition(7)
    out = {r["id"]: r["cum_v"] for r in running_sums(df, "key", ["v"], tiebreak=["id"], buckets=9).collect()}
    running = 0
    for i, key, v in sorted(rows, key=lambda r: (r[1], r[0])):
        running += v
        assert out[i] == running
    ranks = {r["id"]: r["rank"] for r in global_rank(df, "key", ["id"], buckets=5).collect()}
    expected = {i: pos for pos, (i, *_rest) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert ranks == expected


def test_histogram_laws(spark):
    df = spark.createDataFrame([(0.0,), (0.05,), (0.5,), (1.0,), (None,)], "p double")
    h = EV.prediction_histogram(df, "p", 10).orderBy("bin").collect()
    assert len(h) == 10 and sum(r["n"] for r in h) == 4
    assert h[0]["n"] == 2 and h[-1]["n"] == 1 and h[5]["n"] == 1
    same = EV.prediction_histogram(spark.createDataFrame([(0.3,), (0.3,)], "p double"), "p", 10).collect()
    assert {r["bin"]: r["n"] for r in same}[1] == 2


def test_no_single_partition_window_in_roc(spark):
    df = spark.range(100).select((F.col("id") % 2).cast("int").alias("label"), (F.col("id") / 100).alias("score"))
    plan = EV.roc_curve(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
