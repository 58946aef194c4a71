"""Nearest neighbours, SMOTE and k-means SMOTE on built rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from lendscore.operators import sampling as S


def _points(spark, n, groups, seed=1):
    rnd = random.Random(seed)
    rows = [(i, i % groups, rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(n)]
    # Exact copies of a point and a tie in distance.
    rows.append((n, 0, rows[0][2], rows[0][3], rows[0][4]))
    return spark.createDataFrame(rows, "__rid long, __group int, a double, b double, c double")


def _brute(rows, k):
    out = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    for g, pts in by_group.items():
        for p in pts:
            d = sorted((math.dist(p[2:], q[2:]), q[0]) for q in pts if q[0] != p[0])
            out[p[0]] = [q for _, q in d[:k]]
    return out


def test_knn_equals_brute_force(spark):
    pts = _points(spark, 300, 3)
    rows = [tuple(r) for r in pts.collect()]
    expected = _brute(rows, 4)
    # Small blocks, so that neighbours come from many of them.
    got_rows = S.knn_within_groups(pts, ["a", "b", "c"], 4, block_points=20).collect()
    got = {}
    for r in sorted(got_rows, key=lambda r: (r["__rid"], r["__nb_rank"])):
        got.setdefault(r["__rid"], []).append(r["__nb_rid"])
    assert got == expected


def test_knn_small_group_caps_k(spark):
    pts = spark.createDataFrame([(1, 0, 0.0), (2, 0, 1.0), (3, 1, 5.0)], "__rid long, __group int, a double")
    got = S.knn_within_groups(pts, ["a"], 5).collect()
    assert sorted((r["__rid"], r["__nb_rid"]) for r in got) == [(1, 2), (2, 1)]


def test_smote_golden(spark):
    rows = [("No", float(i), float(-i)) for i in range(8)] + [("Yes", 0.0, 0.0), ("Yes", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "Defaulter string, x double, y double")
    out = S.smote(df, ["x", "y"], "Defaulter", "Yes", k=5, seed=3)
    new = out.where("synthetic").collect()
    assert len(new) == 6
    for r in new:
        assert r["Defaulter"] == "Yes"
        assert abs(r["x"] - r["y"]) < 1e-12 and 0.0 <= r["x"] <= 1.0
    originals = sorted(tuple(r) for r in out.where("not synthetic").drop("synthetic").collect())
    assert originals == sorted(rows)


def test_smote_is_repeatable_and_partition_independent(spark):
    rnd = random.Random(5)
    rows = [("No", rnd.random(), rnd.random()) for _ in range(60)] + [("Yes", rnd.random(), rnd.random())
                                                                       for _ in range(9)]
    df = spark.createDataFrame(rows, "Defaulter string, x double, y double")
    a = sorted(tuple(r) for r in S.smote(df, ["x", "y"], "Defaulter", "Yes").collect())
    b = sorted(tuple(r) for r in S.smote(df.repartition(5), ["x", "y"], "Defaulter", "Yes").collect())
    assert a == b
    counts = {}
    for r in a:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert counts["Yes"] == counts["No"] == 60


def test_smote_new_rows_lie_on_neighbour_segments(spark):
    rnd = random.Random(11)
    minority = [(rnd.random(), rnd.random()) for _ in range(12)]
    rows = [("No", rnd.random(), rnd.random()) for _ in range(40)] + [("Yes", x, y) for x, y in minority]
    df = spark.createDataFrame(rows, "Defaulter string, x double, y double")
    new = [(r["x"], r["y"]) for r in S.smote(df, ["x", "y"], "Defaulter", "Yes", k=3).where("synthetic").collect()]
    assert len(new) == 28
    for p in new:
        ok = False
        for a in minority:
            near = sorted(minority, key=lambda q: math.dist(a, q))[1:4]
            for b in near:
                cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
                inside = min(a[0], b[0]) - 1e-9 <= p[0] <= max(a[0], b[0]) + 1e-9
                ok = ok or (abs(cross) < 1e-9 and inside)
        assert ok


def test_kmeans_smote_balances_and_keeps_originals(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(200):
        rows.append((f"A{i}", 0, rnd.gauss(0, 1), rnd.gauss(0, 1)))
    for i in range(40):  # a dense minority blob far from the majority
        rows.append((f"B{i}", 1, 6 + rnd.gauss(0, 0.3), 6 + rnd.gauss(0, 0.3)))
    df = spark.createDataFrame(rows, "ACCOUNT_NUM string, label int, f1 double, f2 double")
    res = S.kmeans_smote(df, ["f1", "f2"], "label", 1, clusters=6, k=5)
    out = res.rows
    counts = {(r["label"], r["synthetic"]): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    assert counts[(1, False)] + counts[(1, True)] == counts[(0, False)]
    assert not res.fallback and res.eligible_clusters >= 1
    orig = sorted((r["ACCOUNT_NUM"], r["label"], r["f1"], r["f2"]) for r in out.where("not synthetic").collect())
    assert orig == sorted(rows)
    new = out.where("synthetic")
    assert new.where(F.col("ACCOUNT_NUM").isNotNull()).count() == 0
    assert new.agg(F.min("f1")).collect()[0][0] > 3.0


def test_kmeans_smote_falls_back_without_dense_cluster(spark):
    rnd = random.Random(4)
    rows = [(0, rnd.random(), rnd.random()) for _ in range(100)] + [(1, rnd.random(), rnd.random()) for _ in range(5)]
    df = spark.createDataFrame(rows, "label int, f1 double, f2 double")
    res = S.kmeans_smote(df, ["f1", "f2"], "label", 1, clusters=2, k=3)
    assert res.fallback
    c = {r["label"]: r["count"] for r in res.rows.groupBy("label").count().collect()}
    assert c[0] == c[1] == 100


def test_kmeans_smote_repeats_a_lone_minority_row(spark):
    rows = [(0, float(i), 0.0) for i in range(30)] + [(1, 7.5, 3.0)]
    res = S.kmeans_smote(spark.createDataFrame(rows, "label int, f1 double, f2 double"), ["f1", "f2"], clusters=3)
    assert res.fallback
    assert [(r["f1"], r["f2"]) for r in res.rows.where("label = 1").collect()] == [(7.5, 3.0)] * 30


def test_kmeans_smote_needs_rows_that_differ(spark):
    """A cluster of copies alone is not eligible; one with two points is."""
    far = [(0, float(i), 0.0) for i in range(30)]
    copies = spark.createDataFrame(far + [(1, 500.0, 500.0)] * 5, "label int, f1 double, f2 double")
    res = S.kmeans_smote(copies, ["f1", "f2"], clusters=2)
    assert res.fallback and res.rows.where("label = 1 and f1 = 500 and f2 = 500").count() == 30
    two = spark.createDataFrame(far + [(1, 500.0, 500.0)] * 4 + [(1, 501.0, 500.0)], "label int, f1 double, f2 double")
    res = S.kmeans_smote(two, ["f1", "f2"], clusters=2)
    assert not res.fallback and res.eligible_clusters == 1 and res.rows.where("label = 1").count() == 30


def test_largest_remainder_shares_exactly():
    shares = S._largest_remainder(10, [(0, 2, 1.0), (1, 4, 2.0), (2, 3, 0.0)], power=2.0)
    assert sum(shares) == 10 and shares[2] == 0


def test_kmeans_smote_rows_carry_anchor_cluster(spark):
    rnd = random.Random(4)
    rows = [(0, rnd.random(), rnd.random()) for _ in range(100)] + [(1, rnd.random(), rnd.random()) for _ in range(5)]
    df = spark.createDataFrame(rows, "label int, f1 double, f2 double")
    res = S.kmeans_smote(df, ["f1", "f2"], "label", 1, clusters=2, k=3)
    assert res.rows.where("synthetic and cluster is null").count() == 0


def test_smote_with_many_exact_copies(spark):
    # A heavy group of identical defaulters next to a few distinct ones.
    rows = [("No", float(i), 0.0) for i in range(80)]
    rows += [("Yes", 5.0, 5.0)] * 30 + [("Yes", 0.0, 1.0), ("Yes", 1.0, 0.0), ("Yes", 9.0, 9.0)]
    df = spark.createDataFrame(rows, "Defaulter string, x double, y double")
    out = S.smote(df, ["x", "y"], "Defaulter", "Yes", k=5)
    new = [(r["x"], r["y"]) for r in out.where("synthetic").collect()]
    assert len(new) == 80 - 33
    distinct = [(0.0, 1.0), (1.0, 0.0), (9.0, 9.0)]
    copies_rows = [p for p in new if p == (5.0, 5.0)]
    # Each copy of (5, 5) has at least five copies as nearest neighbours, so
    # every row it anchors is (5, 5) itself; other rows lie on segments.
    assert len(copies_rows) >= 30
    for p in new:
        if p == (5.0, 5.0):
            continue
        assert any(abs((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])) < 1e-9
                   for a in distinct for b in distinct + [(5.0, 5.0)] if a != b)
    again = sorted((r["x"], r["y"]) for r in S.smote(df.repartition(4), ["x", "y"], "Defaulter", "Yes", k=5)
                   .where("synthetic").collect())
    assert again == sorted(new)


def test_knn_with_concentrated_points(spark):
    rnd = random.Random(8)
    rows = [(i, 0, rnd.gauss(0, 0.01), rnd.gauss(0, 0.01), 0.0) for i in range(240)]
    rows += [(240 + i, 0, 5 + rnd.gauss(0, 1), 5 + rnd.gauss(0, 1), 1.0) for i in range(40)]
    pts = spark.createDataFrame(rows, "__rid long, __group int, a double, b double, c double")
    got = {}
    for r in sorted(S.knn_within_groups(pts, ["a", "b", "c"], 3, block_points=10).collect(),
                    key=lambda r: (r["__rid"], r["__nb_rank"])):
        got.setdefault(r["__rid"], []).append(r["__nb_rid"])
    assert got == _brute(rows, 3)


def test_distance_sums_count_copies(spark):
    rows = [(1, 0, [0.0, 0.0], 3), (2, 0, [3.0, 4.0], 2), (3, 0, [0.0, 1.0], 1)]
    pts = spark.createDataFrame(rows, "__rid long, __group int, __v array<double>, __m long")
    got = {r["__rid"]: r["far"] for r in S.nearest_points(pts, 1, block_points=1).collect()}
    want = {p[0]: sum(math.dist(p[2], q[2]) * q[3] for q in rows) for p in rows}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-12 for i in want)
