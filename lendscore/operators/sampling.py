"""Oversampling of the minority class: SMOTE and k-means SMOTE.

New minority rows lie on segments between a minority row and one of its k
nearest minority neighbours (Chawla et al., 2002).  k-means SMOTE (Last,
Douzas and Bacao, 2017) first clusters all rows and generates only inside
clusters where the minority is dense.

Exact nearest neighbours, without a row for each pair:

* exact copies are collapsed into distinct points with multiplicities, so a
  large group of identical rows neither lands in one task nor pairs with itself;
* the points of a group are dealt into blocks of about ``BLOCK_POINTS``, each
  packed into one row; blocks meet in pairs and are compared in NumPy;
* only a point's k best of a block are shuffled, with the sum of its distances.

The work grows with the square of a group's distinct points, in even pieces.

All draws are seeded hashes of row keys, so results do not depend on
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscore.functions.draws import int_draw, uniform_draw
from lendscore.sources.tables import materialize

BLOCK_POINTS = 8192


def _features_array(features: Sequence[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def pack_block(pdf: pd.DataFrame) -> tuple[bytes, bytes, bytes]:
    """The ids, copies and coordinates of a block of points, sorted by id."""
    pdf = pdf.sort_values("__rid")   # a stable sort by distance then breaks ties by id
    return (pdf["__rid"].to_numpy(np.int64).tobytes(), pdf["__m"].to_numpy(np.int64).tobytes(),
            np.stack(pdf["__v"].to_numpy()).astype(np.float64).tobytes())


def compare_blocks(asking: tuple, others: tuple, k: int) -> pd.DataFrame:
    """The k nearest points of one packed block for each point of another.

    ``far`` sums the distances to all rows of the other block, copies included.
    """
    own, _, a = _unpack(*asking)
    ids, copies, b = _unpack(*others)
    near_ids, near_distances, far = [], [], []
    for at in range(0, len(a), 256):
        part = a[at:at + 256]
        squares = np.zeros((len(part), len(b)))
        for column in range(a.shape[1]):
            squares += np.subtract.outer(part[:, column], b[:, column]) ** 2
        distances = np.sqrt(squares)
        far.extend(distances @ copies)
        distances[own[at:at + 256, None] == ids] = np.inf
        for row, best in zip(distances, np.argsort(distances, axis=1, kind="stable")[:, :k]):
            best = best[row[best] < np.inf]
            near_ids.append(ids[best])
            near_distances.append(row[best])
    return pd.DataFrame({"__rid": own, "far": far, "ids": near_ids, "distances": near_distances})


def _unpack(ids: bytes, copies: bytes, points: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(copies, np.int64), np.frombuffer(points, np.float64).reshape(len(ids), -1)


def nearest_points(points: DataFrame, k: int, group: str = "__group", block_points: int = BLOCK_POINTS) -> DataFrame:
    """The k nearest other points of each point inside its group, exactly.

    ``points`` has ``__rid``, ``group``, the features ``__v`` and the number
    of copies ``__m``.  Returns ``__rid``, ``far`` (the sum of its distances to
    all rows of the group) and ``near`` (distance and id, nearest first, ties
    by id; fewer than k in a small group).
    """
    sizes = points.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_points).alias("blocks"))
    dealt = points.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("__rid"), "blocks"))

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *pack_block(pdf))])

    packed = materialize(dealt.groupBy(group, "block").applyInPandas(
        pack, f"{group} {points.schema[group].dataType.simpleString()}, block long, ids binary, copies binary, points binary"),
        "packed-points")
    # Each pair of blocks meets once; neither side's points become rows.
    blocks = packed.select(group, "block")
    pairs = blocks.withColumnRenamed("block", "a").join(blocks.withColumnRenamed("block", "b"), group).where("a <= b")
    for side in "ab":
        content = packed.select(group, F.col("block").alias(side), F.struct("ids", "copies", "points").alias(f"block_{side}"))
        pairs = pairs.join(content, [group, side])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, one, other in zip(batch["a"], batch["b"], batch["block_a"], batch["block_b"]):
                one, other = (tuple(block[c] for c in ("ids", "copies", "points")) for block in (one, other))
                yield compare_blocks(one, other, k)
                if a != b:
                    yield compare_blocks(other, one, k)

    found = pairs.select("a", "b", "block_a", "block_b").mapInPandas(
        compare, "__rid long, far double, ids array<long>, distances array<double>")
    best = F.flatten(F.collect_list(F.arrays_zip(F.col("distances").alias("distance"), F.col("ids").alias("id"))))
    return found.groupBy("__rid").agg(F.sum("far").alias("far"), F.slice(F.array_sort(best), 1, k).alias("near"))


def knn_within_groups(points: DataFrame, features: Sequence[str], k: int, group: str = "__group",
                      block_points: int = BLOCK_POINTS) -> DataFrame:
    """One row per point and neighbour: ``__rid``, ``__nb_rank`` from 1, ``__nb_rid``."""
    rows = points.select("__rid", group, _features_array(features).alias("__v"), F.lit(1).cast("long").alias("__m"))
    return _ranked(nearest_points(rows, k, group, block_points))


def _ranked(nearest: DataFrame) -> DataFrame:
    return (nearest.select("__rid", F.posexplode("near").alias("at", "neighbour"))
            .select("__rid", (F.col("at") + 1).alias("__nb_rank"), F.col("neighbour.id").alias("__nb_rid")))


def _distinct_points(minority: DataFrame, features: Sequence[str], group: str, carry: Sequence[str] = ()) -> DataFrame:
    return (minority.groupBy(group, *carry, _features_array(features).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__m"))
            .withColumn("__rid", F.xxhash64(F.col(group), F.col("__v"))))


CHUNK_ROWS = 10_000


def _synthesize(pts: DataFrame, nearest: DataFrame, quotas: dict, features: Sequence[str], k: int, seed: int,
                group: str, carry: Sequence[str] = ()) -> DataFrame:
    """New rows for the minority points of each group, ``quotas[g]`` in group g.

    Each distinct point stands for m rows.  A row's k nearest other rows
    are its m - 1 copies (distance 0) followed by the distinct neighbours,
    each repeated by its own multiplicity.  Each group's rows are spread
    evenly over its rows; the remainder goes to the rows first in a seeded
    order, where copies of a point are adjacent.  A row alone in its group is
    repeated.
    """
    from lendscore.operators.ordering import running_sums
    feats = list(features)
    spark = pts.sparkSession
    nb = _ranked(nearest)
    # Neighbour slots: copies of the point first, then each distinct
    # neighbour for as many slots as it has copies.
    own = pts.select("__rid", F.col("__m").alias("__mp"))
    slots = (nb.join(pts.select(F.col("__rid").alias("__nb_rid"), F.col("__m").alias("__mq"),
                                F.col("__v").alias("__y")), "__nb_rid")
             .join(own, "__rid")
             .withColumn("__hi", F.col("__mp") - 1 + F.sum("__mq").over(
                 Window.partitionBy("__rid").orderBy("__nb_rank")
                 .rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("__rid")
             .agg(F.collect_list(F.struct((F.col("__hi") - F.col("__mq")).alias("lo"), F.col("__hi").alias("hi"),
                                          F.col("__y").alias("y"))).alias("__nbrs")))
    groups = sorted(quotas)
    sizes = {r[0]: r[1] for r in pts.groupBy(group).agg(F.sum("__m")).collect()}
    rows, off = [], 0
    for i, g in enumerate(groups):
        rows.append((g, i, int(quotas[g]), int(sizes.get(g, 0)), off, max(0, min(k, sizes.get(g, 0) - 1))))
        off += sizes.get(g, 0)
    meta = spark.createDataFrame(rows, f"{group} int, __gidx int, __q long, __mc long, __off long, __k int")
    keyed = (pts.join(F.broadcast(meta), group)
             .withColumn("__key", F.col("__gidx").cast("double") + uniform_draw(seed, F.col("__rid"))))
    ranked = running_sums(keyed, "__key", ["__m"], tiebreak=["__rid"], inclusive=False)
    before = F.col("cum___m") - F.col("__off")
    extra = F.least(F.greatest(F.col("__q") % F.col("__mc") - before, F.lit(0)), F.col("__m"))
    n_new = (F.floor(F.col("__q") / F.col("__mc")) * F.col("__m") + extra).cast("long")
    seeds = (ranked.withColumn("__n", n_new).where(F.col("__n") > 0)
             .join(slots, "__rid", "left"))
    # Two-level expansion: chunks first, spread over tasks, then rows.
    chunked = (seeds.withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.ceil(F.col("__n") / CHUNK_ROWS) - 1)))
               .repartition("__rid", "__chunk"))
    expanded = chunked.withColumn("__j", F.explode(F.sequence(
        F.col("__chunk") * CHUNK_ROWS, F.least((F.col("__chunk") + 1) * CHUNK_ROWS, F.col("__n")) - 1)))
    r = (int_draw(seed, F.col("__k"), F.col("__rid"), F.col("__j"), F.lit(1)) + 1).cast("long")
    u = uniform_draw(seed, F.col("__rid"), F.col("__j"), F.lit(2))
    picked = F.filter(F.col("__nbrs"), lambda e: (e["lo"] < F.col("__r")) & (F.col("__r") <= e["hi"]))[0]["y"]
    y = F.when((F.col("__r") <= F.col("__m") - 1) | (F.col("__k") == 0), F.col("__v")).otherwise(picked)
    new = F.zip_with(F.col("__v"), F.col("__y"), lambda a, b: a + F.col("__u") * (b - a))
    out = (expanded.withColumn("__r", r).withColumn("__u", u).withColumn("__y", y)
           .select(group, *carry, new.alias("__new")))
    return out.select(group, *carry, *[F.col("__new")[i].alias(c) for i, c in enumerate(feats)])


@dataclass
class OversampleResult:
    rows: DataFrame
    fallback: bool
    eligible_clusters: int


def smote(df: DataFrame, features: Sequence[str], label: str, minority_value, k: int = 5,
          seed: int = 3) -> DataFrame:
    """Every input row (``synthetic`` false) plus new minority rows until the
    classes are equal (``synthetic`` true); other columns of new rows are null
    except ``label``."""
    feats = list(features)
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n_min = counts.get(minority_value, 0)
    n_maj = sum(v for key, v in counts.items() if key != minority_value)
    others = [c for c in df.columns if c not in feats and c != label]
    base = df.select(label, *others, *[F.col(c).cast("double").alias(c) for c in feats],
                     F.lit(False).alias("synthetic"))
    need = n_maj - n_min
    if need <= 0 or n_min < 2:
        return base
    minority = (df.where(F.col(label) == F.lit(minority_value))
                .select(F.lit(0).alias("__group"), *[F.col(c).cast("double").alias(c) for c in feats]))
    pts = _distinct_points(minority, feats, "__group")
    k = min(k, n_min - 1)
    nearest = materialize(nearest_points(pts, k), "nearest-points")
    new = _synthesize(pts, nearest, {0: need}, feats, k, seed, "__group")
    new = new.select(F.lit(minority_value).cast(df.schema[label].dataType).alias(label),
                     *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others],
                     *[F.col(c) for c in feats], F.lit(True).alias("synthetic"))
    return base.unionByName(new.select(*base.columns))


def kmeans_smote(df: DataFrame, features: Sequence[str], label: str = "label", minority_value=1,
                 clusters: int = 100, k: int = 10, threshold: float = 1.0, seed: int = 0,
                 density_power: float | None = None) -> OversampleResult:
    """Cluster all rows, then oversample inside minority-dense clusters.

    A cluster is eligible when (majority + 1) / (minority + 1) < ``threshold``
    and it has at least two minority rows that differ.  The rows to add are shared among
    eligible clusters in proportion to density^``density_power`` / minority,
    by largest remainder, where density is the mean distance between the
    cluster's minority rows.  With no eligible cluster, plain SMOTE over all
    minority rows is used and ``fallback`` is set; a lone minority row is
    repeated.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    feats = list(features)
    power = float(len(feats) if density_power is None else density_power)
    vec = VectorAssembler(inputCols=feats, outputCol="__vec").transform(df)
    # k-means needs at least as many distinct points as clusters.
    k_clusters = max(1, df.select(*feats).distinct().limit(clusters).count())
    model = KMeans(k=k_clusters, seed=seed, featuresCol="__vec", predictionCol="cluster", maxIter=20).fit(vec)
    # Reused for the cluster statistics, the minority rows and the output.
    clustered = materialize(model.transform(vec).drop("__vec").withColumn("cluster", F.col("cluster").cast("int")),
                            "clustered-rows")
    is_min = F.col(label) == F.lit(minority_value)
    stats = clustered.groupBy("cluster").agg(F.count_if(is_min).alias("mc"), F.count_if(~is_min).alias("jc")).collect()
    n_min = sum(r["mc"] for r in stats)
    n_maj = sum(r["jc"] for r in stats)
    need = n_maj - n_min
    base = clustered.withColumn("synthetic", F.lit(False))
    if need <= 0 or not n_min:
        return OversampleResult(base, False, 0)
    minority = clustered.where(is_min)
    differ = dict(minority.groupBy("cluster", _features_array(feats)).count().groupBy("cluster").count().collect())
    eligible = {r["cluster"]: r["mc"] for r in stats
                if differ.get(r["cluster"], 0) >= 2 and (r["jc"] + 1) / (r["mc"] + 1) < threshold}
    fallback = not eligible
    if not fallback:
        minority = minority.where(F.col("cluster").isin(list(eligible)))
    minority = minority.select((F.lit(0) if fallback else F.col("cluster")).alias("__group"), "cluster", *feats)
    pts = _distinct_points(minority, feats, "__group", carry=["cluster"])
    # Equal rows share a cluster, so a point's id is unique with the cluster carried along.
    nearest = materialize(nearest_points(pts, k), "nearest-points")
    if fallback:
        quotas = {0: need}
    else:
        sums = {r[0]: r[1] for r in pts.join(nearest, "__rid").groupBy("__group")
                .agg(F.sum(F.col("__m") * F.col("far"))).collect()}
        shares = _largest_remainder(need, [(c, m, sums[c] / (m * (m - 1))) for c, m in eligible.items()], power)
        quotas = {c: q for c, q in zip(eligible, shares) if q > 0}
    new = _synthesize(pts, nearest, quotas, feats, k, seed, "__group", carry=["cluster"])
    others = [c for c in df.columns if c not in feats and c != label]
    new = new.select(F.lit(minority_value).cast(df.schema[label].dataType).alias(label),
                     *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others],
                     *[F.col(c) for c in feats], F.lit(True).alias("synthetic"),
                     F.col("cluster").cast("int").alias("cluster"))
    out = base.select(label, *others, *feats, "synthetic", "cluster")
    return OversampleResult(out.unionByName(new.select(*out.columns)), fallback, len(eligible))


def _largest_remainder(total: int, clusters: list[tuple[int, int, float]], power: float) -> list[int]:
    """Share ``total`` rows in proportion to distance^power / minority, in log space."""
    logs = []
    for _, m, distance in clusters:
        logs.append(power * math.log(distance) - math.log(m) if distance > 0 else -math.inf)
    top = max(logs)
    if math.isinf(top):
        weights = [1.0 / m for _, m, _ in clusters]
    else:
        weights = [math.exp(v - top) for v in logs]
    s = sum(weights)
    exact = [total * w / s for w in weights]
    shares = [math.floor(e) for e in exact]
    left = total - sum(shares)
    order = sorted(range(len(clusters)), key=lambda i: (-(exact[i] - shares[i]), clusters[i][0]))
    for i in order[:left]:
        shares[i] += 1
    return shares
