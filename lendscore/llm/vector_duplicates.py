"""Nearly equal embedding vectors, found with small-world graphs per shard.

Vectors of one label are dealt to shards of bounded size, each with its own
graph.  Every vector queries every shard of its label, so each pair of vectors has two
chances to meet.  Beams are widened
until an audit against brute force passes, and every link is confirmed by its
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.components import components
from lendscore.llm.small_world import SmallWorld
from lendscore.llm.storage import store

#: Vectors in a shard, on average.
SHARD = 16_384
#: First beam width, queries audited per shard, share of true links to find.
BEAM, AUDITED, RECALL = 64, 256, 0.995
#: Cosines in single precision differ from the exact ones by less.
SLACK = 1e-4


def find_links(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of ``least`` or more; both inputs in double precision.

    The beam doubles for all queries while the audited ones miss links, and
    grows fourfold for single queries while all that it holds are links.
    """
    scale = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    units, nodes = scale(queries), scale(exact)
    audited = np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int))
    true = (units[audited] @ nodes.T >= least).sum(1)
    todo, beam, pairs = np.arange(len(queries)), BEAM, []
    while len(todo):
        ids, sims = graph.search(units[todo], beam)
        close = (ids >= 0) & (sims >= least - SLACK)
        full = close.all(1) & (ids.shape[1] < len(nodes))
        row, col = np.nonzero(close)
        q, x = todo[row], ids[row, col]
        sure = np.concatenate([np.einsum("pd,pd->p", units[q[i:i + 65536]], nodes[x[i:i + 65536]])
                               for i in range(0, len(q), 65536)] or [np.empty(0)]) >= least
        q, x = q[sure], x[sure]
        checked = np.isin(audited, todo[~full])
        found = np.bincount(q, minlength=len(queries))[audited][checked].sum()
        if found < RECALL * true[checked].sum() and beam < len(nodes):
            beam *= 2
            continue
        done = ~np.isin(q, todo[full])
        pairs.append((q[done], x[done]))
        todo, beam = todo[full], beam * 4
    return tuple(np.concatenate(p) for p in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))


def _least_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node that links within this task lead to, for each of ``size`` nodes."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    graph, order = SmallWorld.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    return pd.DataFrame({
        "part": [rows["part"].iloc[0]], "shard": [rows["shard"].iloc[0]], "graph": [graph.to_bytes()],
        "nodes": [rows["node"].to_numpy(np.int64)[order].tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
        "vectors": [vectors[order].tobytes()]})


def _search(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                sides = []
                for graph, nodes, copies, vectors in ((r.graph, r.nodes, r.copies, r.vectors),
                                                      (r.graph2, r.nodes2, r.copies2, r.vectors2)):
                    nodes = np.frombuffer(nodes, np.int64)
                    sides.append((graph, nodes, np.frombuffer(copies, np.int64), np.frombuffer(vectors).reshape(len(nodes), -1)))
                (graph, a, a_copies, a_vectors), (graph2, b, b_copies, b_vectors) = sides
                # Both shards query each other: a link missed one way is found the other way.
                y, x = find_links(SmallWorld.from_bytes(graph), a_vectors, b_vectors, least)
                if r.shard != r.shard2:
                    x2, y2 = find_links(SmallWorld.from_bytes(graph2), b_vectors, a_vectors, least)
                else:
                    x2, y2 = y, x
                pairs = np.unique(np.concatenate([x, x2]) * len(b) + np.concatenate([y, y2]))
                x, y = pairs // len(b), pairs % len(b)
                other = a[x] != b[y]
                x, y = x[other], y[other]
                ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
                root = _least_reachable(at[:len(a)][x], at[len(a):][y], len(ids))
                counted = [(a, np.bincount(x, b_copies[y], len(a)))]
                if r.shard != r.shard2:
                    counted.append((b, np.bincount(y, a_copies[x], len(b))))
                for nodes, n in counted:
                    yield pd.DataFrame({"node": nodes, "links": n.astype(np.int64),
                                        "root": ids[root[np.searchsorted(ids, nodes)]]})
    return run


def vector_duplicates(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept): the group of nearly equal vectors each vector is in.

    Vectors of equal label and length are linked at a cosine of ``least`` or
    more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks it.

    One row per input row; other columns are ignored.  Vectors with a null
    label, and those that are null, empty, zero or hold null or non-finite
    numbers, link with nothing.  Rows with a null id have no links, a null
    component and are kept.  Equal vectors are compared once and counted as
    often as they occur; rows that repeat an id count as separate vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.expr("""id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
        AND exists(embedding, x -> x <> 0)""")
    good = rows.filter(F.coalesce(usable, F.lit(False)))
    classes = good.groupBy("label", "embedding").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
    classes = store(spark, classes.withColumn("part", F.concat_ws(":", F.size("embedding"), "label")), "distinct-vectors")
    shards = classes.groupBy("part").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = classes.join(shards, "part").withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
    graphs = dealt.select("part", "shard", "node", "copies", "embedding").groupBy("part", "shard").applyInPandas(
        _build, "part string, shard long, graph binary, nodes binary, copies binary, vectors binary")
    graphs = store(spark, graphs, "graphs")
    second = graphs.select("part", *(F.col(c).alias(f"{c}2") for c in graphs.columns if c != "part"))
    # One row holds two whole shards, so each gets a task of its own.
    runs = graphs.join(second, "part").filter("shard <= shard2").repartition("part", "shard", "shard2")
    found = store(spark, runs.mapInPandas(_search(least), "node long, links long, root long"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.filter("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    per_class = (classes.select("label", "embedding", "node", "copies").join(counts, "node")
                 .join(groups.toDF("node", "component"), "node", "left")
                 .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"),
                         F.coalesce("component", "node").alias("component")))
    out = rows.join(per_class.withColumn("known", F.lit(True)), ["label", "embedding"], "left")
    out = out.withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.col("component").cast("long").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
