"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.storage import store


def _step(edges: DataFrame, larger: bool) -> DataFrame:
    """One star operation: hang neighbours under the smallest node around.

    The large step moves each node's larger neighbours, the small step its
    smaller ones and the node itself.  Minima are aggregated before the join,
    so a node with very many neighbours never meets in one task.
    """
    if larger:
        around = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = around.filter("b > a").join(least, "a").select(F.col("b"), F.col("m"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select("b", "m").union(least.select("a", "m"))
    moved = moved.toDF("a", "b")
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``.

    The component is the smallest node that links lead to.  Alternates large
    and small star operations until the links no longer change; each round is
    a written table, so lineage stays short and lost executors cost little.
    Links with a null end and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.filter("a <> b").distinct()
    before = None
    while True:
        edges = store(spark, edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = _step(_step(edges, larger=True), larger=False)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", "node")))
