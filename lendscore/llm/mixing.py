"""Mixing sources of text to target weights by thresholds on a hash of each document.

A source's documents are taken whole as often as its target allows; the rest
of the target is filled with the documents whose hash lies below a threshold.
The threshold is read off a histogram of words by hash bucket, and only the
bucket on the boundary is split further, so nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.llm.quality_rules import SPACES
from lendscore.llm.storage import store

#: Bits of the hash that each histogram resolves.
BITS = 10
#: Histograms, each inside the boundary bucket of the one before.
LEVELS = 3


def count_words(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; none for null, empty and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, f"[{SPACES}]+"))).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple = (5, 2, 1)) -> DataFrame:
    """Give ``sources(source)`` the weights in turn, by code point of their names, null last.

    The window sees one row per source, not their documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources(source, weight, source_size)``.

    ``share`` times all words are dealt out by weight.  No source gets more
    than ``most`` times its words; what it can't take goes to the others by
    weight.  In order of the level at which sources are full, the first level
    that the remaining sources can hold is the one that all of them share.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onwards = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("full_at", full / F.col("weight")).withColumn(
        "level", (total * F.lit(float(share)) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        / F.sum("weight").over(onwards))
    shared = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                      F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(full, F.col("weight") * F.coalesce(shared, F.lit(float("inf"))))
                         .alias("target"))


def _boundary(sized: DataFrame, opened: DataFrame, level: int) -> DataFrame:
    """(source, bucket, left, words) of the bucket in which each source's words run out."""
    shift = BITS * (LEVELS - level)
    inside = sized["source"].eqNullSafe(opened["name"]) & (F.shiftright("key", shift + BITS) == opened["bucket"])
    counts = (sized.join(opened, inside).groupBy("name", "left", F.shiftright("key", shift).alias("next"))
              .agg(F.sum("size").alias("words")))
    upto = Window.partitionBy("name").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    return counts.filter("before <= left and left < before + words").select(
        "name", F.col("next").alias("bucket"), (F.col("left") - F.col("before")).alias("left"), "words")


def mix_sources(docs: DataFrame, weights=cycled_weights, share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, taken): how many words a mix of sources takes of each document.

    ``weights`` adds a positive ``weight`` to a table with one ``source`` per
    row; ``share`` and ``most`` are as in ``source_targets``.  ``taken`` counts
    repeats: a document is taken whole zero or more times.  Documents of the
    last boundary bucket, one in a billion, are cut to what is left, so each
    source meets its target to within a word per cut document.

    One row per input row, whatever its id; other columns are ignored.  The
    hash covers id and text, so reruns agree, and equal rows are treated
    alike.  Null, empty and blank texts have size 0 and nothing is taken of
    them.  A null source is a source.
    """
    spark = docs.sparkSession
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - BITS * LEVELS)
    sized = store(spark, docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                     count_words(F.col(text_col)).alias("size"), key.alias("key")), "sized-documents")
    sources = store(spark, sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    sources = source_targets(weights(sources), share, most)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("times", times).withColumn(
        "left", F.round(F.col("target") - F.col("times") * F.col("source_size")).cast("long"))
    # Rounding up may complete another round.
    full = (F.col("left") >= F.col("source_size")) & (F.col("source_size") > 0)
    sources = store(spark, sources.withColumns({
        "times": F.col("times") + full.cast("long"), "left": F.when(full, 0).otherwise(F.col("left"))}), "source-targets")
    opened = sources.select(F.col("source").alias("name"), F.lit(0).cast("long").alias("bucket"), "left")
    for level in range(1, LEVELS + 1):
        found = store(spark, _boundary(sized, opened, level), "boundary-buckets")
        opened = found.drop("words")
    plan = sources.join(found.withColumnRenamed("left", "rest"), F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "times", "bucket", "rest", "words")
    extra = (F.when(F.col("key") < F.col("bucket"), F.col("size"))
             .when(F.col("key") == F.col("bucket"), F.floor(F.col("size") * (F.col("rest") / F.col("words")))).otherwise(0))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("times") * F.col("size") + extra).cast("long").alias("taken"))
