"""Near-duplicate documents by MinHash bands of their word shingles.

Every document is listed under a hash of each band of minima, so that only
documents with much in common meet, however many share single shingles.  The
Jaccard similarity estimated on the smallest hashes of the union drops most
pairs, and the rest are decided on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.components import components
from lendscore.llm.storage import store

#: Sketch size.  Of the k smallest hashes of a union, about 80% belong to both
#: sets at a similarity of 0.8 (standard deviation: 2.3 of 32).
SKETCH = 32
#: Two sketches of similar documents share at least this many values (six
#: standard deviations below the mean).
SHARED = 12
#: Bands, and minima in a band.  At a similarity of 0.8 a band agrees with
#: probability 0.8 ** 5, so three pairs in a million agree in none of them;
#: at 0.03, as between unrelated texts, one pair in a million agrees in any.
BANDS, MINIMA = 32, 5
#: Odd factors that put the shingles in a new order for every minimum, and
#: those that join the minima of a band.
ORDERS = np.array([xxhash.xxh3_64_intdigest(b"order %d" % i) | 1 for i in range(BANDS * MINIMA)], np.uint64).astype(np.uint32)
JOIN = np.array([xxhash.xxh3_64_intdigest(b"join %d" % i) | 1 for i in range(BANDS * MINIMA)], np.uint64).reshape(BANDS, MINIMA)
#: Rounds in which each list's members are compared with one of them go on
#: while they find a link for every few entries of the lists still open.
WORTHWHILE = 5
#: In the end, lists with up to this many members outside their largest
#: component form all open pairs; the members of longer lists are compared
#: under an exact bound.
FEW = 20


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``width``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.int64)
    joined = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, set(joined)), np.uint64)
    return np.unique(found.view(np.int64))


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash for each band of minima of a set of shingle hashes; none for an empty set."""
    if not len(hashes):
        return hashes
    short = (hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(ORDERS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 1024):   # long texts take no more memory
        least = np.minimum(least, (short[at:at + 1024, None] * ORDERS).min(axis=0))
    return (least.reshape(BANDS, MINIMA) * JOIN).sum(axis=1, dtype=np.uint64).view(np.int64)


def _sketch_udf(width: int):
    @F.pandas_udf("n_shingles long, set_key binary, sketch array<long>, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(t, width) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets],
                             "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                             "sketch": [s[:SKETCH] for s in sets],
                             "bands": [band_hashes(s) for s in sets]})
    return sketch


def _hashes_udf(width: int):
    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, width) for t in texts])
    return hashes


def _index(classes: DataFrame) -> DataFrame:
    """(value, doc, n): the inverted lists of the bands, without those of a single document."""
    values = classes.select(F.explode("bands").alias("value"), "doc", "n")
    common = values.groupBy("value").agg(F.count("*").alias("docs")).filter("docs > 1")
    return values.join(common.select("value"), "value")


def _similar(a: Column, b: Column, share: int) -> Column:
    """100 * |a and b| >= share * |a or b| on two arrays of distinct hashes."""
    both = F.size(F.array_intersect(a, b))
    return F.lit(100) * both >= F.lit(share) * (F.size(a) + F.size(b) - both)


def _estimated(a: Column, b: Column) -> Column:
    """Whether the union's sketch allows the pair: SHARED of its values in both sets.

    For sketches that hold whole sets the estimate is at least the truth.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return both * F.lit(SKETCH) >= F.lit(SHARED) * F.size(union)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that the estimate on their sketches allows."""
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc").alias(end), F.col("sketch").alias(f"s{end}")), end)
    return store(pairs.sparkSession, pairs.filter(_estimated(F.col("sa"), F.col("sb"))).select("a", "b"), "likely-pairs")


def _short_list_pairs(members: DataFrame) -> DataFrame:
    """Pairs of members of a list that lie in different components; one of each pair is outside ``main``."""
    minor = members.filter("c <> main").select("value", *(F.col(x).alias(y) for x, y in zip(("doc", "n", "c"), "bmd")))
    return members.join(minor, "value").filter("c <> d and (c = main or c < d)")


def _open_pairs(members: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that may still be similar, by their full sets.

    ``members`` gives each document still in question its component ``c``.
    Shingles are ordered from rare to common.  Everything before the first
    shingle that two documents share is in one of them only, which leaves a
    bound on what they have in common; only pairs within the bound are formed.
    Near copies of one text that changes set apart meet late, at common
    shingles, so a large group of them makes few pairs.
    """
    # Written first: otherwise Spark moves the hashing below the join, to all documents.
    sets = store(docs.sparkSession, docs.join(members, "doc").select("doc", "c", _hashes_udf(width)("text").alias("set")), "full-sets")
    shingles = sets.select("doc", "c", F.size("set").alias("n"), F.explode("set").alias("value"))
    common = shingles.groupBy("value").agg(F.count("*").alias("docs"), F.min("c").alias("lo"), F.max("c").alias("hi"))
    per_doc = (shingles.join(common.filter("docs > 1"), "value").groupBy("doc", "c", "n")
               .agg(F.sort_array(F.collect_list(F.struct("docs", "value", (F.col("lo") < F.col("hi")).alias("open")))).alias("shared")))
    # Shingles of one document alone come first; similar sets share one of the first n - share% of n + 1.
    entries = (per_doc.select("doc", "c", "n", (F.col("n") - F.size("shared")).alias("own"), F.posexplode("shared").alias("i", "s"))
               .withColumn("rest", F.col("n") - F.col("own") - F.col("i")).filter(f"s.open and 100 * rest >= {share} * n")
               .select("doc", "c", "n", "rest", F.col("s.value").alias("value")))
    # What two sets of n and m shingles must share, times 100 + share, is share * (n + m).
    entries = entries.withColumn("most", F.expr(f"{100 + share} * rest div {share} - n"))
    entries = store(docs.sparkSession, entries, "first-shingles")
    sizes = entries.groupBy("value", "c").agg(F.count("*").alias("docs"), F.min("n").alias("least"))
    lists = sizes.groupBy("value").agg(F.max_by("c", F.struct("docs", "c")).alias("main"), F.min("least").alias("least"))
    entries = entries.join(lists, "value").filter("most >= least").drop("least")
    minor = entries.filter("c <> main").select("value", *(F.col(x).alias(y) for x, y in zip(("doc", "c", "n", "most"), "bdmk")))
    fits = (F.col("n") <= F.col("k")) & (F.col("m") <= F.col("most"))
    pairs = entries.join(minor, (entries["value"] == minor["value"]) & fits & F.expr("c <> d and (c = main or c < d)"))
    return pairs.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()


def _verified(likely: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""
    # As a written table their size is known, and Spark sends a short list to the texts, not the texts to the list.
    ends = store(docs.sparkSession, likely.select(F.col("a").alias("doc")).union(likely.select("b")).distinct(), "compared-documents")
    sets = docs.join(ends, "doc", "left_semi").select("doc", _hashes_udf(width)("text").alias("set"))
    for end in ("a", "b"):
        likely = likely.join(sets.select(F.col("doc").alias(end), F.col("set").alias(f"s{end}")), end)
    return likely.filter(_similar(F.col("sa"), F.col("sb"), share)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    share: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept): the group of similar texts each document is in.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``share`` percent or more.  ``component_id`` is the
    smallest id reachable by links and ``kept`` marks that document.

    One row per input row; other columns are ignored.  Null, empty and blank
    texts have no shingles and link with nothing.  Rows that repeat an id are
    one document, linked if any of its texts is.  A row with a null id has a
    null component and is kept.

    Equal sets are one class from the start, so copies are never paired.  Then
    each inverted list compares its members with one of them, in rounds with
    other choices while that finds links.  Pairs that still lie in different
    components are formed last: all of them in short lists, in long ones those
    that an exact bound on the full sets leaves open.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    table = store(spark, docs.select("doc", _sketch_udf(width)("text").alias("s")).select("doc", "s.*"), "sketches")
    classes = (table.filter("n_shingles > 0 and doc is not null").groupBy("set_key")
               .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
                    F.first("bands").alias("bands")))
    classes = store(spark, classes, "classes")
    lists = store(spark, _index(classes), "lists")

    near = F.expr(f"c <> d and 100 * least(n, m) >= {share} * greatest(n, m)")
    members, links, turn = lists.withColumn("c", F.col("doc")), None, 0
    while True:
        hub = members.groupBy("value").agg(F.min_by(F.struct("doc", "n", "c"), F.xxhash64("doc", "value", F.lit(turn))).alias("h"))
        hub = hub.select("value", F.col("h.doc").alias("b"), F.col("h.n").alias("m"), F.col("h.c").alias("d"))
        pairs = members.join(hub, "value").filter(near).select(
            F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()
        new = store(spark, _verified(_likely(pairs, classes), docs, width, share), "verified-links")
        links = new if links is None else links.union(new)
        found = store(spark, components(links), "components")
        members = lists.join(found.toDF("doc", "c"), "doc", "left").select("value", "doc", "n", F.coalesce("c", "doc").alias("c"))
        still_open = members.groupBy("value").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo < hi")
        members = store(spark, members.join(still_open.select("value"), "value", "left_semi"), "open-lists")
        turn += 1
        if new.count() * WORTHWHILE <= members.count():
            break
    sizes = members.groupBy("value", "c").agg(F.count("*").alias("docs"))
    sizes = sizes.groupBy("value").agg(F.max_by("c", F.struct("docs", "c")).alias("main"), (F.sum("docs") - F.max("docs")).alias("others"))
    members = store(spark, members.join(sizes, "value"), "open-members")
    short = _short_list_pairs(members.filter(F.col("others") <= FEW)).filter(near)
    short = _likely(short.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct(), classes)
    in_long_lists = store(spark, members.filter(F.col("others") > FEW).select("doc", "c").distinct(), "members-of-long-lists")
    rest = _open_pairs(in_long_lists, docs, width, share)
    new = _verified(store(spark, short.union(rest).distinct(), "open-pairs"), docs, width, share)
    found = store(spark, components(store(spark, links.union(new), "all-links")), "components")

    groups = (classes.join(found.toDF("doc", "c"), "doc", "left")
              .select("set_key", F.coalesce("c", "doc").alias("component")))
    groups = groups.withColumn("linked", F.lit(True))
    whole = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc"))
    out = table.join(groups, "set_key", "left").withColumn("component", F.when(F.col("doc").isNotNull(), whole))
    return out.select(F.col("doc").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                      F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept"))
