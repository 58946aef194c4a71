"""Credentials in texts, and whether they are somebody's or everybody's.

Patterns find candidates.  How many owners and repositories hold the same
value across the whole corpus then tells examples that everyone copies from
credentials that look live.  Only column expressions and SQL are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.storage import store

#: Kind, a cheap test that a text may hold it, and its pattern, whose group is
#: the secret value.  Values shorter than the last number are no secrets.
KINDS = [
    ("assign", r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
     r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
    ("access", r"AKIA[A-Z0-9]{12}", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"[0-9a-f]{32}", r"([0-9a-f]{32,})", 32),
]
#: Long values that mix letters and digits.  Alone they are weak evidence, so
#: they don't count where they are copied examples.
UNNAMED = ("key", r"[A-Za-z0-9+/_-]{24}",
           r"((?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]+)", 24)
#: A value found with this many owners is a copied example.
EXAMPLE_OWNERS = 3


def find_spans(text: Column, order: int, kind: str, test: str, pattern: str, least: int) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, order, kind, value) in code points.

    Each match is taken with the gap before it, so positions are running sums.
    ``\\G`` keeps the search from starting anew inside a gap.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, found, values = (F.regexp_extract_all(text, whole, F.lit(i)) for i in (1, 2, 3))
    steps = F.zip_with(F.arrays_zip(gaps.alias("gap"), found.alias("found")), values,
                       lambda m, v: F.struct(m["gap"].alias("gap"), m["found"].alias("found"), v.alias("value")))
    span = "struct<start:int,end:int,order:int,kind:string,value:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["found"])
        new = F.struct(start.alias("start"), end.alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                       m["value"].alias("value"))
        more = F.when(F.length(m["value"]) >= least, F.array_append(state["spans"], new)).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    return F.when(text.rlike(test), F.aggregate(steps, empty, add, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{span}>"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                 owner: Column | None = None) -> DataFrame:
    """(id, spans) for every document.

    ``spans`` lists (start, end, order, kind, value, owners, repositories,
    example) by start, then kind: all named kinds, and unnamed long values
    that overlap none of them and aren't examples.  ``example`` marks
    values found with EXAMPLE_OWNERS owners or more.  ``owner`` defaults to the
    part of the repository's name before a slash.

    One row per input row, whatever its id; other columns are ignored.  Null
    and empty texts have no spans.  All null repositories count as one unknown
    owner, and as no repository.
    """
    spark = docs.sparkSession
    owner = F.substring_index(F.col(repo_col).cast("string"), "/", 1) if owner is None else owner
    docs = docs.select(F.col(id_col).alias("id"), F.col(repo_col).cast("string").alias("repo"), owner.alias("owner"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = [*KINDS, UNNAMED]
    found = docs.select("id", "repo", "owner", F.array_sort(F.concat(
        *(find_spans(F.col("text"), i, *k) for i, k in enumerate(kinds)))).alias("spans"))
    found = store(spark, found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    unnamed = len(KINDS)
    each = found.select("row", "repo", "owner", F.explode("spans").alias("s")).withColumn("hash", F.xxhash64("s.value"))
    # Distinct first, so that one value held by very many texts stays small.
    holders = each.select("hash", "owner", "repo").distinct()
    owners = holders.groupBy("hash", "owner").agg(F.count("repo").alias("repos"))
    spread = owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repositories"))
    named = F.expr(f"filter(spans, s -> s.order < {unnamed})")
    judged = each.join(spread, "hash").select("row", F.struct(
        "s.*", "owners", "repositories", (F.col("owners") >= EXAMPLE_OWNERS).alias("example")).alias("s"))
    judged = judged.groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("spans"))
    judged = judged.withColumn("named", named).select("row", F.expr(f"""filter(spans, s -> s.order < {unnamed}
        OR (NOT s.example AND NOT exists(named, n -> n.start < s.end AND s.start < n.end)))""").alias("spans"))
    none = F.expr("filter(array(struct(0 AS start, 0 AS end, 0 AS order, '' AS kind, '' AS value, 0L AS owners, "
                  "0L AS repositories, false AS example)), s -> false)")
    return found.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span that isn't an example replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                                                          state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], before, F.lit(mark)).alias("out")))

    live = F.filter(spans, lambda s: ~s["example"])
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text) - s["at"]))
    return F.when(F.size(live) > 0, F.aggregate(live, start, cut, rest)).otherwise(text)
