"""Text statistics and quality rules whose thresholds adapt to the corpus.

Fixed cutoffs reject one language's normal prose and miss another source's
junk.  Here each statistic has upper and lower fences taken from its own
distribution per language and source, held in quantile sketches that merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.storage import store

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Ratios that the adaptive rules watch, each with the least distance between
#: its middle half and a fence, so that very even groups don't reject texts
#: for tiny deviations.
RATIOS = {
    "word_length": 1.5,
    "symbols_per_word": 0.1,
    "duplicate_lines": 0.3,
    "repeated_words": 0.3,
    "upper_share": 0.2,
    "distinct_words": 0.3,
}
#: Fences lie this many interquartile ranges outside the quartiles.
REACH = 4.0
#: With this many texts, a group's own quartiles weigh as much as those of its
#: language, and a language's as much as those of the corpus.  It is small, as
#: sources of one language may differ more than the texts of either.
EVEN_TEXTS = 20


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_upper``, ``n_distinct``.

    Words are runs of anything but ASCII white space; null texts count as
    empty.  ``n_repeat_words`` counts the words that lie in a three-word window
    found twice or more in the text.  ``docs`` must not hold these names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(text, SPACES, "")
    out = docs.withColumns({
        "_words": F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != ""),
        "_lines": F.filter(F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("x"), F.translate(x, SPACES, "").alias("b"))),
                           lambda x: x["b"] != ""),
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long"),
        "n_upper": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_distinct": F.size(F.array_distinct("_words")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""CASE WHEN size(_words) > 3 THEN transform(sequence(1, size(_words) - 2),
            i -> xxhash64(element_at(_words, i), element_at(_words, i + 1), element_at(_words, i + 2))) END"""),
    }).drop("_lines", "_words")
    # Sorting (window, position) pairs puts equal windows side by side; texts
    # without any equal windows skip it.
    out = out.withColumn("_sorted", F.expr("""CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN array_sort(transform(_windows, (h, i) -> struct(h, i))) END""")).drop("_windows")
    out = out.withColumn("_at", F.expr("""array_sort(transform(filter(_sorted, (x, k) ->
        x.h = get(_sorted, k - 1).h OR x.h = get(_sorted, k + 1).h), x -> x.i))""")).drop("_sorted")
    # Each window adds the words up to the next repeated window, three at most.
    covered = F.expr("""aggregate(_at, struct(0L AS n, -3 AS last),
        (s, i) -> struct(s.n + least(3, i - s.last) AS n, i AS last), s -> s.n)""")
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))


def _with_ratios(stats: DataFrame) -> DataFrame:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return stats.withColumns({
        "word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": per_word("n_repeat_words"),
        "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
        # Long texts use fewer distinct words; the root keeps lengths comparable.
        "distinct_words": F.col("n_distinct") / F.pow(F.greatest("n_words", F.lit(1)), F.lit(0.75)),
    })


def adaptive_fences(stats: DataFrame) -> DataFrame:
    """(lang, source, <ratio>_low, <ratio>_high) from mergeable quantile sketches.

    Sketches are built per language and source, then merged per language and
    for the corpus, so the texts are read once.  Small groups lean on their
    language and small languages on the corpus, by a weight that grows evenly
    with their texts.
    """
    own = stats.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS))
    own = store(stats.sparkSession, own, "quantile-sketches")
    merged = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)]
    rename = {c: f"lang_{c}" for c in ("texts", *RATIOS)}
    by_lang = own.groupBy("lang").agg(*merged).withColumnsRenamed(rename)
    corpus = own.agg(*merged).withColumnsRenamed({c: f"all_{c}" for c in ("texts", *RATIOS)})
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"]).join(F.broadcast(corpus))
    columns = [F.col("lang"), F.col("source")]
    own_weight, lang_weight = (F.col(n) / (F.col(n) + EVEN_TEXTS) for n in ("texts", "lang_texts"))

    def blended(ratio: str, q: float) -> Column:
        own, lang, whole = (F.kll_sketch_get_quantile_double(F.col(level + ratio), F.lit(q)) for level in ("", "lang_", "all_"))
        return own_weight * own + (1 - own_weight) * (lang_weight * lang + (1 - lang_weight) * whole)

    for r, least in RATIOS.items():
        q1, q3 = blended(r, 0.25), blended(r, 0.75)
        reach = F.greatest(F.lit(REACH) * (q3 - q1), F.lit(least))
        columns += [(q1 - reach).alias(f"{r}_low"), (q3 + reach).alias(f"{r}_high")]
    return joined.select(*columns)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """(id, statistics, base_failed, kept) for every document.

    ``base_failed`` marks texts under 50 words and texts that mostly repeat
    themselves.  ``kept`` also asks that every ratio lies within the fences of
    the text's language and source; the fences come from the texts that passed
    the base rules.

    One row per input row, whatever its id; other columns are ignored.  Null,
    empty and blank texts have no words and fail.  Null languages and sources
    are groups of their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.col(text_col).alias("text"))
    lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    stats = text_statistics(docs.withColumn("n_lines", F.coalesce(lines, F.lit(0)))).drop("text")
    stats = store(spark, stats.withColumn("base_failed", base_failed()), "text-statistics")
    stats = _with_ratios(stats)
    fences = adaptive_fences(stats.filter(~F.col("base_failed")))
    fences = fences.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = stats["lang"].eqNullSafe(fences["_lang"]) & stats["source"].eqNullSafe(fences["_source"])
    inside = F.lit(True)
    for r in RATIOS:
        inside = inside & F.col(r).between(F.col(f"{r}_low"), F.col(f"{r}_high"))
    return stats.join(fences, same, "left").select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
