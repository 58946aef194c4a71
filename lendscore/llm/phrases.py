"""Phrases whose words stand together more often than chance explains.

Phrase counts come from one stream of word windows.  Sorted by their words,
all windows that begin with a phrase are neighbours, so a single pass adds up
the counts of every length.  The counts are then merge-joined in the order of
their first parts and of their last parts, which brings each phrase together
with what it is made of and with what extends it.

Most windows never become frequent.  A first pass adds up words and pairs in a
fixed number of slots, a second one longer phrases made of frequent pairs.  A
phrase whose slot stays below the threshold can't begin a frequent one, so
windows end before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.llm.storage import store

#: Slots of each pass (as a power of two).  A finished bitmap holds a bit for
#: each, 16 MB in all whatever the corpus.  If there are more words
#: than slots times the threshold, windows end less often and the second pass
#: writes more; the result is the same.
SLOT_BITS = 27
#: Slots in one row of the bitmap (as a power of two).
ROW_BITS = 15
#: Bytes of text that are cut into words together.
CHUNK = 4_000_000
#: Slots or windows that a task adds up before it passes them on.
GATHERED = 8_000_000
#: Phrases are ranked in this many parts per language before the final ranking.
PARTS = 64

#: Characters between which phrases never reach, all written as a full stop; a tab is a blank.
BORDERS = b".,;:!?\n\x0b\x0c\r"
TABLE = bytes.maketrans(BORDERS + b"\t", b"." * len(BORDERS) + b" ").lower()

#: Odd numbers: two bases for fingerprints, and a factor that spreads bits.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
SPREAD = np.uint64(0xFF51AFD7ED558CCD)
#: Fingerprints of words this long come from a stronger hash.
LONG_WORD = 1024


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _fingerprints(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A polynomial hash of each word, from running sums over all bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers(base, len(raw))[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(raw))[starts]


def _spread(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * SPREAD
    return codes ^ (codes >> np.uint64(29))


@dataclass
class Words:
    """The words of a stretch of text, in order, as arrays."""
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray     # 64 bits for each word
    checks: np.ndarray    # 64 more
    joined: np.ndarray    # does the next word belong to the same piece?

    @classmethod
    def cut(cls, data: bytes) -> "Words":
        raw = np.frombuffer(data, np.uint8)
        border = raw == ord(".")
        edges = np.flatnonzero(np.diff((raw != ord(" ")) & ~border, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        codes, checks = (_fingerprints(raw, starts, ends, b) for b in BASES)
        for i in np.flatnonzero(ends - starts >= LONG_WORD):
            strong = xxhash.xxh3_128_intdigest(data[starts[i]:ends[i]])
            codes[i], checks[i] = strong >> 64, strong & (1 << 64) - 1
        borders = np.cumsum(border, dtype=np.int32)
        return cls(data, starts, ends, codes, checks, borders[starts[1:]] == borders[ends[:-1] - 1])

    def slots(self, lang: str, longest: int) -> Iterator[np.ndarray]:
        """For one word, two words and so on: the slot of the phrase that starts at each word."""
        shift = np.uint64(64 - SLOT_BITS)
        single = codes = _spread(self.codes + np.uint64(xxhash.xxh3_64_intdigest(lang)))
        for size in range(1, longest + 1):
            if size > 1:
                codes = _spread(codes[:-1] * SPREAD + single[size - 1:])
            yield (codes >> shift).astype(np.int64)

    def numbers(self) -> np.ndarray:
        """A small number for each word, equal for equal words."""
        codes = self.codes
        while True:
            _, first, number = np.unique(codes, return_index=True, return_inverse=True)
            if (self.checks[first][number] == self.checks).all():
                return number
            codes = _spread(codes + self.checks)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """Texts of one language at a time, cut between pieces where they are long."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = b".".join(t.encode("utf-8", "replace").translate(TABLE) for t in texts if t)
            while data:
                end = len(data)
                if end > CHUNK:
                    end = data.rfind(b".", 0, CHUNK) + 1 or data.find(b".", CHUNK) + 1 or end
                words = Words.cut(data[:end])
                if len(words.starts):
                    yield lang, words
                data = data[end:]


def _holds(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _possible(words: Words, lang: str, longest: int, bitmaps: Sequence) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``longest``: the slots of the phrases at each word, and which of them may be frequent.

    ``bitmaps`` has one for each size counted so far.  All parts of a frequent
    phrase are frequent, which rules out many longer ones before they are counted.
    """
    may = np.ones(len(words.starts), bool)
    for size, slot in enumerate(words.slots(lang, longest), 1):
        if size > 1:
            may = may[:-1] & may[1:]
        if size == 2:
            may &= words.joined
        if size <= len(bitmaps):
            may[may] = _holds(bitmaps[size - 1].value, slot[may])
        yield slot, may


def _slot_counts_udf(longest: int, bitmaps: Sequence):
    def packed(parts):
        slot, n = np.unique(np.concatenate(parts), return_counts=True)
        rows, first = np.unique(slot >> ROW_BITS, return_index=True)
        inside = (slot & (1 << ROW_BITS) - 1).astype(np.uint16)
        cut = lambda values: [v.tobytes() for v in np.split(values, first[1:])]
        return pd.DataFrame({"row": rows, "slots": cut(inside), "counts": cut(np.minimum(n, 2 ** 32 - 1).astype(np.uint32))})

    def slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often each slot is hit by phrases of sizes without a bitmap, packed by rows of the new one."""
        parts, size = [], 0
        for lang, words in _chunks(batches):
            for slot, may in list(_possible(words, lang, longest, bitmaps))[len(bitmaps):]:
                parts.append(slot[may])
                size += len(parts[-1])
            if size > GATHERED:
                yield packed(parts)
                parts, size = [], 0
        if size:
            yield packed(parts)
    return slot_counts


def _frequent_udf(least: int):
    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add up each row's counts, which arrive one after another, and keep a bit for each frequent slot."""
        current, counts = None, np.zeros(1 << ROW_BITS, np.int64)
        bits = lambda: pd.DataFrame({"row": [current], "bits": [np.packbits(counts >= least, bitorder="little").tobytes()]})
        for batch in batches:
            for row, slots, more in zip(batch["row"], batch["slots"], batch["counts"]):
                if row != current:
                    if current is not None:
                        yield bits()
                    current = row
                    counts[:] = 0
                counts[np.frombuffer(slots, np.uint16)] += np.frombuffer(more, np.uint32)
        if current is not None:
            yield bits()
    return frequent


def _frequent_slots(docs: DataFrame, least: int, longest: int, bitmaps: Sequence = ()) -> list:
    """``bitmaps`` with one more for all further sizes: a bit for each slot that reaches the threshold."""
    counts = docs.mapInPandas(_slot_counts_udf(longest, bitmaps), "row long, slots binary, counts binary")
    rows = counts.repartition("row").sortWithinPartitions("row").mapInPandas(_frequent_udf(least), "row long, bits binary")
    bitmap = np.zeros((1 << SLOT_BITS - ROW_BITS, (1 << ROW_BITS) // 8), np.uint8)
    for row, bits in rows.collect():   # at most the whole bitmap
        bitmap[row] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())
    return [*bitmaps, *[shared] * (longest - len(bitmaps))]


def count_windows(words: Words, possible: Sequence[np.ndarray]) -> Iterator[tuple[bytes, int]]:
    """(window, count) of the windows that start at each frequent word and go on while they are frequent.

    ``possible`` tells for each size whether the phrase at each word may be frequent.
    """
    number = words.numbers()
    at, same = np.flatnonzero(possible[0]), number[possible[0]]
    for size in range(1, len(possible) + 1):
        # The last words have too few after them for a longer phrase.
        goes_on = np.pad(possible[size], (0, size))[at] if size < len(possible) else np.zeros(len(at), bool)
        _, first, counts = np.unique(same[~goes_on], return_index=True, return_counts=True)
        begin = at[~goes_on][first]
        for start, end, n in zip(words.starts[begin].tolist(), words.ends[begin + size - 1].tolist(), counts.tolist()):
            window = words.data[start:end]
            yield (b" ".join(window.split()) if b"  " in window else window), n
        at = at[goes_on]
        # Windows are equal if their beginnings and last words are.
        _, same = np.unique(same[goes_on] * len(number) + number[at + size] if len(at) else at, return_inverse=True)


def _windows_udf(bitmaps: Sequence):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Window counts of each language; the window '' stands for all words."""
        found: dict[str, Counter] = {}

        def table():
            rows = [(lang, window.decode("utf-8", "replace"), n) for lang, c in found.items() for window, n in c.items()]
            found.clear()
            return pd.DataFrame(rows, columns=["lang", "window", "n"])

        for lang, words in _chunks(batches):
            counter = found.setdefault(lang, Counter())
            counter[b""] += len(words.starts)
            for window, n in count_windows(words, [may for _, may in _possible(words, lang, len(bitmaps), bitmaps)]):
                counter[window] += n
            if sum(map(len, found.values())) > GATHERED // 16:
                yield table()
        yield table()
    return windows


def _prefix_totals_udf(least: int):
    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add up, for each phrase, the windows that begin with it.

        Windows arrive sorted by language and words.  ``path`` holds the
        phrases that the current window begins with, shortest first; one that
        a new window doesn't share is complete.  Phrases of a task's first and
        last window may continue in other tasks, so their sums always pass.
        """
        path: list[tuple] = []   # (phrase, is it part of the task's first window?); a language comes first
        sums: list[int] = []
        out: list[tuple] = []

        def close(depth: int, last: bool = False) -> None:
            while len(path) > depth:
                (lang, *words), first = path.pop()
                n = sums.pop()
                if words:
                    sums[-1] += n
                    if n >= least or first or last:
                        out.append((lang, words, n))

        first = True
        for batch in batches:
            for lang, words, n in zip(batch["lang"], batch["words"], batch["n"]):
                window = (lang, *words)
                same = next((i for i, (a, b) in enumerate(zip(path[-1][0] if path else (), window)) if a != b),
                            min(len(path), len(window)))
                close(same)
                path += [(window[:i], first) for i in range(same + 1, len(window) + 1)]
                sums += [0] * (len(window) - same)
                sums[-1] += n
                first = False
            yield pd.DataFrame(out, columns=["lang", "words", "n"])
            out.clear()
        close(0, last=True)
        yield pd.DataFrame(out, columns=["lang", "words", "n"])
    return totals


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(lang, words, a) of all phrases found ``least`` times or more, and (lang, n) with all words.

    ``docs`` has ``lang``, never null, and ``text``.
    """
    spark = docs.sparkSession
    bitmaps = _frequent_slots(docs, least, min(2, longest))
    if longest > 2:
        bitmaps = _frequent_slots(docs, least, longest, bitmaps)
    windows = store(spark, docs.mapInPandas(_windows_udf(bitmaps), "lang string, window string, n long"),
                    "phrase-windows")
    words = windows.groupBy("lang").agg(F.sum(F.when(F.col("window") == "", F.col("n"))).alias("n")).filter("n > 0")
    stream = (windows.filter("window <> ''").select("lang", F.split("window", " ").alias("words"), "n")
              .repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"))
    totals = stream.mapInPandas(_prefix_totals_udf(least), "lang string, words array<string>, n long")
    phrases = totals.groupBy("lang", "words").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return store(spark, phrases, "phrase-counts"), store(spark, words, "language-words")


def score(a: Column, n: Column, l: Column, r: Column) -> Column:
    """floor(1000 * a * n / (l * r)), exactly; the products may need up to 38 digits."""
    wide = lambda c: c.cast("decimal(19, 0)")
    return F.call_function("div", wide(1000 * a) * wide(n), wide(l) * wide(r))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases that hold together best.

    Words are in lower case (A-Z only) and separated by blanks; phrases of two
    to ``longest`` words never cross punctuation or line ends.  ``a`` is how
    often the phrase occurs, at least ``least``, and ``n`` the words of its
    language.  Cut in two, a phrase has ``l`` occurrences of its first and
    ``r`` of its last part, and a thousand times the ratio of ``a`` to what
    chance would give is its score, rounded down; the weakest cut counts.  A
    phrase that only occurs inside a longer one is left out.

    Ranks follow score, then count, then the phrase's bytes.  Null texts are
    empty and null languages are 'und'.  Repeated rows count each time; ids and
    other columns aren't read.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, words = phrase_counts(docs, longest, least)
    # One row per phrase and cut, merged with the counts in the order of first parts, then of last parts.
    cuts = counts.filter("size(words) > 1").select("lang", "words", "a", F.expr("explode(sequence(1, size(words) - 1))").alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "last": F.expr("slice(words, k + 1, size(words))")})
    for part, name in (("first", "l"), ("last", "r")):
        ordered = counts.select("lang", F.col("words").alias(part), F.col("a").alias(name)).hint("merge")
        cuts = cuts.join(ordered, ["lang", part])
    cuts = store(cuts.sparkSession, cuts, "phrase-cuts")
    # A part one word shorter that occurs no more often than the phrase occurs only inside it.
    inside = (cuts.filter("k = size(words) - 1 and l = a").select("lang", F.col("first").alias("words"))
              .union(cuts.filter("k = 1 and r = a").select("lang", F.col("last").alias("words"))).distinct())
    cuts = cuts.join(words, "lang")
    weakest = F.min(F.struct(score(*(F.col(c) for c in "anlr")).alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "words", "a", "n").agg(weakest.alias("cut")).join(inside, ["lang", "words"], "left_anti")
    scored = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    for groups in (["lang", part], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best))).filter(
            F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
