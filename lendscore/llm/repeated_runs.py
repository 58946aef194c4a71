"""Passages that repeat themselves word for word, such as looping model output.

A run is a stretch of words with a period: words that far apart are equal.  A
word of a run that holds ``REPEATS`` periods occurs as often in it, so words
that are rarer within their segment can't join a run and split it.  Splitting
goes on until nothing changes, which leaves very little of ordinary prose.
Only the surviving segments are searched for lags at which they repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds at least this many periods.
REPEATS = 4
#: A run has at least this many words.
LEAST_WORDS = 6
#: Base of the hashes that compare blocks of words.
BASE = np.uint64(0x9E3779B97F4A7C15)


def segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches in which every word is frequent enough for a run."""
    at = np.arange(len(words))
    while len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        _, which, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        stays = (counts[which] >= REPEATS) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        if stays.all():
            edges = np.flatnonzero(np.diff(segment, prepend=-1))
            return list(zip(at[edges].tolist(), (at[np.append(edges[1:], len(at)) - 1] + 1).tolist()))
        at = at[stays]
    return []


def _stretch(words: np.ndarray, period: int, inside: int) -> tuple[int, int]:
    """The longest stretch around the position ``inside`` in which words ``period`` apart are equal."""
    start, step = inside, 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    last, end, step = len(words) - period, inside, 64
    while end < last:
        high = min(last, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + period:high + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, 2 * step
    return start, end + period


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of one segment.

    A run with period q covers three neighbouring blocks of q words that start
    at multiples of q.  Blocks are compared by hash, short lags one by one and
    long lags side by side, in about n log n steps for n words; what looks
    equal is then compared word by word.
    """
    n = len(words)
    powers = np.cumprod(np.full(n + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[:n])])
    reach = np.zeros(n, np.int64)   # where the farthest known run over each word ends
    found = []

    def keep(starts, periods) -> None:
        # Within a known run, three equal blocks are multiples of its period.
        new = reach[starts] < starts + 3 * periods
        for start, period in zip(starts[new].tolist(), periods[new].tolist()):
            if reach[start] < start + 3 * period:
                low, high = _stretch(words, period, start)
                if high - low >= max(LEAST_WORDS, REPEATS * period):
                    found.append((low, high - low, period))
                    reach[low:high] = np.maximum(reach[low:high], high)

    def alike(first, period):
        """Whether the three blocks from ``first`` on are equal."""
        shift = powers[period - 1]
        ends = [sums[first + k * period] for k in range(4)]
        one, two, three = ends[1] - ends[0], ends[2] - ends[1], ends[3] - ends[2]
        return (one * shift == two) & (two * shift == three)

    most = n // REPEATS
    short = min(most, int(n ** 0.5))
    for period in range(1, short + 1):
        first = np.arange(0, n - 3 * period + 1, period)
        first = first[alike(first, period)]
        keep(first, np.full(len(first), period))
    starts, periods = [], []
    for block in range(n // (short + 1) - 2):
        period = np.arange(short + 1, min(most, n // (block + 3)) + 1)
        first = block * period
        same = alike(first, period) & (reach[first] < first + 3 * period)
        starts.append(first[same])
        periods.append(period[same])
    if starts:
        starts, periods = np.concatenate(starts), np.concatenate(periods)
        order = np.lexsort((starts, periods))
        keep(starts[order], periods[order])
    return found


def word_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    return sorted((start + low, length, period) for start, end in segments(codes)
                  for low, length, period in scan_lags(codes[start:end]))


def _collapse(text: str | None) -> tuple[list[dict], str]:
    words = (text or "").encode("utf-8", "replace").split()
    runs = word_runs(words)
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(stays)]
    return [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(words).decode("utf-8", "replace")


def collapse_runs(text: Column) -> Column:
    """``runs`` of a text column and the text ``collapsed`` to the first period of each run.

    Words are separated by ASCII white space and numbered from 0.  A run has
    ``REPEATS`` periods and ``LEAST_WORDS`` words or more, can't be extended,
    and is listed under its smallest period.  Runs may overlap; a word is
    dropped if any run repeats it.  The kept words are joined by single
    spaces.  Null, empty and blank texts have no runs and collapse to ''.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_collapse(t) for t in texts], columns=["runs", "collapsed"])
    return collapse(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is given by ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period it holds), ties going to the
    smallest start, then period; without a run these are null.  One row per
    input row, whatever its id; other columns are ignored.
    """
    found = docs.select(F.col(id_col), collapse_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
