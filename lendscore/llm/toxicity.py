"""Toxicity by word beginnings that toxic texts share.

Beginnings that toxic texts hold far more often than ordinary ones are learned
from labels and kept in a zstandard dictionary, ordinary ones in another.  Each
beginning is spread to 32 bytes by a digest, so compressed lengths only tell
which dictionary holds it: this is a list of word beginnings, not a graded
distance between texts.  The passage with the most of them decides a text's
score, so that long texts don't hide it.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.llm.quality_classifier import isotonic
from lendscore.llm.storage import store

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word that make its window.
BEGINNING = 4
#: Scripts without spaces between words; there, every two neighbours make a window.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Windows that each dictionary holds.  The toxic one is small: it should hold
#: what many toxic texts share, not the rare words of a few.
ORDINARY_WINDOWS, TOXIC_WINDOWS = 20_000, 1_000
#: Labelled texts of each kind, at most, that the dictionaries are trained on.
TRAINING_TEXTS = 3_000
#: Bytes by which the toxic dictionary must shorten a window.
MARGIN = 9
#: A window leans to toxic texts if its share of them is this many times its
#: share of ordinary texts, and at least so many toxic texts hold it.
LEAN, LEAST_TEXTS = 6, 5
#: Words in which an ordinary text may well hold a toxic window by chance.
CHANCE_WORDS = 500
#: Windows of a passage; passages overlap by half.
PASSAGE = 500
#: Steps of toxic density told apart by the calibration: quarters, from 0.
STEPS_PER_WINDOW, STEPS = 4, 80


def windows(text: str | None) -> list[str]:
    """Beginnings of a text's words, in lower case; pairs of characters where words have no spaces between them."""
    out = []
    for w in WORD.findall((text or "").lower()):
        if len(w) > 2 and UNSPACED.search(w):
            out += map("".join, zip(w, w[1:]))
        else:
            out.append(w[:BEGINNING])
    return out


def spread(window: str) -> bytes:
    return hashlib.sha256(window.encode("utf-8", "replace")).digest()


def train(texts: list[list[str]], size: int) -> bytes:
    """Dictionary content for ``size`` windows from texts given as distinct windows."""
    # Shuffled, so that only single windows recur and not runs of neighbours.
    order = random.Random(size)
    samples = [b"".join(map(spread, order.sample(list(t), len(t)))) for t in texts if len(t)]
    if sum(map(len, samples)) <= 2 * size * 32:
        return b"".join(map(spread, sorted({w for t in texts for w in t})))
    return zstandard.train_dictionary(size * 32, samples, k=32, d=8).as_bytes()


def leaning_windows(ordinary: list[list[str]], toxic: list[list[str]]) -> set[str]:
    """Windows typical of toxic texts; both kinds are given as distinct windows of each text."""
    usual, rude = (Counter(w for t in texts for w in t) for texts in (ordinary, toxic))
    return {w for w, n in rude.items()
            if n >= LEAST_TEXTS and n * (len(ordinary) + 1) > LEAN * (usual[w] + 1) * (len(toxic) + 1)}


class WindowJudge:
    """Tells by compressed lengths which dictionary holds a window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(d) for d in (ordinary, toxic)]
        self.known: dict[str, bool] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False)
        if len(content) < 8:
            return zstandard.ZstdCompressor(compression_params=settings)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=data)

    def toxic_windows(self, text: str | None) -> tuple[int, float]:
        """How many windows are toxic, and their density in the passage that has the most."""
        found = windows(text)
        for w in set(found) - self.known.keys():
            ordinary, toxic = (len(c.compress(spread(w))) for c in self.compressors)
            self.known[w] = ordinary - toxic >= MARGIN
        total = list(accumulate(map(self.known.__getitem__, found), initial=0))
        density = 0.0
        for start in range(0, max(len(found) - PASSAGE // 2, 1), PASSAGE // 2) if total[-1] else ():
            end = min(start + PASSAGE, len(found))
            density = max(density, (total[end] - total[start]) / (1 + (end - start) / CHANCE_WORDS))
        return total[-1], density


@lru_cache(maxsize=1)
def load_judge(ordinary: bytes, toxic: bytes) -> WindowJudge:
    return WindowJudge(ordinary, toxic)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _distinct_windows(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(set(windows(t))) for t in texts], dtype=object)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, part: Column, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(id, toxic_windows, score) for every document: the probability that it is labelled toxic.

    ``learn`` says by the column ``id`` which labelled rows may be learned from
    and ``part`` deals those out to parts 0 to 3: parts 1 to 3 train the
    dictionaries, on TRAINING_TEXTS texts of each kind at most, and all of part
    0 calibrates what density of toxic windows in a text's worst passage means
    what probability.

    One row per input row, whatever its id; other columns are ignored.  Null
    and empty texts have no windows and are scored too.  Null labels are left
    out; without labelled texts all scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("label").isNotNull() & learn).withColumn("part", part)
    texts = []
    for label in (0, 1):
        chosen = (known.filter((F.col("part") > 0) & (F.col("label") == label))
                  .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
        found = docs.join(F.broadcast(chosen.select("id")), "id").select(_distinct_windows("text").alias("w"))
        texts.append([r.w for r in found.collect()])
    lean = leaning_windows(*texts)
    dictionaries = [train([[w for w in t if w not in lean] for t in texts[0]], ORDINARY_WINDOWS),
                    train([[w for w in t if w in lean] for t in texts[1]], TOXIC_WINDOWS)]

    @F.pandas_udf("toxic_windows long, density double")
    def count(texts: pd.Series) -> pd.DataFrame:
        judge = load_judge(*dictionaries)
        return pd.DataFrame([judge.toxic_windows(t) for t in texts], columns=["toxic_windows", "density"])

    counts = store(spark, docs.select("id", count("text").alias("c")).select("id", "c.*"), "toxic-windows")
    level = F.least(F.round(F.col("density") * STEPS_PER_WINDOW), F.lit(STEPS)).cast("int")
    seen = (counts.join(known.filter("part = 0"), "id").groupBy(level.alias("level"))
            .agg(F.avg("label").alias("y"), F.count("*").alias("w")).orderBy("level").collect())
    if seen:
        steps, values = isotonic(*(np.array([r[k] for r in seen], float) for k in ("level", "y", "w")))
        curve = np.interp(np.arange(STEPS + 1), steps, values)
    else:
        curve = np.zeros(STEPS + 1)
    return counts.select(F.col("id").alias(id_col), "toxic_windows",
                         F.element_at(F.lit([float(v) for v in curve]), level + 1).alias("score"))
