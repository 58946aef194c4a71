"""Document quality by kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel over a few dozen
statistics of each text, so the kernel model is a linear one: every partition
sums its part of the normal equations, the driver solves one small system, and
an isotonic fit turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.llm.storage import store

#: Random features, ridge penalty per row and kernel width in standard
#: deviations of the statistics.
FEATURES = 256
PENALTY = 1e-4
WIDTH = 6.0
SEED = 17
#: Steps of the calibration curve at most.
BINS = 1000

LETTERS = np.zeros(256, np.int64)
LETTERS[np.arange(ord("a"), ord("z") + 1)] = 1   # lower case
LETTERS[np.arange(ord("A"), ord("Z") + 1)] = 2   # upper case
LETTERS[np.arange(ord("0"), ord("9") + 1)] = 3   # digits
LETTERS[np.frombuffer(b" \t\r\x0b\x0c", np.uint8)] = 4
LETTERS[ord("\n")] = 5
LETTERS[np.frombuffer(b".,;:'\"()-", np.uint8)] = 6   # ordinary punctuation
LETTERS[np.frombuffer(b"!?", np.uint8)] = 7
LETTERS[128:] = 8   # bytes of other scripts and accents
KINDS = 9           # the rest, 0, are symbols


def text_features(text: str | None) -> np.ndarray:
    """Statistics of a whole text: character kinds, word lengths and repetition."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = max(len(words), 1)
    kinds = np.bincount(LETTERS[np.frombuffer(raw, np.uint8)], minlength=KINDS) / max(len(raw), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    runs = sum(map(bytes.__eq__, words, words[1:])) / n
    upper = sum(map(bytes.isupper, words)) / n
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    return np.concatenate([np.sqrt(kinds), [
        np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.std()), np.log1p(lengths.max()),
        len(set(words)) / n ** 0.75, pairs, runs, upper,
        len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1))]])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


@dataclass
class QualityModel:
    """Statistics' means and deviations, random directions, weights, calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray | None = None
    values: np.ndarray | None = None

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        z = np.clip((x - self.mean) / self.deviation, -10, 10) @ self.directions + self.phases
        return np.hstack([np.cos(z) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.ridge(x), self.steps, self.values)


def _moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each statistic."""
    per = (rows.select(F.posexplode("x").alias("i", "v")).groupBy("i")
           .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).orderBy("i").collect())
    return np.array([r.m for r in per]), np.array([max(r.s, 1e-6) for r in per])


def _solve(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Ridge weights from normal equations summed per partition, then per cell."""
    size = FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for b in batches:
            if len(b):
                z = model.expand(np.stack(b["x"]))
                total += z.T @ np.hstack([z, b["label"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"row": range(size), "cells": list(total)})

    sums = (rows.select("x", "label").mapInPandas(partial, "row int, cells array<double>")
            .select("row", F.posexplode("cells").alias("col", "v")).groupBy("row", "col").agg(F.sum("v").alias("v"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("col", "v")))["v"].alias("cells")).collect())
    total = np.zeros((size, size + 1))
    for r in sums:
        total[r.row] = r.cells
    penalty = np.eye(size) * PENALTY * total[-1, -2]
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising curve through (score, mean label) points: pool adjacent violators."""
    pools: list[list[float]] = []   # [weighted labels, weight, lowest score, highest score]
    for s, y, w in zip(scores, labels, weights):
        pools.append([y * w, w, s, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            y2, w2, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + y2, pools[-1][1] + w2, pools[-1][2], high]
    steps = np.array([x for p in pools for x in (p[2], p[3])])
    return steps, np.repeat([p[0] / p[1] for p in pools], 2)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows of statistics ``x`` with ``label`` 0 or 1 and a ``part`` from 0 to 3.

    Parts 1 to 3 fit the weights and part 0 the calibration, so the curve sees
    scores of texts that the weights have not seen.  Everything sent to the
    driver has a fixed size.
    """
    rng = np.random.default_rng(SEED)
    fit = rows.filter("part > 0")
    mean, deviation = _moments(fit)
    if not len(mean):
        raise ValueError("no labelled documents to learn from")
    model = QualityModel(mean, deviation, rng.normal(0, 1 / WIDTH, (len(mean), FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1))
    model.weights = _solve(fit, model)

    @F.pandas_udf("double")
    def ridge(x: pd.Series) -> pd.Series:
        return pd.Series(model.ridge(np.stack(x)))

    # Scores lie near 0 to 1, so equal steps summarise any number of rows.
    step = F.floor(F.least(F.greatest(ridge("x"), F.lit(-1.0)), F.lit(2.0)) * (BINS // 3))
    held = (rows.filter("part = 0").select(step.alias("step"), "label").groupBy("step")
            .agg(F.avg("label").alias("y"), F.count("*").alias("w")).orderBy("step").collect())
    if held:
        centres = np.array([(r.step + 0.5) / (BINS // 3) for r in held])
        model.steps, model.values = isotonic(centres, np.array([r.y for r in held]), np.array([float(r.w) for r in held]))
    else:
        model.steps, model.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, part: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(id, score) for every document: the probability that it is labelled 1.

    ``learn`` says by the column ``id`` which labelled rows may be learned
    from, and ``part`` deals those out to parts 0 to 3.  Only the text enters
    the score.

    One row per input row, whatever its id; other columns are ignored.  Null
    texts count as empty and are scored too.  Null labels are left out; without
    any usable label there is nothing to fit and a ValueError says so, unless
    the table is empty, which gives an empty result.
    """
    spark = docs.sparkSession
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = store(spark, table.select("id", _features("text").alias("x")), "text-features")
    if table.isEmpty():
        return table.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.filter(F.col("label").isNotNull() & learn).withColumn("part", part)
    model = fit_quality(store(spark, table.join(known, "id").select("x", "label", "part"), "labelled-features"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return table.select(F.col("id").alias(id_col), score("x").alias("score"))
