"""Named-column encoders and scalers.

Each fitted state is tiny (category levels, column minima and maxima) and
is computed with one aggregate over the training rows.  Applying it is a
single ``select`` of column expressions, so scoring stays inside whole-stage
code generation and never joins back to training data.  MLlib's encoders
are not used here: ``OneHotEncoder`` emits unnamed vectors and drops a
level, and ``MinMaxScaler`` maps a constant column to 0.5.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators.columns import drop_columns


# ---------------------------------------------------------------- one-hot


@dataclass
class OneHotLevels:
    """Fitted levels per categorical column, in column order."""
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def output_columns(self) -> list[str]:
        return [f"{c}_{v}" for c, vs in self.levels.items() for v in vs]

    def indicators(self, dtype: str = "int") -> list[Column]:
        out = []
        for c, vs in self.levels.items():
            for v in vs:
                out.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast(dtype).alias(f"{c}_{v}"))
        return out

    def to_json(self) -> str:
        return json.dumps(self.levels)

    @classmethod
    def from_json(cls, text: str) -> "OneHotLevels":
        return cls(levels=json.loads(text))


def fit_one_hot(df: DataFrame, columns: Sequence[str] = tuple(config.CATEGORICAL_PREDICTORS)) -> OneHotLevels:
    """Distinct non-null values per column, sorted by code point.

    ``collect_set`` is partially aggregated, so only the levels themselves,
    which become columns, reach the driver.
    """
    row = df.agg(*[F.collect_set(c).alias(c) for c in columns]).collect()[0]
    return OneHotLevels({c: sorted(str(v) for v in row[c]) for c in columns})


def apply_one_hot(df: DataFrame, levels: OneHotLevels, keep: Sequence[str] = (),
                  dtype: str = "int") -> DataFrame:
    """``keep`` columns plus one indicator per fitted level; unseen or null
    values give zeros in all of their column's indicators."""
    return df.select(*[F.col(c) for c in keep], *levels.indicators(dtype))


# ----------------------------------------------------------- ordinal codes


def map_ordinal(col: str, mapping: Mapping[str, int]) -> Column:
    """Exact-match recode; null and unknown values give null."""
    expr = None
    for key, code in mapping.items():
        cond = F.col(col) == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def ordinal_category_codes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "ACCOUNT_NUM",
        map_ordinal("BankingGroup", config.BANKING_GROUP_CODES).alias("BankingGroupMapped"),
        map_ordinal("ProductType", config.PRODUCT_TYPE_CODES).alias("ProductTypeMapped"),
        map_ordinal("ADDRESS_TYPE", config.ADDRESS_TYPE_CODES).alias("AddressTypeMapped"))


# ---------------------------------------------------------------- scalers


@dataclass
class MinMaxStats:
    """Training minimum and maximum per column."""
    columns: list[str]
    minimum: dict[str, float]
    maximum: dict[str, float]

    def scaled(self, col: str) -> Column:
        lo, hi = self.minimum[col], self.maximum[col]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0).alias(col)
        return ((F.col(col) - F.lit(lo)) / F.lit(hi - lo)).alias(col)

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "minimum": self.minimum, "maximum": self.maximum})

    @classmethod
    def from_json(cls, text: str) -> "MinMaxStats":
        d = json.loads(text)
        return cls(d["columns"], d["minimum"], d["maximum"])


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxStats:
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return MinMaxStats(list(columns),
                       {c: _num(row[f"lo{i}"]) for i, c in enumerate(columns)},
                       {c: _num(row[f"hi{i}"]) for i, c in enumerate(columns)})


def apply_min_max(df: DataFrame, stats: MinMaxStats, keep: Sequence[str] = ()) -> DataFrame:
    """(x - min)/(max - min) with training statistics; not clipped; a
    constant training column gives 0."""
    return df.select(*[F.col(c) for c in keep], *[stats.scaled(c) for c in stats.columns])


def standard_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean)/sd with the population sd over all rows; sd 0 gives 0."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        mean, sd = _num(row[f"m{i}"]), _num(row[f"s{i}"])
        if mean is None or not sd:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*[F.col(k) for k in keep], *out)


def unit_norm_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Divide each row's features by its Euclidean norm; all-zero rows stay 0."""
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)))
    return (df.withColumn("__norm", norm)
            .select(*[F.col(k) for k in keep],
                    *[F.when(F.col("__norm") > 0, F.col(c) / F.col("__norm")).otherwise(F.lit(0.0))
                      .alias(c) for c in columns]))


def quantile_bins(df: DataFrame, bins: Mapping[str, int], keep: Sequence[str] = (),
                  accuracy: int = 10000) -> DataFrame:
    """Ordinal left-closed quantile bins per column.

    Edges come from ``percentile_approx`` (rank error at most n/accuracy).
    A value's bin is the number of edges at or below it, so equal edges are
    allowed and the maximum falls in the last bin.
    """
    aggs = []
    for c, k in bins.items():
        probs = [j / k for j in range(1, k)]
        aggs.append(F.percentile_approx(F.col(c), probs, accuracy).alias(c))
    row = df.agg(*aggs).collect()[0]
    out = []
    for c, k in bins.items():
        edges = list(row[c] or [])
        expr = F.lit(0.0)
        for e in edges:
            expr = expr + F.when(F.col(c) >= F.lit(e), 1.0).otherwise(0.0)
        out.append(F.when(F.col(c).isNotNull(), expr).alias(f"{c}_bin"))
    return df.select(*[F.col(k) for k in keep], *out)


def clean_exploration_extract(extract: DataFrame) -> DataFrame:
    """Drop ids and raw codes, truncate amounts toward zero, drop incomplete rows."""
    extract = drop_columns(extract, config.EXTRACT_DROPPED)
    kept = extract.columns
    cols = []
    for c in kept:
        if c in config.EXTRACT_TRUNCATED:
            cols.append(F.col(c).try_cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    order = ["Defaulter"] + config.EXTRACT_PREDICTORS
    return extract.select(*cols).na.drop("any").select(*order)


def _num(v):
    return None if v is None else float(v)
