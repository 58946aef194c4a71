"""Model input preparation with fitted training state.

The state holds the category levels, the min-max statistics and the
predictor order.  It is a few kilobytes of JSON whatever the data size, is
saved beside the model, and turns any account table into the model matrix
with one projection: indicators, nulls as 0, then min-max scaling.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore import config
from lendscore.operators.encoding import (MinMaxStats, OneHotLevels, fit_min_max, fit_one_hot)

ID_COLUMNS = ["ACCOUNT_NUM", "ID_NUMBER"]


def filled_predictors(df: DataFrame, levels: OneHotLevels, keep: Sequence[str] = (),
                      numeric: Sequence[str] = tuple(config.NUMERIC_PREDICTORS)) -> DataFrame:
    """Numeric predictors as double with nulls as 0, plus double indicators."""
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    return df.select(*[F.col(k) for k in keep], *nums, *levels.indicators("double"))


@dataclass
class FeatureState:
    levels: OneHotLevels
    scaling: MinMaxStats
    numeric: list[str] = field(default_factory=lambda: list(config.NUMERIC_PREDICTORS))

    @property
    def columns(self) -> list[str]:
        return self.numeric + self.levels.output_columns

    @property
    def made_from(self) -> dict[str, list[str]]:
        """The prepared columns that each predictor turns into."""
        return {c: [c] for c in self.numeric} | {c: [f"{c}_{v}" for v in vs] for c, vs in self.levels.levels.items()}

    def transform(self, df: DataFrame, keep: Sequence[str] = tuple(ID_COLUMNS)) -> DataFrame:
        filled = filled_predictors(df, self.levels, keep, self.numeric)
        return filled.select(*[F.col(k) for k in keep], *[self.scaling.scaled(c) for c in self.columns])

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels.levels, "scaling": json.loads(self.scaling.to_json()),
                           "numeric": self.numeric})

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        d = json.loads(text)
        scaling = MinMaxStats.from_json(json.dumps(d["scaling"]))
        return cls(OneHotLevels(d["levels"]), scaling, d.get("numeric", list(config.NUMERIC_PREDICTORS)))


def fit_feature_state(train: DataFrame, categorical: Sequence[str] = tuple(config.CATEGORICAL_PREDICTORS),
                      numeric: Sequence[str] = tuple(config.NUMERIC_PREDICTORS)) -> FeatureState:
    """Fit levels on ``train``, then min-max statistics on the filled columns."""
    levels = fit_one_hot(train, categorical)
    filled = filled_predictors(train, levels, numeric=numeric)
    return FeatureState(levels, fit_min_max(filled, [*numeric, *levels.output_columns]), list(numeric))
