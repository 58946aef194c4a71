"""Right-closed banding of a numeric column.

``band(col, edges, labels)`` puts a value ``v`` in the label of the interval
``(edges[i], edges[i+1]]``.  Values at or below the first edge, above a
finite last edge, nulls and NaN get null.  MLlib's ``Bucketizer`` is left-closed,
so the bands are written as a ``CASE`` chain that stays inside whole-stage
code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscore import config


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    if len(edges) != len(labels) + 1:
        raise ValueError("band needs one more edge than labels")
    c = F.col(col) if isinstance(col, str) else col
    # NaN compares above every number in Spark; treat it as missing.
    c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = c > F.lit(float(lo))
        if not math.isinf(hi):
            cond = cond & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def risk_tier(prob: Column | str) -> Column:
    """Five-tier risk category of a default probability."""
    return band(prob, config.RISK_TIER_EDGES, config.RISK_TIER_LABELS)


def risk_band(prob: Column | str) -> Column:
    """Three-band risk of the limit policy; a probability of 0 gets none."""
    return band(prob, config.RISK_BAND_EDGES, config.RISK_BAND_LABELS)


def salary_band(income: Column | str) -> Column:
    """Income band of the limit policy."""
    return band(income, config.SALARY_BAND_EDGES, config.SALARY_BAND_LABELS)


def salary_bracket(salary: Column | str) -> Column:
    """Bracket of a declared monthly salary."""
    return band(salary, config.SALARY_BRACKET_EDGES, config.SALARY_BRACKET_LABELS)
