"""Repeatable pseudo-random draws.

A draw is a pure function of a seed and row keys, computed with Spark's
built-in 64-bit xxHash, so it does not depend on partitioning, row order or
the number of executors, and a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def hash_key(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    parts = [F.lit(int(seed)).cast("long")]
    parts += [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts)


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """A double in [0, 1) drawn from the seed and the given columns."""
    h = hash_key(seed, *cols)
    # Keep 53 bits so the quotient is exact and strictly below 1.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def int_draw(seed: int, n: Column | int, *cols: Column | str) -> Column:
    """An integer in [0, n) drawn from the seed and the given columns."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.floor(uniform_draw(seed, *cols) * n_col).cast("long")
