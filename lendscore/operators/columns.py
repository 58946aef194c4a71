"""Column projection helpers that tolerate messy column lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_columns(df: DataFrame, allow: Iterable[str]) -> DataFrame:
    """Keep the allowed columns in the table's own order; names that are
    absent or repeated in ``allow`` are ignored."""
    wanted = set(allow)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the listed columns; names that are absent are ignored."""
    return df.drop(*[c for c in dict.fromkeys(cols) if c in df.columns])
