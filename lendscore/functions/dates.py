"""Calendar-month window helpers.

Windows are whole calendar months before the run date's month: the current
month is never included, and nothing depends on the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_start(value) -> _dt.date:
    d = as_date(value)
    return d.replace(day=1)


def months_before(value, n: int) -> _dt.date:
    """First day of the month ``n`` months before ``value``'s month."""
    d = month_start(value)
    index = d.year * 12 + (d.month - 1) - n
    return _dt.date(index // 12, index % 12 + 1, 1)


def in_trailing_months(col: Column | str, as_of, n: int) -> Column:
    """``col`` lies in the ``n`` whole calendar months before ``as_of``'s month.

    Compares the bare column with date literals so the filter reaches the
    parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = months_before(as_of, n)
    hi = month_start(as_of)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def month_index(col: Column | str, as_of, n: int) -> Column:
    """1..n position of ``col``'s calendar month in the trailing window.

    Month ``n`` is the month before ``as_of``'s month; null outside the window.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = month_start(as_of)
    diff = (F.lit(start.year) - F.year(c)) * 12 + (F.lit(start.month) - F.month(c))
    return F.when((diff >= 1) & (diff <= n), F.lit(n + 1) - diff).cast("int")
